"""Tests for data quality reports on inputs with known defects. The malformed documents are synthetic."""

import random
import unicodedata
from datetime import date

import pytest

from matchmart.quality import crosswalks, queries
from matchmart.sinks.warehouse import ParquetWarehouse
from matchmart.sources.game_api import parse_snapshots
from tests.building import (
    REPORTS_URL,
    make_element,
    make_history_entry,
    history,
    make_report_line,
    player_url,
    make_report_link,
    make_report_page,
    make_response,
    make_schedule_page,
    snapshot,
    make_staged_row,
    table,
    write_input_folder,
)
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    to_sorted_rows,
    run_reference_sql,
)
from tests.season import NEVER_FETCHED, make_season_tables


def edit_distance(source: str, target: str) -> int:
    def normalize_name(name: str) -> str:
        base_chars = (
            char
            for char in unicodedata.normalize("NFD", name)
            if not unicodedata.combining(char)
        )
        return " ".join("".join(base_chars).lower().split())

    source = normalize_name(source)
    target = normalize_name(target)
    previous_row = list(range(len(target) + 1))
    for index, source_char in enumerate(source, 1):
        row = [index]
        for column, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[column + 1] + 1,
                    previous_row[column] + (source_char != target_char),
                )
            )
        previous_row = row
    return previous_row[-1]


def nearest_by_brute_force(names: set[tuple], players: list[dict]):
    for name, team in names:
        squad = [
            player
            for player in players
            if player["team"] == team and player["id"] is not None
        ]
        candidates = {
            (
                edit_distance(
                    name, f"{p['first_name'] or ''} {p['second_name'] or ''}"
                ),
                p["id"],
            )
            for p in squad
        }
        min_distance, player_id = min(candidates, default=(None, None))
        if team is not None:
            yield name, team, player_id, min_distance, sum(
                distance == min_distance for distance, _ in candidates
            )


def test_player_mapping_suggestions_match_brute_force_on_sample(spark, sample):
    names = set(
        to_sorted_rows(
            run_reference_sql("audit_unmapped_players", sample), "player", "team_id"
        )
    )
    entries = run_reference_sql("snapshot_entries", sample).to_pylist()
    players = [
        row for row in entries if row["is_current"] and row["array_name"] == "elements"
    ]
    assert_rows_equal(
        queries.suggest_player_mappings(spark, sample),
        nearest_by_brute_force(names, players),
    )


def test_player_mapping_suggestions_match_brute_force_for_large_team(spark):
    rng = random.Random(4)

    def make_random_word() -> str:
        return "".join(rng.choices("aáeëЙи B", k=rng.randint(1, 4)))

    players = [
        make_element(
            rng.randint(1, 30),
            first_name=rng.choice([None, make_random_word()]),
            second_name=make_random_word(),
        )
        for _ in range(40)
    ]
    players += [
        make_element(None, first_name="a", second_name="a"),
        make_element(77, team=2, first_name=None, second_name=None),
    ]
    names = {(f"{make_random_word()} {make_random_word()}", 1) for _ in range(200)} | {
        ("Ann", 2),
        ("Ann", 3),
        ("Ann", None),
    }
    snapshots_df = parse_snapshots(
        table(spark, "snapshot_docs", [make_response(1, "s", snapshot(*players))])
    )
    unmapped_df = spark.createDataFrame(
        list(names) * 2, "player string, team_id bigint"
    )
    assert_rows_equal(
        crosswalks.suggest_player_mappings(unmapped_df, snapshots_df),
        nearest_by_brute_force(names, players),
    )


def test_missing_and_invalid_documents_are_reported_separately(spark, tmp_path):
    tables = make_season_tables()
    tables["report_pages"] += [
        make_response(n, REPORTS_URL + NEVER_FETCHED, "Slow down", n, status=425 + n)
        for n in (3, 4, 4)
    ]
    data_dir = write_input_folder(tmp_path / "in", **tables)
    warehouse = ParquetWarehouse(spark, str(tmp_path / "out"))
    assert to_sorted_rows(queries.missing_documents(spark, data_dir)) == [
        ("report", REPORTS_URL + NEVER_FETCHED, 2, 429),
        ("report", REPORTS_URL + "4-Top-League", 0, None),
    ]
    assert_matches_sql(
        queries.document_validation(spark, data_dir, warehouse),
        "document_validation",
        data_dir,
    )
    (truncated_body,) = (
        row["body"] for row in tables["player_docs"] if row["url"] == player_url(99)
    )
    quarantined = to_sorted_rows(
        warehouse.read(queries.QUARANTINE_TABLE), "url", "verdict", "body"
    )
    assert quarantined == [(player_url(99), "not_json", truncated_body)]


def test_document_is_stale_when_team_played_after_fetch_date(spark, tmp_path):
    fetches = [
        make_response(player, player_url(player), "{}", day)
        for player, day in ((18, 19), (19, 18.4), (159, 4))
    ]
    fetches.append(make_response(1, player_url(159), "{}", day=30, status=500))
    fetches += [
        make_response(2, player_url(30), None, status=None),
        make_response(3, player_url(200), "{}"),
    ]
    tables = {**make_season_tables(), "player_docs": fetches}
    tables["snapshot_docs"].append(
        make_response(
            2,
            "other",
            snapshot(make_element(200, team=50, element_type=9), make_element(None)),
        )
    )
    freshness_df = queries.player_document_freshness(
        spark, write_input_folder(tmp_path, **tables)
    )
    assert to_sorted_rows(freshness_df, "player_id", "missed_match_days", "status") == [
        (18, 0, "fresh"),
        (19, 1, "stale"),
        (30, None, "always_failed"),
        (99, None, "never_fetched"),
        (159, 2, "stale"),
        (162, None, "never_fetched"),
        (200, None, "no_matches"),
        (None, None, "no_id"),
    ]


def test_unmapped_teams_report_most_severe_issue_per_name(spark):
    ids_by_name = {
        "fine": [1],
        "conflict": [2, 3, None],
        "no_id": [4, None],
        "repeated": [5, 5],
        "unlisted": [],
    }
    team_map = [
        dict(team_name=name, team_id=team)
        for name, ids in ids_by_name.items()
        for team in ids
    ]
    matches = [(name, "fine", "/link") for name in ids_by_name] + [
        ("unlisted", None, "/link"),
        ("unplayed", "fine", None),
    ]
    schedule_df = spark.createDataFrame(
        matches, "home_name string, away_name string, match_link string"
    )
    assert to_sorted_rows(
        crosswalks.find_unmapped_teams(schedule_df, table(spark, "team_map", team_map))
    ) == [
        ("conflict", "conflict", 1, 3),
        ("no_id", "no_id", 1, 2),
        ("repeated", "repeated", 1, 2),
        ("unlisted", "unlisted", 2, 0),
    ]


@pytest.mark.parametrize("group_limit", [4, 1000])
def test_report_revisions_skip_invalid_fetches_for_hot_key(
    spark, tmp_path, limit_groups, group_limit
):
    limit_groups(group_limit)
    rng = random.Random(6)

    def make_random_page() -> str:
        lines = [
            make_report_line(
                rng.choice(["Ann", "Ann", "Ann", "Bo"]), xg=rng.choice([0.1, 0.2, "?"])
            )
            for _ in range(2)
        ]
        return (
            make_report_page(lines, lines[::-1])
            if rng.random() > 0.2
            else "<p>Back soon"
        )

    statuses = [200] * 6 + [500]
    fetches = [
        make_response(
            fetch_id, "hot", make_random_page(), rng.randint(0, 9), rng.choice(statuses)
        )
        for fetch_id in range(30)
    ]
    data_dir = write_input_folder(
        tmp_path,
        report_pages=[
            *fetches,
            *fetches[:5],
            make_response(99, "once", make_random_page()),
        ],
    )
    revisions_df = queries.report_revisions(spark, data_dir)
    assert not revisions_df.isEmpty()
    assert_matches_sql(revisions_df, "report_revisions", data_dir)


@pytest.mark.parametrize("group_limit", [2, 1000])
def test_batch_load_report_classifies_each_staged_row_exactly_once(
    spark, tmp_path, limit_groups, group_limit
):
    limit_groups(group_limit)
    first_batch = [
        make_staged_row(1, "stored", xg=0.1),
        make_staged_row(2, "new"),
        make_staged_row(3, None),
        make_staged_row(4, "stored", xg=None),
    ]
    second_batch = [
        make_staged_row(5, "stored", 2, player="Respelled"),
        make_staged_row(6, "new", 2, extract_date=date(2022, 9, 9)),
    ]
    second_batch += [
        make_staged_row(7, "stored", 2, pos="GK"),
        make_staged_row(8, "new ", 2),
    ]
    existing_rows = [dict(appearance_key="stored", xg=0.1)]
    data_dir = write_input_folder(
        tmp_path,
        appearance_store=existing_rows,
        appearance_batches=second_batch + first_batch + first_batch,
    )
    assert to_sorted_rows(queries.batch_load_report(spark, data_dir)) == [
        (1, 4, 1, 1, 1, 1),
        (2, 4, 0, 1, 1, 2),
    ]


def test_team_mappings_are_suggested_by_opponent_and_match_date(run_on):
    matches = [
        (5, "New", "Known"),
        (5, "New", "Known"),
        (6, "Known", "New"),
        (7, "New", "Twice"),
        (8, "Lost", "new"),
    ]
    matches += [(9, "Twice", "Twice"), (None, "New", "Known")]
    schedule_rows = [
        (
            1,
            f"2022-08-0{day}",
            home,
            1,
            "1–0",
            1,
            away,
            make_report_link("a-Top-League"),
        )
        for day, home, away in matches
    ]
    fixtures = [
        (5, 9, 1),
        (5, 1, 8),
        (6, 1, 9),
        (7, 4, 2),
        (7, 4, 3),
        (8, 5, 6),
        (9, 2, 3),
        (9, 3, 2),
    ]
    entries = [
        make_history_entry(
            1, index, opponent, f"2022-08-0{day}T15:00:00Z", was_home=was_home
        )
        for index, (day, home, away) in enumerate(fixtures)
        for opponent, was_home in ((home, False), (away, True))
    ]
    suggestions_df = run_on(
        queries.suggest_team_mappings,
        schedule_pages=[make_response(1, "s", make_schedule_page(*schedule_rows))],
        player_docs=[make_response(1, "p", history(*entries))],
        team_map=[
            dict(team_name=name, team_id=team)
            for name, team in (("Known", 1), ("Twice", 2), ("Twice", 3))
        ],
    )
    assert_rows_equal(
        suggestions_df,
        [
            ("Lost", 1, None, 0, 0),
            ("New", 4, 9, 2, 1),
            ("Twice", 2, 2, 1, 2),
            ("new", 1, None, 0, 0),
        ],
    )
