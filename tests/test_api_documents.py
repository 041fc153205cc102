"""Tests for request logs and game API JSON parsing. The malformed documents are synthetic."""

import json
from datetime import datetime

import pytest

from matchmart.plans.dimensions import extract_api_positions, player_info
from matchmart.plans.queries import snapshot_dimensions
from matchmart.sources.game_api import (
    extract_history_rows,
    parse_histories,
    parse_snapshots,
)
from matchmart.sources.responses import (
    get_latest_responses,
    get_latest_responses_for_urls,
    summarize_fetches,
)
from tests.building import (
    BASE_TIME,
    make_element,
    make_history_entry,
    history,
    make_response,
    snapshot,
    table,
)
from tests.comparing import to_sorted_rows

VERDICTS = {
    ' {"history": []} ': "ok",
    '{"history": [{"minutes": "n/a"}], "extra": {"history": 1}}': "ok",
    '{"history": [1, null]}': "ok",
    '{"History": []}': "missing_array",
    '{"history": null}': "missing_array",
    '{"history": {"minutes": 1}}': "missing_array",
    '{"history": "[]"}': "missing_array",
    '[{"history": []}]': "missing_array",
    '"Scores are being updated."': "missing_array",
    "null": "missing_array",
    "12": "missing_array",
    "": "not_json",
    "<html>busy</html>": "not_json",
    "{'history': []}": "not_json",
    '{"history": [{"minutes": 1}, {"minu': "not_json",
    '{"history": [{"minutes": 1}': "not_json",
    '{"history": [{"minutes": 1}]': "not_json",
    '{"history": [{"minutes": NaN}]}': "not_json",
    '{"history": [],}': "not_json",
    '{"history": []} trailing': "not_json",
    '{"history": []}{"history": []}': "not_json",
    '{"history": []},{"history": []}': "not_json",
    '{"history": []}]}': "not_json",
    '{"history":[{"element":1}]}],"x":[1': "not_json",
    '{"history":[{"element":1}]},{}],"x":[1': "not_json",
    '{"history": []}],"closed":true}': "not_json",
}


def make_response_log(spark, *bodies):
    return table(
        spark,
        "player_docs",
        [
            make_response(fetch_id, f"u{fetch_id}", body)
            for fetch_id, body in enumerate(bodies)
        ],
    )


def test_selects_latest_successful_response_even_if_body_is_empty(spark):
    tied = make_response(3, "a", "", day=1)
    rows = [
        make_response(9, "a", "older"),
        make_response(2, "a", "lower id", day=1),
        tied,
        tied,
    ]
    rows += [
        make_response(4, "a", "failed", day=2, status=500),
        make_response(5, "a", None, day=3),
    ]
    rows += [
        make_response(6, "b", "é"),
        make_response(7, "B", "timed out", status=None),
    ]
    log_df = table(spark, "player_docs", rows)
    assert to_sorted_rows(get_latest_responses(log_df), "url", "body") == [
        ("a", ""),
        ("b", "é"),
    ]
    assert to_sorted_rows(summarize_fetches(log_df)) == [
        ("B", None, None, None, 1, 1, None),
        ("a", 3, tied["fetched_at"], 0, 5, 2, 200),
        ("b", 6, BASE_TIME, 2, 1, 0, 200),
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_selects_requested_urls_with_and_without_broadcast(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("matchmart.sources.responses.BROADCAST_ROWS", broadcast_rows)
    log_df = table(
        spark,
        "player_docs",
        [
            make_response(1, "a", "old"),
            make_response(2, "a", "new"),
            make_response(3, "b", "unwanted"),
        ],
    )
    urls_df = spark.createDataFrame(
        [("a",), ("a",), ("never fetched",), (None,)], "url string"
    )
    assert to_sorted_rows(
        get_latest_responses_for_urls(log_df, urls_df), "url", "body"
    ) == [("a", "new")]


def test_parse_histories_requires_valid_json_object_with_history_array(spark):
    parsed_df = parse_histories(make_response_log(spark, *VERDICTS))
    assert dict(to_sorted_rows(parsed_df, "body", "verdict")) == VERDICTS
    assert to_sorted_rows(extract_history_rows(parsed_df), "url", "entry_no") == [
        ("u1", 0),
        ("u2", 0),
        ("u2", 1),
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    mistyped = make_history_entry(
        1,
        kickoff="2022-08-06T00:30:00+02:00",
        minutes="90",
        total_points=1.5,
        bps=[1],
        ict_index="NaN",
    )
    valid = make_history_entry(
        1, gw=2, minutes=90, total_points=-1, bps=3, ict_index="4.5"
    )
    overflowing = make_history_entry(
        1, gw=3, kickoff=None, minutes=2**31, total_points=True, ict_index=2.5
    )
    history_df = extract_history_rows(
        parse_histories(
            make_response_log(spark, history(mistyped, valid, "no record", overflowing))
        )
    )
    assert to_sorted_rows(
        history_df,
        "entry_no",
        "gw",
        "kickoff_time",
        "minutes",
        "points",
        "bps",
        "ict_index",
    ) == [
        (0, 1, datetime(2022, 8, 5, 22, 30), None, None, None, None),
        (1, 2, datetime(2022, 8, 5, 19), 90, -1, 3, 4.5),
        (2, None, None, None, None, None, None),
        (3, 3, None, None, None, None, 2.5),
    ]


def test_player_dimension_requires_position_from_same_snapshot(spark):
    player = make_element(
        1, web_name=' Zoë "Z" ', selected_by_percent="4.2", code=3_000_000_000
    )
    bodies = [
        snapshot(
            player,
            player,
            make_element(2, selected_by_percent="n/a", now_cost="n/a"),
            make_element(3, element_type=9),
        ),
        '{"elements": [{"id": 4, "element_type": 3}], "teams": [], "element_types": []}',
        '{"elements": [{"id": 5, "element_type": 3}], "element_types": [{"id": 3}]}',
        snapshot(),
    ]
    snapshots_df = parse_snapshots(make_response_log(spark, *bodies))
    columns = (
        "player_id",
        "player_code",
        "player_name",
        "price",
        "selected_by_percent",
        "position_code",
    )
    assert to_sorted_rows(player_info(snapshots_df), *columns) == [
        (1, 3_000_000_000, ' Zoë "Z" ', 50, 4.2, "MID"),
        (1, 3_000_000_000, ' Zoë "Z" ', 50, 4.2, "MID"),
        (2, None, None, None, None, "MID"),
    ]
    assert extract_api_positions(snapshots_df).count() == 4


def test_snapshot_dimensions_returns_positions_players_and_teams(run_on):
    player = dict(code=7, id=1, element_type=9, team=2, team_code=30, now_cost=45)
    player |= dict(web_name=" Zoë ", selected_by_percent="n/a")
    team = dict(
        code=30,
        id=2,
        name="Harbour",
        short_name="HAR",
        played=8,
        win=5,
        draw=2,
        loss=1,
        position=3,
        points=17,
    )
    goalkeeper = dict(
        id=1,
        singular_name="Goalkeeper",
        singular_name_short="GKP",
        plural_name="Goalkeepers",
    )

    def make_body(elements: list, teams: list, *positions: dict) -> str:
        return json.dumps(dict(elements=elements, teams=teams, element_types=positions))

    log = [
        make_response(1, "one", make_body([dict(id=99)], [dict(id=99)], dict(id=99))),
        make_response(
            2,
            "one",
            make_body(
                [player, {**player, "first_name": "Z"}], [team, team], goalkeeper
            ),
            day=1,
        ),
        make_response(3, "one", make_body([], []), day=2, status=500),
        make_response(
            4,
            "two",
            make_body(
                [dict(id=5, now_cost="50")],
                [dict(id=6, win=1.5, points=-3)],
                goalkeeper,
                dict(id=1),
            ),
        ),
        make_response(5, "three", json.dumps(dict(elements=[player], teams=[team]))),
    ]
    rows = (
        run_on(snapshot_dimensions, snapshot_docs=log)
        .orderBy("source_table", "id", "plural_name")
        .collect()
    )
    non_null_fields = [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in rows
    ]
    assert [(row.pop("source_table"), row) for row in non_null_fields] == [
        *(("element_types", position) for position in (dict(id=1), goalkeeper)),
        *(("players", record) for record in (player, player, dict(id=5))),
        *(("teams", record) for record in (team, team, dict(id=6, points=-3))),
    ]
