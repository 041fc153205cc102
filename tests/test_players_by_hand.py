"""Tests for player analytics on synthetic tables, with all expected values calculated by hand."""

from math import exp

import pytest

from matchmart.analytics import queries
from tests.building import make_player_fact
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.season import make_season_tables


@pytest.fixture
def run_on_facts(run_on):
    """Run a query on fact tuples of player, fixture and the named columns. Every row is loaded twice.

    Fixtures 1 and 101 kick off at the same time, a week before fixture 2.
    """

    def run(query, columns: str, rows: list[tuple], **tables):
        facts = [
            make_player_fact(player, fixture, **dict(zip(columns.split(), values)))
            for player, fixture, *values in rows
        ]
        return run_on(query, player_archive=facts + facts, **tables)

    return run


def test_cube_distinguishes_null_values_from_rolled_up_columns(run_on_facts):
    rows = [(1, 1, "MID", True, 90, 5, 1, 0.5), (1, 2, "MID", False, 10, 1)]
    rows += [(2, 1, None, True, 0, -1), (3, 1, None, None, 5)]
    cube_df = run_on_facts(
        queries.dashboard_cube,
        "position_code was_home minutes points goals_scored xg",
        rows,
    )
    assert to_sorted_rows(cube_df.groupBy("rolled_up").sum("points")) == [
        (grouping_id, 5) for grouping_id in range(16)
    ]
    assert to_sorted_rows(cube_df.where("rolled_up IN (3, 13, 15)")) == [
        (3, "Top-League", 1, None, None, 2, 2, 95, 4, 1, 0.5),
        (3, "Top-League", 2, None, None, 1, 1, 10, 1, 0, 0.0),
        (13, None, None, "MID", None, 2, 1, 100, 6, 1, 0.5),
        (13, None, None, None, None, 1, 1, 5, -1, 0, 0.0),
        (15, None, None, None, None, 3, 2, 105, 5, 1, 0.5),
    ]


def test_dashboard_extract_is_not_inflated_by_crosswalk_duplicates(run_on):
    tables = make_season_tables()
    extract_df = run_on(
        queries.player_dashboard_extract,
        **{**tables, "player_map": tables["player_map"] * 2}
    )
    assert_rows_equal(
        extract_df.select(
            "player_id",
            "team_name",
            "fixtures",
            "minutes",
            "points",
            "xg",
            "xcs",
            "unmatched_minutes",
        ),
        [
            (18, "Hillside FC", 1, 1, 1, 0.0, exp(-0.9), 0),
            (19, "Hillside FC", 2, 135, 9, 0.6, exp(-0.9), 0),
            (30, "Hillside FC", 1, 90, 2, 0.0, 0.0, 90),
            (99, "Harbour, The", 0, 0, 0, 0.0, 0.0, 0),
            (159, "Harbour, The", 1, 90, -1, 0.0, exp(-1), 0),
            (162, "Harbour, The", 1, 0, 0, 0.0, 0.0, 0),
        ],
    )


def test_season_totals_compare_goals_with_xg_only_when_both_are_non_null(run_on_facts):
    rows = [
        (1, 1, 7, 90, 6, 1, 1, 0.25, None),
        (1, 101, 8, 45, None, 2, 0, None, None),
        (2, 1, 7, 0, 1, 0, 1, None, 0.5),
    ]
    assert_rows_equal(
        run_on_facts(
            queries.player_season_totals,
            "team_id minutes points goals_scored assists xg xa",
            rows,
        ),
        [
            (1, 8, 2, 135, 6, 3, 1, 0.25, 0.0, 0.0, 4.0, 1 / 6, 0.75, None),
            (2, 7, 0, 0, 1, 0, 1, 0.0, 0.0, 0.5, None, None, None, 0.5),
        ],
    )


def test_player_form_and_droughts_use_only_preceding_fixtures(run_on_facts):
    rows = [
        (1, 1, 90, 2, 0, 0.5),
        (1, 101, 80, 7, 1, 0.25),
        (1, 2, 0, None),
        (1, 3, 10, 1),
        (1, 4, 20, 1),
        (1, 5),
        (1, 6),
    ]
    assert_rows_equal(
        run_on_facts(queries.player_form, "minutes points assists xa", rows).drop(
            "player_id"
        ),
        [
            (1, 0, 0, 0, 0.0, 0),
            (101, 1, 90, 2, 0.5, 1),
            (2, 2, 170, 9, 0.75, 0),
            (3, 3, 170, 9, 0.75, 0),
            (4, 4, 180, 10, 0.75, 1),
            (5, 5, 200, 11, 0.75, 2),
            (6, 5, 110, 9, 0.25, 2),
        ],
    )


def test_expected_points_replace_actual_stats_with_expected_stats(run_on_facts):
    rows = [
        (1, 1, "DEF", 60, 12, 1, 1, 0.5, None),
        (2, 1, "DEF", 59, 1, 0, 0, None, 0.5),
        (3, 1, None, 90, 2, 0, 0, 0.5),
    ]
    rows += [(4, 1, "MID", 90, 2, None, 0, 0.2), (4, 2, "MID", 90, None, 0, 1)]
    match = dict(fixture_id=1, home_id=2, away_id=1, home_xg=1.0, away_xg=3.0)
    columns = "position_code minutes points goals_scored clean_sheets xg xa"
    assert_rows_equal(
        run_on_facts(
            queries.expected_player_points, columns, rows, match_archive=[match]
        ),
        [
            (1, 1, 12, 5 + 4 * exp(-1)),
            (2, 1, 1, 2.5),
            (3, 1, 2, 4.0),
            (4, 2, 2, 3 + exp(-1)),
        ],
        tolerance=1e-6,
    )


def test_best_value_breaks_ties_by_points_then_lowest_id(run_on_facts):
    rows = [(player, 1, "MID", 450, 50, 50) for player in range(10, 20)] + [
        (20, 1, "MID", 450, 100, 100)
    ]
    rows += [(21, 1, "DEF", 400, 80, 99), (21, 101, "MID", 50, None, 40)]
    rows += [
        (1, 1, "MID", 449, 900, 1),
        (2, 1, None, 900, 900, 1),
        (3, 1, "MID", 900, 900, 0),
    ]
    best_value_df = run_on_facts(
        queries.best_value_players, "position_code minutes points price", rows
    )
    assert to_sorted_rows(best_value_df, "place", "player_id", "points_per_price") == [
        (1, 21, 2.0),
        (2, 20, 1.0),
        *((rank, rank + 7, 1.0) for rank in range(3, 11)),
    ]


def test_percentiles_are_equal_for_ties_and_ignore_nulls(run_on_facts):
    rows = [
        (1, 1, "MID", 1, -1, 0.5),
        (2, 1, "MID", 1, 2),
        (3, 1, "MID", 1, 2, 0.1),
        (4, 1, "MID", 1, 9),
        (5, 1, "MID", 1),
    ]
    rows += [(6, 1, "MID", 0, 99), (7, 1, None, 1, 99), (8, 1, "mid", 1, 0)]
    percentiles_df = run_on_facts(
        queries.position_percentiles, "position_code minutes points xg", rows
    )
    assert to_sorted_rows(
        percentiles_df,
        "player_id",
        "points_percentile",
        "xg_percentile",
        "ict_percentile",
    ) == [
        (1, 0.25, 1.0, None),
        (2, 0.75, None, None),
        (3, 0.75, 0.5, None),
        (4, 1.0, None, None),
        (5, None, None, None),
        (8, 1.0, None, None),
    ]


def test_ownership_movers_compare_with_previous_non_null_gameweek(run_on_facts):
    latest_owner_counts = {1: 15, 2: 15, 3: 15, 4: 15, 5: 15, 6: 19, 7: 10, 8: 3}
    rows = [
        (player, fixture, owners)
        for player in latest_owner_counts
        for fixture, owners in ((1, 10), (2, None), (3, latest_owner_counts[player]))
    ]
    movers_df = run_on_facts(queries.ownership_movers, "selected", [*rows, (8, 103, 4)])
    assert to_sorted_rows(
        movers_df,
        "gw",
        "direction",
        "place",
        "player_id",
        "previous_gw",
        "owner_change",
    ) == [
        (3, "in", 1, 6, 1, 9),
        *((3, "in", player + 1, player, 1, 5) for player in range(1, 5)),
        (3, "out", 1, 8, 1, -6),
    ]


def test_team_of_the_week_has_valid_formation(run_on_facts):
    points_by_position = {
        "GKP": [9, 9],
        "DEF": [1, 1, 1, 1],
        "MID": [8, 8, 8, 8, 8, 8],
        "FWD": [5, 1],
        None: [50],
    }
    candidates = [
        (code, points)
        for code, scores in points_by_position.items()
        for points in scores
    ]
    rows = [(player, 1, *candidate) for player, candidate in enumerate(candidates)] + [
        (12, 101, "FWD", 4)
    ]
    lineup_df = run_on_facts(queries.team_of_the_week, "position_code points", rows)
    assert [player for (player,) in to_sorted_rows(lineup_df, "player_id")] == [
        0,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        10,
        12,
    ]
    assert to_sorted_rows(lineup_df.where("points = 9"), "player_id", "captain") == [
        (0, True),
        (12, False),
    ]


def test_teammate_correlation_requires_five_shared_60_minute_appearances(run_on_facts):
    points_by_player = {
        1: [1, 2, 3, 4, 5],
        2: [2, 1, 4, 3, 5],
        3: [2, 2, 2, 2, 2],
        4: [1, 2, 3, 4, None],
    }
    rows = [
        (player, fixture, 60, points)
        for player in points_by_player
        for fixture, points in enumerate(points_by_player[player])
    ]
    rows += [(5, fixture, 59 + bool(fixture), fixture) for fixture in range(5)]
    assert_rows_equal(
        run_on_facts(queries.teammate_correlation, "minutes points", rows),
        [(1, 1, 2, 5, 30, 0.8), (1, 1, 3, 5, 25, None), (1, 2, 3, 5, 25, None)],
    )


def test_points_are_broken_down_by_scoring_rule(run_on_facts):
    columns = "position_code minutes points goals_scored assists clean_sheets saves goals_conceded yellow_cards bonus"
    rows = [
        (1, 1, "GKP", 60, 2, 0, 0, 0, 5, 3, 0, 0),
        (1, 2, "GKP", 59, 0, 0, 0, 0, 1, 1, 1, 0),
    ]
    rows += [(2, 1, "MID", 90, 15, 1, 1, 1, 0, 4, None, 3)]
    assert to_sorted_rows(run_on_facts(queries.scoring_breakdown, columns, rows)) == [
        (1, 2, 3, 0, 0, 0, 1, 0, -1, -1, 0),
        (2, 15, 2, 5, 3, 1, 0, 3, 0, 0, 1),
    ]
