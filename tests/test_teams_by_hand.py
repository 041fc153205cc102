"""Tests for team analytics on synthetic tables with hand-computed expected values."""

from datetime import date
from math import exp

from matchmart.analytics import queries
from tests.building import (
    make_player_fact,
    make_report_link,
    make_response,
    make_schedule_page,
)
from tests.comparing import assert_rows_equal, to_sorted_rows


def make_match_archive(*matches: tuple, **extra_columns: list) -> list[dict]:
    """Build rows from tuples of home/away IDs, goals and xG. Each list in `extra_columns` has one value per match."""
    column_names = (
        "home_id",
        "away_id",
        "home_goals",
        "away_goals",
        "home_xg",
        "away_xg",
    )
    return [
        {
            "fixture_id": index,
            "league_id": 1,
            "competition": "Top",
            **dict(zip(column_names, match)),
        }
        | {name: values[index] for name, values in extra_columns.items()}
        for index, match in enumerate(matches)
    ]


def test_team_form_uses_previous_five_matches(run_on):
    results = [
        (1, 0, 4.0, 0.0),
        (0, 0, None, None),
        (0, 1, 1.0, 1.0),
        (2, 2),
        (3, 0),
        (0, 1),
        (9, 0),
        (9, 0),
    ]
    dates = [*(date(2021, 8, day) for day in (1, 1, 4, 5, 6, 7, 14)), None]
    form = run_on(
        queries.team_form,
        match_archive=make_match_archive(
            *((1, 2, *result) for result in results), match_date=dates
        ),
    )
    assert_rows_equal(
        form.where("side = 'home'").drop("side", "team_id"),
        [
            (0, 0, 0, None, None, None, None),
            (1, 1, 3, 4.0, 0.0, 1.0, 0),
            (2, 2, 4, 4.0, 0.0, 1.0, 3),
            (3, 3, 4, 2.5, 0.5, (1 + exp(-1)) / 2, 1),
            (4, 4, 5, 2.5, 0.5, (1 + exp(-1)) / 2, 1),
            (5, 5, 8, 2.5, 0.5, (1 + exp(-1)) / 2, 1),
            (6, 5, 5, 1.0, 1.0, exp(-1), 7),
        ],
    )


def test_calibration_bin_index_is_capped_at_nine(run_on):
    matches = make_match_archive(
        (1, 2, 0, 1, 0.0, 0.0), (1, 2, 0, None, 1.0, 1.0), (1, 2, 0, 0, -1.0, None)
    )
    assert_rows_equal(
        run_on(queries.clean_sheet_calibration, match_archive=matches),
        [("Top", 9, 2, 1.0, 0.5, 0.5), ("Top", 3, 1, exp(-1), 1.0, (1 - exp(-1)) ** 2)],
    )


def test_next_five_fixtures_are_ordered_by_date_opponent_and_venue(run_on):
    fixture_rows = [
        (25, 1, 9),
        (26, 3, 1),
        (26, 2, 1),
        (26, 1, 2),
        (26, 1, 2),
        (27, 1, 4),
        (28, 1, 5),
        (29, 1, 6),
        (26, 1, None),
    ]
    page = make_schedule_page(
        (
            1,
            "2022-08-05",
            "Two",
            1.0,
            "1–0",
            0.5,
            "Three",
            make_report_link("1-Top-League"),
        ),
        (
            2,
            "2022-08-12",
            "Three",
            "",
            "1–0",
            2.0,
            "Two",
            make_report_link("2-Top-League"),
        ),
    )
    upcoming_fixtures = run_on(
        queries.fixture_difficulty,
        fixture_list=[
            dict(match_date=date(2022, 9, day), home_id=home, away_id=away)
            for day, home, away in fixture_rows
        ],
        schedule_pages=[make_response(1, "s", page)],
        team_map=[dict(team_name="Two", team_id=2), dict(team_name="Three", team_id=3)],
    )
    assert_rows_equal(
        upcoming_fixtures.where("team_id = 1").drop("team_id", "match_date"),
        [
            (1, 2, True, 1.5, 0.5, exp(-1.5)),
            (2, 2, False, 1.5, 0.5, exp(-1.5)),
            (3, 3, False, 0.5, 1.5, exp(-0.5)),
            (4, 4, True, None, None, None),
            (5, 5, True, None, None, None),
        ],
    )


def test_blank_and_double_gameweeks_ignore_duplicate_and_incomplete_fixtures(run_on):
    fixture_rows = [
        (1, 1, 3),
        (1, 1, 3),
        (1, 2, 1),
        (2, 2, 3),
        (3, 1, None),
        (None, 1, 4),
    ]
    fixtures = [
        dict(league_id=1, gw=gw, home_id=home, away_id=away)
        for gw, home, away in fixture_rows
    ]
    assert to_sorted_rows(
        run_on(queries.blank_and_double_gameweeks, fixture_list=fixtures)
    ) == [
        (1, 1, 1, 2, "double", [2, 3]),
        (1, 1, 2, 0, "blank", []),
    ]


def test_points_conceded_are_averaged_over_all_team_matches(run_on):
    scores = [
        (1, 1, "MID", 6),
        (1, 1, "MID", 6),
        (2, 1, "DEF", -1),
        (3, 2, "mid", 4),
        (4, 2, None, 1),
        (5, 2, "FWD", None),
    ]
    facts = [
        make_player_fact(player, fixture, position_code=code, points=points)
        for player, fixture, code, points in scores
    ]
    assert_rows_equal(
        run_on(queries.points_conceded_by_position, player_archive=facts),
        [(1, 2, 2, 0.0, -0.5, 3.0, 0.0, 2.5)],
    )
