"""Compare team ratings with pure Python references on both the single-task and distributed paths."""

import math
from collections import defaultdict
from itertools import product
from statistics import fmean

import pytest

from matchmart.models.elo import elo_ratings
from matchmart.models.places import estimate_place_probabilities
from matchmart.models.projection import (
    TYPICAL_XG,
    project_league_table,
    forecast_season,
)
from matchmart.models.strength import team_strength_ratings
from tests.building import random_matches, read_rows, table
from tests.comparing import assert_rows_equal, to_sorted_rows


def elo_match_by_match(matches: list[dict]):
    ratings = defaultdict(lambda: 1500.0)
    valid_matches = [
        m
        for m in matches
        if None not in (m["match_date"], m["home_goals"], m["away_goals"])
    ]
    for match in sorted(
        valid_matches, key=lambda m: (m["match_date"], m["fixture_id"])
    ):
        home, away = (
            (match["league_id"], match[side]) for side in ("home_id", "away_id")
        )
        if home != away:
            ratings_before = ratings[home], ratings[away]
            expected = 1 / (1 + 10 ** ((ratings[away] - ratings[home] - 60) / 400))
            result = (
                0.5
                if match["home_goals"] == match["away_goals"]
                else match["home_goals"] > match["away_goals"]
            )
            ratings[home] += 20 * (result - expected)
            ratings[away] -= 20 * (result - expected)
            yield match["fixture_id"], match[
                "league_id"
            ], *ratings_before, expected, ratings[home], ratings[away]


def filter_valid_xg(matches: list[dict]) -> list[dict]:
    return [
        m
        for m in matches
        if all(m[xg] is not None and m[xg] >= 0 for xg in ("home_xg", "away_xg"))
    ]


def strength_by_plain_iteration(matches: list[dict]):
    valid_matches = filter_valid_xg(matches)
    for league in {match["league_id"] for match in valid_matches}:
        league_matches = [
            match for match in valid_matches if match["league_id"] == league
        ]
        attacks, defences = defaultdict(list), defaultdict(list)
        for side, opp_side in (("home", "away"), ("away", "home")):
            baseline = fmean(match[f"{side}_xg"] for match in league_matches)
            for match in league_matches:
                attacks[match[f"{side}_id"]].append(
                    (match[f"{side}_xg"], baseline, match[f"{opp_side}_id"])
                )
                defences[match[f"{opp_side}_id"]].append(
                    (match[f"{side}_xg"], baseline, match[f"{side}_id"])
                )

        def compute_ratings(rows_by_team: dict, opp_ratings: dict) -> dict:
            return {
                team: (5 + sum(xg for xg, _, _ in rows))
                / (5 + sum(base * opp_ratings[opp] for _, base, opp in rows))
                for team, rows in rows_by_team.items()
            }

        attack = defence = dict.fromkeys(attacks, 1.0)
        for _ in range(400):
            attack = compute_ratings(attacks, defence)
            defence = compute_ratings(defences, attack)
        yield from (
            (league, team, len(attacks[team]), attack[team], defence[team])
            for team in attacks
        )


RATINGS = [
    (elo_ratings, elo_match_by_match),
    (team_strength_ratings, strength_by_plain_iteration),
]


@pytest.mark.parametrize(("rate", "brute_force"), RATINGS)
def test_ratings_match_reference_on_sample_data(spark, sample, rate, brute_force):
    matches = read_rows(sample, "match_archive")
    assert_rows_equal(
        rate(table(spark, "match_archive", matches)), brute_force(matches)
    )


@pytest.mark.parametrize(("rate", "brute_force"), RATINGS)
def test_ratings_match_reference_with_team_skew(spark, limit_groups, rate, brute_force):
    limit_groups(50)
    matches = [{**match, "home_id": 1} for match in random_matches(320, teams=150)]
    assert_rows_equal(
        rate(table(spark, "match_archive", matches)), brute_force(matches)
    )


@pytest.mark.parametrize("group_limit", [50, 1000])
@pytest.mark.parametrize(("rate", "brute_force"), RATINGS)
def test_ratings_match_reference_with_league_skew(
    spark, limit_groups, rate, brute_force, group_limit
):
    limit_groups(group_limit)
    matches = random_matches(150)
    assert_rows_equal(
        rate(table(spark, "match_archive", matches)), brute_force(matches)
    )


def test_projected_table_adds_expected_points_for_unplayed_matches(spark):
    matches = random_matches(60, teams=5) + [
        dict(random_matches(1)[0], league_id=3, home_xg=None, home_goals=None)
    ]
    ratings = defaultdict(
        lambda: (1, 1),
        {row[:2]: row[3:] for row in strength_by_plain_iteration(matches)},
    )

    def forecast_xg(match: dict, team_side: str, opp_side: str) -> float:
        league_matches = [
            m for m in filter_valid_xg(matches) if m["league_id"] == match["league_id"]
        ]
        mean = (
            fmean(m[f"{team_side}_xg"] for m in league_matches)
            if league_matches
            else TYPICAL_XG[team_side]
        )
        (attack, _), (_, defence) = (
            ratings[match["league_id"], match[f"{side}_id"]]
            for side in (team_side, opp_side)
        )
        return mean * attack * defence

    def poisson_pmf(mean: float) -> list[tuple[int, float]]:
        return [
            (goals, math.exp(-mean) * mean**goals / math.factorial(goals))
            for goals in range(26)
        ]

    points = defaultdict(float)
    for match, sides in product(matches, (("home", "away"), ("away", "home"))):
        goal_pmfs = [[(match[f"{side}_goals"], 1)] for side in sides]
        if None in (match["home_goals"], match["away_goals"]):
            goal_pmfs = [
                poisson_pmf(forecast_xg(match, *sides)),
                poisson_pmf(forecast_xg(match, *sides[::-1])),
            ]
        expected_points = sum(
            p * q * (3 * (gf > ga) + (gf == ga))
            for (gf, p), (ga, q) in product(*goal_pmfs)
        )
        points[str(match["league_id"]), str(match[f"{sides[0]}_id"])] += expected_points

    schedule = table(spark, "match_archive", matches).selectExpr(
        *(
            "string(league_id) AS url",
            "fixture_id AS seq",
            "gw",
            "home_goals || '–' || away_goals AS score",
        ),
        *(
            "string(home_id) AS home_name",
            "string(away_id) AS away_name",
            "home_xg",
            "away_xg",
        ),
    )
    projected = to_sorted_rows(
        project_league_table(schedule),
        "url",
        "projected_place",
        "team_name",
        "projected_points",
    )
    assert projected == sorted(projected, key=lambda row: (row[0], -row[3], row[2]))
    assert {(url, team): total for url, _, team, total in projected} == pytest.approx(
        points, abs=1e-6
    )


def make_schedule(spark, *matches: tuple):
    columns = "gw int, home_name string, away_name string, score string, home_xg double, away_xg double"
    rows = [("s", seq, *match) for seq, match in enumerate(matches)]
    return spark.createDataFrame(rows, f"url string, seq int, {columns}")


def test_projected_table_counts_null_gameweek_win_and_skips_repeated_header(spark):
    header = (None, "Home", "Away", "Score", None, None)
    schedule = make_schedule(
        spark, (1, "A", "B", "1–0", 1.0, 1.0), header, (None, "B", "A", "0–2", 1.0, 1.0)
    )
    assert to_sorted_rows(
        project_league_table(schedule), "team_name", "played", "points"
    ) == [("A", 2, 6), ("B", 2, 0)]


@pytest.mark.parametrize("results_per_task", [10**9, 30_000])
def test_place_probabilities_approximate_exhaustive_enumeration(
    spark, monkeypatch, results_per_task
):
    monkeypatch.setattr("matchmart.models.places._RESULTS_PER_TASK", results_per_task)
    played = [(1, "A", opp, "2–0", 2.0, 0.5) for opp in "BCD"] + [
        (2, "B", "C", "1–1", 1.0, 1.4)
    ]
    unplayed = [
        (3, home, away, None, None, None) for home, away in ("BD", "DC", "CB", "BA")
    ]
    season = forecast_season(make_schedule(spark, *played, *unplayed))
    remaining = season.where("home_goals IS NULL").collect()
    exact = defaultdict(float)
    for scenario in product(
        [("home_win", 3, 0), ("draw", 1, 1), ("away_win", 0, 3)], repeat=len(remaining)
    ):
        points = {"A": 9, "B": 1, "C": 1, "D": 0}
        for match, (_, home_points, away_points) in zip(remaining, scenario):
            points[match.home_name] += home_points
            points[match.away_name] += away_points
        prob = math.prod(
            match[outcome] for match, (outcome, *_) in zip(remaining, scenario)
        )
        ranked_points = sorted(points.values(), reverse=True)
        for (team, team_points), (place, place_points) in product(
            points.items(), enumerate(ranked_points, 1)
        ):
            exact[team, place] += (
                prob * (team_points == place_points) / ranked_points.count(team_points)
            )
    rows = to_sorted_rows(estimate_place_probabilities(season))
    estimated = {(team, place): prob for _, team, place, prob in rows}
    assert estimated == pytest.approx(exact, abs=0.02) and all(
        estimated[key] == 0 for key in exact if not exact[key]
    )
    for team_or_place in (*"ABCD", 1, 2, 3, 4):
        assert sum(
            prob for key, prob in estimated.items() if team_or_place in key
        ) == pytest.approx(1, abs=1e-9)
    assert to_sorted_rows(estimate_place_probabilities(season.repartition(3))) == rows
