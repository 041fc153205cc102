"""Test forecast accuracy on holdout data, and check profiles and transfer plans against Python implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, product
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchmart.models import forecasts, queries, transfers
from matchmart.models.club_squads import solve_squad_by_clubs
from matchmart.models.outlook import get_upcoming_fixtures
from matchmart.settings import (
    MIN_STARTERS,
    LAST_SAVED_DAY,
    MAX_STARTERS,
    SQUAD_POSITION_QUOTAS,
    TRAINING_CUTOFF,
)
from tests.building import (
    POSITIONS,
    make_element,
    make_history_entry,
    make_player_fact,
    history,
    player_url,
    random_facts,
    random_matches,
    read_rows,
    make_response,
    snapshot,
    table,
    write_input_folder,
)
from tests.comparing import assert_rows_equal, to_sorted_rows, run_reference_sql


def split_facts(data_dir: str) -> tuple[list[dict], list[dict]]:
    facts = run_reference_sql("distinct_facts", data_dir).to_pylist()
    training = [row for row in facts if row["kickoff_time"].date() < TRAINING_CUTOFF]
    return training, [
        row for row in facts if row["kickoff_time"].date() >= TRAINING_CUTOFF
    ]


@pytest.mark.parametrize(
    ("query", "outcome", "allowed_error"),
    [
        (queries.predict_player_points, lambda row: row["points"] or 0, 0.95),
        (queries.predict_playing_time, lambda row: (row["minutes"] or 0) >= 60, 0.8),
    ],
)
def test_player_forecasts_beat_training_mean_baseline(
    spark, sample, query, outcome, allowed_error
):
    training, holdout = split_facts(sample)
    predictions = to_sorted_rows(query(spark, sample))
    actuals = [(row["player_id"], row["fixture_id"], outcome(row)) for row in holdout]
    assert_rows_equal((row[:3] for row in predictions), actuals)
    mean = fmean(map(outcome, training))
    mse = fmean((actual - forecast) ** 2 for *_, actual, forecast in predictions)
    assert mse <= allowed_error * fmean((outcome(row) - mean) ** 2 for row in holdout)


def test_match_forecasts_beat_class_prior_baseline(spark, large_sample):
    matches = read_rows(large_sample, "match_archive")
    outcomes = [
        (
            m,
            (
                "draw"
                if m["home_goals"] == m["away_goals"]
                else "home" if m["home_goals"] > m["away_goals"] else "away"
            ),
        )
        for m in matches
        if None not in (m["match_date"], m["home_goals"], m["away_goals"])
    ]
    class_counts = Counter(
        outcome for match, outcome in outcomes if match["match_date"] < TRAINING_CUTOFF
    )
    holdout = [
        (match["fixture_id"], outcome)
        for match, outcome in outcomes
        if match["match_date"] >= TRAINING_CUTOFF
    ]
    predictions = queries.predict_match_outcome(spark, large_sample).collect()
    assert_rows_equal((row[:2] for row in predictions), holdout)
    assert all(
        min(row[2:]) > 0 and sum(row[2:]) == pytest.approx(1) for row in predictions
    )
    log_loss = fmean(-math.log(row[f"p_{row.outcome}"]) for row in predictions)
    assert log_loss < fmean(
        -math.log(class_counts[outcome] / class_counts.total())
        for _, outcome in holdout
    )


MODELS = {
    "points": lambda facts_df, matches_df, cutoff: forecasts.predict_player_points(
        facts_df, matches_df, cutoff
    ).drop("points"),
    "time": lambda facts_df, matches_df, cutoff: forecasts.predict_playing_time(
        facts_df, cutoff
    ).drop("played_hour"),
    "result": lambda facts_df, matches_df, cutoff: forecasts.predict_match_outcome(
        matches_df, cutoff
    ).drop("outcome"),
}


@pytest.mark.parametrize("model", MODELS)
def test_forecasts_do_not_leak_same_day_or_future_data(spark, model):
    cutoff = date(2021, 9, 10)
    target_date = date(2021, 9, 18)
    facts_df = table(spark, "player_archive", random_facts())
    matches_df = table(spark, "match_archive", random_matches(400))

    def perturb_metrics(df, date_column: str, metrics: list[str]):
        is_on_or_after_target = F.col(date_column).cast("date") >= target_date
        return df.withColumns(
            {
                name: F.when(is_on_or_after_target, 90 - F.col(name)).otherwise(
                    F.col(name)
                )
                for name in metrics
            }
        )

    perturbed_facts_df = perturb_metrics(
        facts_df, "kickoff_time", ["minutes", "points", "xg", "xa"]
    ).repartition(3)
    perturbed_matches_df = perturb_metrics(
        matches_df, "match_date", ["home_goals", "home_xg", "away_xg"]
    ).repartition(3)
    source_df, date_column = (
        (matches_df, "match_date") if model == "result" else (facts_df, "kickoff_time")
    )
    target_fixtures_df = source_df.where(
        F.col(date_column).cast("date") == target_date
    ).select("fixture_id")
    before, after = (
        to_sorted_rows(
            MODELS[model](*inputs, cutoff).join(
                target_fixtures_df, "fixture_id", "left_semi"
            )
        )
        for inputs in (
            (facts_df, matches_df),
            (perturbed_facts_df, perturbed_matches_df),
        )
    )
    assert before
    assert_rows_equal(after, before)


@pytest.mark.parametrize("cutoff", [date(2021, 1, 1), date(2021, 8, 8)])
@pytest.mark.parametrize("model", MODELS)
def test_forecasts_are_finite_with_little_or_no_training_data(spark, model, cutoff):
    base_match = dict(
        league_id=1,
        competition="Top-League",
        home_id=1,
        away_id=2,
        home_goals=1,
        away_goals=0,
    )
    matches = [
        dict(base_match, fixture_id=day, match_date=date(2021, 8, day))
        for day in (7, 14)
    ]
    inputs = table(
        spark, "player_archive", [make_player_fact(1, 0), make_player_fact(2, 1)]
    ), table(spark, "match_archive", matches)
    predictions = to_sorted_rows(MODELS[model](*inputs, cutoff))
    assert predictions and np.isfinite(predictions).all()


def compute_standardized_profiles(data_dir: str) -> tuple[list[int], np.ndarray]:
    sums = defaultdict(lambda: np.zeros(6))
    for row in run_reference_sql("distinct_facts", data_dir).to_pylist():
        sums[row["player_id"]] += [
            row[name] or 0
            for name in ("minutes", "xg", "xa", "influence", "bps", "saves")
        ]
    eligible_players = sorted(
        player for player, totals in sums.items() if totals[0] >= 450
    )
    rates = np.array(
        [90 * sums[player][1:] / sums[player][0] for player in eligible_players]
    )
    return eligible_players, (rates - rates.mean(axis=0)) / np.where(
        rates.std(axis=0) > 0, rates.std(axis=0), 1
    )


@pytest.fixture(scope="module")
def small_archive(tmp_path_factory):
    return write_input_folder(
        tmp_path_factory.mktemp("archive"), player_archive=random_facts()
    )


@pytest.mark.parametrize("folder", ["sample", "small_archive"])
def test_similar_players_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    players, profiles = compute_standardized_profiles(data_dir)
    for player, profile in zip(players, profiles):
        distances = np.linalg.norm(profiles - profile, axis=1)
        # Distances that differ only by floating-point noise are ties, broken by the lowest ID.
        nearest = [
            neighbor
            for neighbor in np.argsort(distances.round(12), kind="stable")[:6]
            if players[neighbor] != player
        ]
        expected += [
            (player, rank, players[neighbor], distances[neighbor])
            for rank, neighbor in enumerate(nearest[:5], 1)
        ]
    assert_rows_equal(queries.similar_players(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["sample", "small_archive"])
def test_style_clusters_are_compact_converged_and_deterministic(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    players, profiles = compute_standardized_profiles(data_dir)
    assignments = to_sorted_rows(queries.player_style_clusters(spark, data_dir))
    ids, _, labels, distances = map(np.array, zip(*assignments))
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(6)])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(ids) == players
    assert distances == pytest.approx(centroid_distances[range(len(ids)), labels])
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (distances**2).sum() <= 0.35 * (profiles**2).sum()
    assert_rows_equal(queries.player_style_clusters(spark, data_dir), assignments)


@pytest.mark.parametrize("folder", ["large_sample", "sample"])
def test_gameweek_forecasts_beat_constant_baseline_on_holdout_weeks(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    actuals = Counter()
    history_rows = run_reference_sql("json_history_rows", data_dir)
    for player, _, gw, points in set(
        to_sorted_rows(history_rows, "player_id", "fixture_id", "gw", "points")
    ):
        actuals[player, gw] += points or 0
    forecast_df = queries.forecast_gameweek_points(
        spark, data_dir, run_date=date(2022, 8, 31), gameweeks=3
    )
    predictions = to_sorted_rows(forecast_df, "player_id", "gw", "forecast_points")
    pairs = [
        (points, actuals[player, gw])
        for player, gw, points in predictions
        if (player, gw) in actuals
    ]
    mean = fmean(actual for _, actual in pairs)
    mse = fmean((predicted - actual) ** 2 for predicted, actual in pairs)
    assert mse < 0.9 * fmean((mean - actual) ** 2 for _, actual in pairs)


def test_forecast_is_zero_for_blank_gameweek_and_doubled_for_double_gameweek(
    spark, tmp_path
):
    fixtures = [
        dict(
            league_id=1,
            gw=gw,
            match_date=date(2022, 10, gw),
            home_id=home,
            away_id=away,
        )
        for gw, home, away in [(9, 1, 2), (9, 2, 1), (9, 2, 1), (10, 2, 3)]
    ]
    data_dir = write_input_folder(
        tmp_path,
        fixture_list=fixtures,
        snapshot_docs=[
            make_response(1, "s", snapshot(make_element(5), make_element(5)))
        ],
        player_archive=[
            make_player_fact(5, fixture_id, points=2) for fixture_id in range(3)
        ],
    )
    forecast_df = queries.forecast_gameweek_points(spark, data_dir)
    assert to_sorted_rows(
        forecast_df, "player_id", "gw", "fixtures", "forecast_points"
    ) == [(5, 9, 2, 4.0), (5, 10, 0, 0.0)]


def make_fixture(
    gw: int | None, day_offset: int, home_id: int, away_id: int, league_id: int = 1
) -> dict:
    return dict(
        league_id=league_id,
        gw=gw,
        match_date=LAST_SAVED_DAY + timedelta(day_offset),
        home_id=home_id,
        away_id=away_id,
    )


def test_rescheduled_fixture_creates_blank_gameweek_but_missing_fixture_does_not(spark):
    fixtures = [make_fixture(2, 14, home, home + 1) for home in (1, 5, 7)]
    fixtures += [make_fixture(1, 7, 7, 8), make_fixture(2, 14, 6, 5)]
    upcoming_df = get_upcoming_fixtures(
        table(spark, "fixture_list", fixtures), LAST_SAVED_DAY, count=2
    )
    counts_df = (
        upcoming_df.where("team_id IN (1, 5)").groupBy("team_id", "gw").sum("chance")
    )
    assert to_sorted_rows(counts_df) == [
        (1, 1, 1.0),
        (1, 2, 1.0),
        (5, 1, 0.0),
        (5, 2, 2.0),
    ]


def test_second_fixture_is_counted_regardless_of_date_offset_from_gameweek(spark):
    fixtures = [
        make_fixture(1, 7, home, home + 1, offset)
        for offset in range(1, 11)
        for home in (1, 3, 5)
    ]
    fixtures += [make_fixture(1, 7 + offset, 1, 3, offset) for offset in range(1, 11)]
    upcoming_df = get_upcoming_fixtures(
        table(spark, "fixture_list", fixtures), LAST_SAVED_DAY, count=1
    )
    counts_df = (
        upcoming_df.where("team_id = 1")
        .groupBy("league_id")
        .agg(F.sum("chance"), F.count_if("doubtful"))
    )
    assert to_sorted_rows(counts_df) == [
        (offset, 2.0, offset > 3) for offset in range(1, 11)
    ]


def test_postponed_fixture_is_deduplicated_and_assigned_to_gameweek_by_date(spark):
    fixtures = [
        make_fixture(gw, 7 * gw - 10, home, home + 1)
        for gw in range(1, 5)
        for home in (3, 5, 7, 9, 11, 13)
    ]
    postponed = [
        make_fixture(1, 10, 1, 2),
        make_fixture(None, 5, 2, 1),
        make_fixture(1, 17, 1, 4),
    ]
    upcoming_df = get_upcoming_fixtures(
        table(spark, "fixture_list", fixtures + postponed * 2), LAST_SAVED_DAY, count=2
    )
    assert to_sorted_rows(
        upcoming_df.where("team_id = 1"), "gw", "opponent_id", "was_home"
    ) == [(2, 2, False), (3, 2, True)]


def test_gameweek_forecast_learns_home_advantage_and_ignores_data_after_run_date(
    run_on,
):
    def make_history_json(gameweeks: int, home_points: int) -> str:
        kickoffs = {
            gw: f"{date(2022, 8, 6) + timedelta(weeks=gw)}T15:00:00Z"
            for gw in range(gameweeks)
        }
        points = [
            dict(was_home=True, total_points=home_points),
            dict(was_home=False, total_points=2),
        ]
        return history(
            *(
                make_history_entry(5, gw, 2, kickoff, value=50, **points[gw % 2])
                for gw, kickoff in kickoffs.items()
            )
        )

    tables = dict(
        fixture_list=[make_fixture(9, 6, 1, 2), make_fixture(10, 13, 2, 1)],
        snapshot_docs=[make_response(1, "s", snapshot(make_element(5)), day=55)],
        player_docs=[
            make_response(1, player_url(5), make_history_json(8, home_points=8), day=55)
        ],
    )
    forecast = to_sorted_rows(run_on(queries.forecast_gameweek_points, **tables))
    assert forecast[0][-1] > forecast[1][-1] + 1
    tables["snapshot_docs"].append(
        make_response(
            2, "s", snapshot(make_element(5, 2, 1, 99), make_element(6)), day=56
        )
    )
    tables["player_docs"].append(
        make_response(2, player_url(5), make_history_json(10, home_points=0), day=70)
    )
    tables["player_archive"] = [make_player_fact(5, 70, points=9)]
    assert (
        to_sorted_rows(run_on(queries.forecast_gameweek_points, **tables)) == forecast
    )


@pytest.mark.parametrize("seed", range(8))
def test_squad_solver_with_club_limit_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    positions = np.repeat(
        POSITIONS, [quota + 2 for quota in SQUAD_POSITION_QUOTAS.values()]
    )
    clubs = rng.integers(7, size=23)
    prices = rng.choice([45, 60, 90], 23)
    scores = rng.integers(-3, 20, 23)
    position_combinations = (
        combinations(np.flatnonzero(positions == code), quota)
        for code, quota in SQUAD_POSITION_QUOTAS.items()
    )
    squads = np.array(
        [sum(selection, ()) for selection in product(*position_combinations)]
    )
    max_club_counts = np.array(
        [np.bincount(squad_clubs).max() for squad_clubs in clubs[squads]]
    )
    feasible_squads = squads[
        (max_club_counts <= 3) & (prices[squads].sum(axis=1) <= 1000)
    ]
    solution = sorted(solve_squad_by_clubs(positions, clubs, prices, scores, 1000, 3))
    assert (
        solution in feasible_squads.tolist() if len(feasible_squads) else not solution
    )
    assert scores[solution].sum() == scores[feasible_squads].sum(axis=1).max(initial=0)


def assert_valid_squad_plan(plan: list) -> None:
    rows_by_gameweek = defaultdict(list)
    previous_squads = {}
    for row in plan:
        rows_by_gameweek[row.league_id, row.gw].append(row)
    for (league, _), rows in sorted(rows_by_gameweek.items()):
        squad = [row for row in rows if row.action != "sell"]
        assert Counter(row.position_code for row in squad) == SQUAD_POSITION_QUOTAS
        assert max(Counter(row.team_id for row in squad).values()) <= 3
        assert {row.bank for row in rows} == {
            1000 - sum(row.price for row in squad)
        } and rows[0].bank >= 0
        assert {
            row.player_id for row in rows if row.action in ("keep", "sell")
        } == previous_squads.get(league, set())
        assert sum(row.action == "buy" for row in rows) <= 1
        previous_squads[league] = {row.player_id for row in squad}
        starter_counts = Counter(row.position_code for row in squad if row.starter)
        assert starter_counts.total() == 11
        assert all(
            MIN_STARTERS[code] <= starter_counts[code] <= MAX_STARTERS[code]
            for code in POSITIONS
        )
        assert [row.forecast_points for row in rows if row.captain] == [
            max(row.forecast_points for row in squad)
        ]


def test_sample_transfer_plans_satisfy_squad_constraints(spark, sample):
    plan = queries.plan_transfers(spark, sample).collect()
    assert any(row.action == "buy" for row in plan)
    assert_valid_squad_plan(plan)


def test_each_transfer_is_the_best_feasible_swap(spark):
    rng = random.Random(8)
    player_pool = {
        player: (POSITIONS[player % 4], rng.choice([45, 70, 110]))
        for player in range(160)
    }
    points = {
        (player, gw): rng.random() * player_pool[player][1] / 10
        for player in player_pool
        for gw in (1, 2, 3)
    }
    rows = [
        (1, gw, player, *player_pool[player], forecast)
        for (player, gw), forecast in points.items()
    ]
    rows += [
        (2, 1, 999, "GKP", 45, 1.0),
        *((1, gw, 998, "MID", None, 99.0) for gw in (1, 2, 3)),
    ]
    schema = "league_id bigint, gw int, player_id bigint, position_code string, price int, forecast_points double"
    forecast_df = spark.createDataFrame(rows, schema).withColumn(
        "team_id", F.col("player_id") % 7
    )
    plan = transfers.plan_transfers(forecast_df).collect()
    assert_valid_squad_plan(plan)
    assert {row.league_id for row in plan} == {1}
    for gw in (2, 3):
        discounted_points = {
            player: sum(
                points[player, gw + offset] * 0.8**offset for offset in range(4 - gw)
            )
            for player in player_pool
        }
        previous_squad = [
            row for row in plan if row.gw == gw - 1 and row.action != "sell"
        ]
        _, sold, bought = max(
            (
                discounted_points[player] - discounted_points[row.player_id],
                row.player_id,
                player,
            )
            for row in previous_squad
            for player in player_pool.keys() - {row.player_id for row in previous_squad}
            if player_pool[player][0] == row.position_code
            and player_pool[player][1] <= row.price + row.bank
            if sum(
                other.team_id == player % 7
                for other in previous_squad
                if other is not row
            )
            < 3
        )
        actual_transfers = {
            row.action: row.player_id
            for row in plan
            if row.gw == gw and row.action != "keep"
        }
        assert actual_transfers == {"sell": sold, "buy": bought}
