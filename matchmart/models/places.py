"""Estimate each team's finishing place probabilities by Monte Carlo simulation of the remaining season.

Places depend on all results jointly, so they are sampled. Every simulation assigns each place exactly
once, so probabilities sum to 1 per team and per place. A league's simulations are sharded across tasks
according to its size, and seeded by its URL and shard index, so the result is reproducible.
"""

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.operators.skew import prepare_skew_join_lookup, spread
from matchmart.runtime import materialize

# Limits the standard error of each probability to 0.005.
NUM_SIMULATIONS = 10_000

_RESULTS_PER_TASK = 20_000_000
_RESULTS_PER_BATCH = 1_000_000


def _count_finishing_places(points: np.ndarray) -> np.ndarray:
    """Return team-by-place counts over the simulations (rows) in `points`. Tied teams share their places equally."""
    num_simulations, num_teams = points.shape
    sort_keys = np.arange(num_simulations)[:, None] * (points.max() + 1) - points
    sorted_keys = np.sort(sort_keys, axis=None)
    ranks = np.searchsorted(sorted_keys, sort_keys)
    tie_counts = (np.searchsorted(sorted_keys, sort_keys, "right") - ranks).ravel()
    start_bins = (np.arange(num_teams) * (num_teams + 1) + ranks % num_teams).ravel()

    def accumulate_place_weights(weights: np.ndarray | None) -> np.ndarray:
        start_weights, end_weights = (
            np.bincount(bins, weights, num_teams * (num_teams + 1))
            for bins in (start_bins, start_bins + tie_counts)
        )
        return (
            (start_weights - end_weights).reshape(num_teams, -1).cumsum(axis=1)[:, :-1]
        )

    # Use integer counts to find exact zeros, since fractional sums accumulate floating-point error.
    return np.where(
        accumulate_place_weights(None) > 0, accumulate_place_weights(1 / tie_counts), 0
    )


def _simulate_league_finishes(league: pa.Table) -> pa.Table:
    league = league.sort_by("fixture_id")
    url, shard_index, num_shards = (
        league[name][0].as_py() for name in ("url", "share", "shares")
    )
    team_names, team_indices_by_side = np.unique(
        [league[side].to_numpy() for side in ("home_name", "away_name")],
        return_inverse=True,
    )
    p_home_win = league["home_win"].to_numpy()
    p_draw = league["draw"].to_numpy()
    rng = np.random.default_rng([crc32(url.encode()), shard_index])
    place_counts = np.zeros((len(team_names), len(team_names)))
    remaining_simulations = len(range(shard_index, NUM_SIMULATIONS, num_shards))
    while batch_size := min(
        remaining_simulations, _RESULTS_PER_BATCH // len(league) + 1
    ):
        samples, row_offsets = rng.random((batch_size, len(league))), np.arange(
            batch_size
        )[:, None] * len(team_names)
        home_won = samples < p_home_win
        away_won = samples >= p_home_win + p_draw
        points_by_side = zip(
            team_indices_by_side,
            (1 + 2 * home_won - away_won, 1 + 2 * away_won - home_won),
        )
        points = sum(
            np.bincount(
                (row_offsets + team_indices).ravel(),
                side_points.ravel(),
                batch_size * len(team_names),
            )
            for team_indices, side_points in points_by_side
        )
        place_counts += _count_finishing_places(points.reshape(batch_size, -1))
        remaining_simulations -= batch_size
    team_indices, place_indices = np.indices(place_counts.shape, np.int32).reshape(
        2, -1
    )
    return pa.table(
        {
            "url": [url] * len(team_indices),
            "team_name": team_names[team_indices],
            "place": place_indices + 1,
            "times": place_counts.ravel(),
        }
    )


def estimate_place_probabilities(season: DataFrame) -> DataFrame:
    """Return `probability` per `url`, `team_name` and `place`, including zeros, from the output of `forecast_season`."""
    goal_difference = F.col("home_goals").cast("bigint") - F.col("away_goals")
    probabilities = (
        F.coalesce(outcome.cast("double"), name).alias(name)
        for name, outcome in (
            ("home_win", goal_difference > 0),
            ("draw", goal_difference == 0),
        )
    )
    matches = materialize(
        season.select("url", "fixture_id", "home_name", "away_name", *probabilities)
    )
    num_shards = F.least(
        F.ceil(F.count("*") * NUM_SIMULATIONS / _RESULTS_PER_TASK),
        F.lit(NUM_SIMULATIONS),
    ).alias("shares")
    sharded_matches = matches.join(
        prepare_skew_join_lookup(matches.groupBy("url").agg(num_shards)), "url"
    )
    sharded_matches = sharded_matches.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    shards = spread(sharded_matches, "url", "share").groupBy("url", "share")
    place_counts = shards.applyInArrow(
        _simulate_league_finishes,
        "url string, team_name string, place int, times double",
    )
    return place_counts.groupBy("url", "team_name", "place").agg(
        F.round(F.sum("times") / NUM_SIMULATIONS, 11).alias("probability")
    )
