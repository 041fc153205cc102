"""Per-match Elo ratings.

Each match depends on the ones before it, so a normal-sized league is rated in one sorted
pass. A league too large for one task is rated by relaxation (fixed-point iteration): all rating changes
start at 0 and are recomputed together from each team's running sum until they converge. This gives
the same solution, and takes about a dozen sweeps per season regardless of the number of teams.

Relaxation converges slowly for a team with thousands of matches, since its dependency chain is serial.
Each sweep therefore sends only the matches of these high-volume (`busy`) teams through the sorted pass.
"""

from collections.abc import Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.analytics.archive import filter_completed_matches
from matchmart.functions.aggregates import zero_if_null
from matchmart.operators.reshape import both_sides
from matchmart.operators.skew import broadcast_if_small, split_oversized_groups, spread
from matchmart.runtime import materialize
from matchmart.schemas import to_ddl

START_RATING = 1500.0
HOME_ADVANTAGE = 60
RATING_SCALE = 400
K_FACTOR = 20

TOLERANCE = 1e-10
MAX_RELAXATION_SEASON_LENGTH = 200
MAX_SWEEPS = 300

# The formulas below accept both Python floats and Spark columns.
Number = TypeVar("Number", float, Column)

_MATCH_COLUMNS = [
    "league_id",
    "match_date",
    "fixture_id",
    "home_id",
    "away_id",
    "result",
]
_SIDES = ("home", "away")
_PRE_MATCH_RATING_COLUMNS = ["home_before", "away_before"]


def _home_expected_score(home_rating: Number, away_rating: Number) -> Number:
    return 1 / (1 + 10 ** ((away_rating - home_rating - HOME_ADVANTAGE) / RATING_SCALE))


def _home_rating_change(
    home_rating: Number, away_rating: Number, result: Number
) -> Number:
    return K_FACTOR * (result - _home_expected_score(home_rating, away_rating))


def _rate_sorted_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rate a stream of matches sorted by league and time, keeping only one league's ratings in memory."""
    current_league_id, ratings = None, {}
    for batch in batches:
        home_before, away_before = [], []
        columns = (
            batch[name].to_pylist()
            for name in (
                "league_id",
                "home_id",
                "away_id",
                "result",
                *_PRE_MATCH_RATING_COLUMNS,
            )
        )
        for (
            league_id,
            home_id,
            away_id,
            result,
            home_precomputed,
            away_precomputed,
        ) in zip(*columns):
            if league_id != current_league_id:
                current_league_id, ratings = league_id, {}
            home_rating = (
                ratings.get(home_id, START_RATING)
                if home_precomputed is None
                else home_precomputed
            )
            away_rating = (
                ratings.get(away_id, START_RATING)
                if away_precomputed is None
                else away_precomputed
            )
            rating_change = _home_rating_change(home_rating, away_rating, result)
            if home_precomputed is None:
                ratings[home_id] = home_rating + rating_change
            if away_precomputed is None:
                ratings[away_id] = away_rating - rating_change
            home_before.append(home_rating)
            away_before.append(away_rating)
        rated_batch = batch.drop_columns(_PRE_MATCH_RATING_COLUMNS).append_column(
            "home_before", pa.array(home_before, pa.float64())
        )
        yield rated_batch.append_column(
            "away_before", pa.array(away_before, pa.float64())
        )


def _rate_sequentially(matches: DataFrame) -> DataFrame:
    """Fill null pre-match ratings by processing each league's matches in chronological order."""
    reordered = matches.select(
        *(name for name in matches.columns if name not in _PRE_MATCH_RATING_COLUMNS),
        *_PRE_MATCH_RATING_COLUMNS,
    )
    sorted_matches = spread(reordered, "league_id").sortWithinPartitions(
        "league_id", "match_date", "fixture_id"
    )
    return sorted_matches.mapInArrow(
        _rate_sorted_matches, to_ddl(dict(reordered.dtypes))
    )


def _run_relaxation_sweep(matches: DataFrame, has_high_volume_teams: bool) -> DataFrame:
    """Recompute every match's ratings and `home_gain` from the current rating changes of preceding matches."""
    match_columns = [*_MATCH_COLUMNS, "home_busy", "away_busy", "home_gain"]
    team_matches = both_sides(
        matches.withColumn("away_gain", -F.col("home_gain")),
        match_columns,
        id=("team_id", "opponent_id"),
        gain=("gain", "opponent_gain"),
        busy=("busy", "opponent_busy"),
    )
    # Each match of a high-volume team gets its own window partition, and that team's rating is left null.
    team_window = Window.partitionBy(
        "league_id", "team_id", F.when(F.col("busy"), F.col("fixture_id"))
    )
    preceding_window = team_window.orderBy("match_date", "fixture_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rating = F.when(
        ~F.col("busy"),
        START_RATING + zero_if_null(F.sum("gain").over(preceding_window)),
    )
    rated = (
        team_matches.withColumn("rating", rating)
        .groupBy(*match_columns)
        .agg(
            *(
                F.max(F.when(F.col("side") == side, F.col("rating"))).alias(
                    f"{side}_before"
                )
                for side in _SIDES
            )
        )
    )
    if has_high_volume_teams:
        rated = materialize(rated)
        needs_sequential_pass = F.col("home_busy") | F.col("away_busy")
        rated = rated.where(~needs_sequential_pass).unionByName(
            _rate_sequentially(rated.where(needs_sequential_pass))
        )
    rating_change = _home_rating_change(
        F.col("home_before"), F.col("away_before"), F.col("result")
    )
    return rated.withColumns(
        {"moved": F.abs(rating_change - F.col("home_gain")), "home_gain": rating_change}
    )


def _rate_by_relaxation(matches: DataFrame) -> DataFrame:
    match_counts = (
        both_sides(matches, ["league_id"], id=("team_id", "opponent_id"))
        .groupBy("league_id", "team_id")
        .count()
    )
    high_volume_teams = materialize(
        match_counts.where(F.col("count") > MAX_RELAXATION_SEASON_LENGTH).withColumn(
            "count", F.lit(True)
        )
    )
    high_volume_count = high_volume_teams.count()
    rated = matches.withColumn("home_gain", F.lit(0.0))
    for side in _SIDES:
        flags = broadcast_if_small(
            high_volume_teams.toDF("league_id", f"{side}_id", f"{side}_busy"),
            high_volume_count,
        )
        rated = rated.join(flags, ["league_id", f"{side}_id"], "left").fillna(
            {f"{side}_busy": False}
        )
    for _ in range(MAX_SWEEPS):
        rated = materialize(_run_relaxation_sweep(rated, high_volume_count > 0))
        if rated.where(F.col("moved") > TOLERANCE).isEmpty():
            return rated
    raise ArithmeticError(f"the Elo ratings did not settle in {MAX_SWEEPS} sweeps")


def elo_ratings(match_archive: DataFrame) -> DataFrame:
    """Return both teams' ratings before and after every dated, completed match. Leagues are rated independently."""
    result = (
        F.signum(F.col("home_goals").cast("bigint") - F.col("away_goals")) + 1
    ) / 2
    is_valid = F.col("match_date").isNotNull() & (F.col("home_id") != F.col("away_id"))
    matches = (
        filter_completed_matches(match_archive)
        .where(is_valid)
        .withColumn("result", result)
        .select(*_MATCH_COLUMNS)
    )

    normal_leagues, oversized_leagues, _ = split_oversized_groups(
        matches, ["league_id"]
    )
    rated = _rate_sequentially(
        normal_leagues.withColumns(
            dict.fromkeys(_PRE_MATCH_RATING_COLUMNS, F.lit(None).cast("double"))
        )
    )
    if oversized_leagues is not None:
        rated = rated.unionByName(
            _rate_by_relaxation(oversized_leagues).select(*rated.columns)
        )

    home_rating = F.col("home_before")
    away_rating = F.col("away_before")
    rating_change = _home_rating_change(home_rating, away_rating, F.col("result"))
    return rated.select(
        *("fixture_id", "league_id", "home_before", "away_before"),
        _home_expected_score(home_rating, away_rating).alias("home_expected"),
        (home_rating + rating_change).alias("home_after"),
        (away_rating - rating_change).alias("away_after"),
    )
