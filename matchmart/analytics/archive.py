"""Shared transformations for the match and player archives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.football import league_points
from matchmart.operators.reshape import both_sides
from matchmart.operators.skew import (
    prepare_skew_join_lookup,
    split_oversized_groups,
    get_task_count,
)

# Sort key for a player's fixtures. Gameweek order is unreliable because matches get postponed.
KICKOFF_ORDER = ("kickoff_time", "fixture_id")


def distinct_facts(player_archive: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `player_id`, `fixture_id` and `columns`, and drop duplicate rows.

    Large archives are repartitioned by player, with the partition count scaled to the row count. This bounds task
    memory and avoids a second shuffle when grouping by player. Skewed players are also partitioned by fixture.
    Sizing triggers a count, so materialize the archive first if it is expensive to compute.
    """
    spark = player_archive.sparkSession
    facts = player_archive.select("player_id", "fixture_id", *columns)
    num_partitions = get_task_count(spark, facts.count())
    if num_partitions == 1:
        return facts.distinct()
    non_skewed, skewed, skewed_row_count = split_oversized_groups(facts, ["player_id"])
    deduplicated = non_skewed.repartition(num_partitions, "player_id").distinct()
    if skewed is None:
        return deduplicated
    return deduplicated.union(
        skewed.repartition(
            get_task_count(spark, skewed_row_count), "player_id", "fixture_id"
        ).distinct()
    )


def filter_completed_matches(matches: DataFrame) -> DataFrame:
    """Return matches with non-null home and away goals."""
    return matches.where(
        F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    )


def filter_valid_xg(matches: DataFrame) -> DataFrame:
    """Return matches with non-negative expected goals for both teams."""
    return matches.where((F.col("home_xg") >= 0) & (F.col("away_xg") >= 0))


def unpivot_team_matches(
    matches: DataFrame, *keep_columns: str, **extra_column_pairs: tuple[str, str]
) -> DataFrame:
    """Unpivot each match to one row per team, with goals and xG for and against, and league `points`."""
    team_matches = both_sides(
        matches,
        keep_columns,
        id=("team_id", "opponent_id"),
        goals=("gf", "ga"),
        xg=("xgf", "xga"),
        **extra_column_pairs
    )
    return team_matches.withColumn("points", league_points(F.col("gf"), F.col("ga")))


def add_empty_gameweeks(team_matches: DataFrame) -> DataFrame:
    """Append a null-filled row per team and league gameweek, so aggregations include gameweeks without a match."""
    league_gameweeks = team_matches.groupBy("league_id").agg(
        F.collect_set("gw").alias("gameweeks")
    )
    teams = (
        team_matches.select("league_id", "team_id")
        .distinct()
        .join(prepare_skew_join_lookup(league_gameweeks), "league_id")
    )
    placeholders = teams.select(
        "league_id", "team_id", F.explode("gameweeks").alias("gw")
    )
    return team_matches.unionByName(placeholders, allowMissingColumns=True)
