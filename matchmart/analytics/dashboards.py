"""Pre-aggregated extracts that dashboards can load directly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.analytics.archive import distinct_facts
from matchmart.functions.aggregates import total
from matchmart.operators.skew import prepare_skew_join_lookup, repartition_by_keys

# Each dashboard filter's bit in the `rolled_up` grouping id. The bit is set when the filter is not applied.
FILTER_BITS = {"competition": 8, "gw": 4, "position_code": 2, "was_home": 1}

_ALL_GROUPING_SETS = list(range(sum(FILTER_BITS.values()) + 1))
_SEASON_GROUPING_SETS = [
    grouping_id for grouping_id in _ALL_GROUPING_SETS if grouping_id & FILTER_BITS["gw"]
]
_WEEKLY_GROUPING_SETS = [
    grouping_id
    for grouping_id in _ALL_GROUPING_SETS
    if not grouping_id & FILTER_BITS["gw"]
]


def _expand_grouping_sets(df: DataFrame, grouping_ids: list[int]) -> DataFrame:
    """Replicate each row once per grouping set, setting the rolled-up dimensions to null.

    Unlike `cube`, this preserves the input partitioning and leaves the aggregation to the caller.
    """
    expanded = df.withColumn("rolled_up", F.explode(F.lit(grouping_ids)))
    is_grouped = {
        name: F.col("rolled_up").bitwiseAND(bit) == 0
        for name, bit in FILTER_BITS.items()
    }
    return expanded.withColumns(
        {name: F.when(is_grouped[name], F.col(name)) for name in FILTER_BITS}
    )


def _player_counts(player_archive: DataFrame) -> DataFrame:
    """Return partial `players` counts that sum to the distinct player count of each cube cell.

    Nearly every player is in just one finest-grain cell per gameweek, so those rows can be counted
    before the rollup. Only the rest are expanded and deduplicated, within their partition.
    """
    appearances = player_archive.where(F.col("minutes") > 0).select(
        "player_id", *FILTER_BITS
    )
    # After `distinct`, even a skewed player has only one row per finest-grain cell.
    player_cells = appearances.distinct().repartition("player_id")
    flagged = player_cells.withColumn(
        "alone", F.count("*").over(Window.partitionBy("player_id", "gw")) == 1
    )
    single_cell_counts = (
        flagged.where("alone").groupBy(*FILTER_BITS).agg(F.count("*").alias("players"))
    )
    weekly = _expand_grouping_sets(
        flagged.where("NOT alone").drop("alone"), _WEEKLY_GROUPING_SETS
    ).distinct()
    seasonal = _expand_grouping_sets(
        player_cells.withColumn("gw", F.lit(0)).distinct(), _SEASON_GROUPING_SETS
    ).distinct()
    unit_counts = (
        weekly.unionByName(seasonal).drop("player_id").withColumn("players", F.lit(1))
    )
    return _expand_grouping_sets(single_cell_counts, _WEEKLY_GROUPING_SETS).unionByName(
        unit_counts
    )


def dashboard_cube(player_archive: DataFrame) -> DataFrame:
    """Compute totals and distinct player counts for every combination of dashboard filters.

    A plain cube would shuffle sixteen copies of the facts. This aggregates at the finest grain first
    and expands only those aggregates.
    """
    facts = distinct_facts(
        player_archive,
        *FILTER_BITS,
        "minutes",
        "points",
        F.col("goals_scored").alias("goals"),
        "xg",
    )
    sum_columns = ("minutes", "points", "goals", "xg")
    base_aggregates = facts.groupBy(*FILTER_BITS).agg(
        F.count_if(F.col("minutes") > 0).alias("appearances"),
        *(F.sum(name).alias(name) for name in sum_columns),
    )
    partial_aggregates = _expand_grouping_sets(
        base_aggregates, _ALL_GROUPING_SETS
    ).unionByName(_player_counts(player_archive), allowMissingColumns=True)
    metrics = (
        total(name).alias(name) for name in ("appearances", "players", *sum_columns)
    )
    return partial_aggregates.groupBy("rolled_up", *FILTER_BITS).agg(*metrics)


def player_dashboard_extract(
    player_dim: DataFrame,
    team_dim: DataFrame,
    player_statistics: DataFrame,
    num_partitions: int = 1,
) -> DataFrame:
    """Denormalize the star schema to one row per player.

    Facts are first reduced to one row per player and fixture, so crosswalk duplicates do not inflate totals.
    `unmatched_minutes` is the playing time not covered by the expected metrics. When `num_partitions` > 1,
    a single shuffle by player serves both aggregations and the join.
    """
    sum_columns = ("minutes", "points", "goals", "assists", "xg", "xa", "xcs")
    facts = repartition_by_keys(
        player_statistics.withColumnRenamed("goals_scored", "goals"),
        num_partitions,
        "player_id",
    )
    per_fixture = facts.groupBy("player_id", "fixture_id").agg(
        *(F.max(name).alias(name) for name in (*sum_columns, "played"))
    )
    season_totals = per_fixture.groupBy("player_id").agg(
        F.count("*").alias("fixtures"),
        *(F.sum(name).alias(name) for name in sum_columns),
        F.sum(F.when(F.col("played") == 0, F.col("minutes"))).alias(
            "unmatched_minutes"
        ),
    )
    team_names = prepare_skew_join_lookup(
        team_dim.groupBy("team_id").agg(F.min("team_name").alias("team_name"))
    )
    metric_columns = ["fixtures", *sum_columns, "unmatched_minutes"]
    players_with_teams = repartition_by_keys(
        player_dim.join(team_names, "team_id", "left"), num_partitions, "player_id"
    )
    players = players_with_teams.join(season_totals, "player_id", "left").fillna(
        0, metric_columns
    )
    return players.select(
        "player_id",
        "player_name",
        "position_code",
        "price",
        "team_name",
        *metric_columns,
    )
