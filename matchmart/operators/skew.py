"""Size and skew checks that choose between a standard plan and one that redistributes the work."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.runtime import materialize

GROUP_ROWS_SETTING = "spark.matchmart.maxGroupRows"
DEFAULT_GROUP_ROWS = 100_000
TASK_ROWS_SETTING = "spark.matchmart.rowsPerTask"
DEFAULT_TASK_ROWS = 400_000
BROADCAST_ROWS = 200_000


class GroupSplit(NamedTuple):
    """Rows split into groups that fit in one task and oversized groups (None if there are none)."""

    ordinary: DataFrame
    oversized: DataFrame | None
    oversized_rows: int


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may process."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def get_task_count(spark: SparkSession, counted: int) -> int:
    """Return the number of tasks needed to hold `counted` rows in memory. If one is not enough, use all cores."""
    tasks = -(
        -counted // int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return max(tasks, spark.sparkContext.defaultParallelism) if tasks > 1 else 1


def get_join_task_count(
    df: DataFrame, keys: Sequence[str], counted: int, fanout: int = 1
) -> int:
    """Return the task count for a join in which each of the `counted` rows of `df` expands to about `fanout` rows.

    Return 1 if any of the `keys` columns has a hot value, because Spark only splits hot keys in shuffles it plans.
    """
    tasks = get_task_count(df.sparkSession, counted * fanout)
    if tasks == 1:
        return 1
    key_counts = (
        df.select(F.explode(F.array(*map(F.xxhash64, keys))).alias("code"))
        .groupBy("code")
        .count()
    )
    return (
        1
        if key_counts.where(
            F.col("count") * fanout > max_group_rows(df.sparkSession)
        ).count()
        else tasks
    )


def repartition_by_keys(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Repartition by `keys` into `tasks` partitions before a join, aggregation or window; a no-op if `tasks` is 1.

    Spark's own shuffles start from a fixed partition count and coalesce by compressed size, so the number of
    rows per task grows with the table.
    """
    return rows.repartition(tasks, *keys) if tasks > 1 else rows


def repartition_and_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tasks: int,
    how: str = "inner",
) -> DataFrame:
    """Co-partition and join both sides, so each task sorts only its own partition (see `repartition_by_keys`)."""
    return repartition_by_keys(left, tasks, *keys).join(
        repartition_by_keys(right, tasks, *keys), list(keys), how
    )


def broadcast_if_small(narrow_df: DataFrame, counted: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count is at most `BROADCAST_ROWS`."""
    return F.broadcast(narrow_df) if counted <= BROADCAST_ROWS else narrow_df


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Force the next join of `rows` to be a shuffle sort-merge join.

    Spark estimates rows parsed from documents to be no larger than the compressed file.
    That can be 100x too low, and would trigger a broadcast join.
    """
    return rows.hint("merge")


def prepare_skew_join_lookup(aggregated: DataFrame) -> DataFrame:
    """Prepare a per-key aggregate for a join with a potentially skewed DataFrame.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, but
    an aggregate is already partitioned by its key and would not be reshuffled. This hides that partitioning.
    """
    return aggregated.select(F.inline(F.array(F.struct("*"))))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all cores, for small inputs that AQE would coalesce into one task."""
    spark = rows.sparkSession
    tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(tasks, *keys)


def split_oversized_groups(
    rows: DataFrame,
    keys: Sequence[str],
    sized_by: DataFrame | None = None,
    dealt: bool = False,
) -> GroupSplit:
    """Separate the groups larger than `max_group_rows`, at the cost of one pre-aggregated count.

    If given, `sized_by` is counted instead of `rows`. Pass an upstream table that is cheaper to scan and
    has about as many rows per key. If `dealt` is true, the normal-sized groups are repartitioned by `keys`,
    with a partition count based on their total row count.
    """
    group_sizes = (rows if sized_by is None else sized_by).groupBy(*keys).count()
    is_hot = F.col("count") > max_group_rows(rows.sparkSession)
    totals = (
        F.sum(F.when(condition, F.col("count"))) for condition in (is_hot, ~is_hot)
    )
    hot_key_count, hot_row_count, normal_row_count = group_sizes.agg(
        F.count_if(is_hot), *totals
    ).first()
    tasks = get_task_count(rows.sparkSession, normal_row_count or 0) if dealt else 1
    if not hot_key_count:
        return GroupSplit(repartition_by_keys(rows, tasks, *keys), None, 0)
    hot_keys = materialize(
        group_sizes.where(is_hot).select(
            *(F.col(key).alias(f"_hot_{key}") for key in keys)
        )
    )
    hot_keys = broadcast_if_small(hot_keys, hot_key_count)
    join_condition = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys]
    normal = repartition_by_keys(
        rows.join(hot_keys, join_condition, "left_anti"), tasks, *keys
    )
    return GroupSplit(
        normal, rows.join(hot_keys, join_condition, "left_semi"), hot_row_count
    )


def salted_join(
    skewed: DataFrame, rows: DataFrame, key: str, counted: int, tasks: int = 1
) -> DataFrame:
    """Inner join on `key`, salting the hot keys of `skewed` to distribute them across tasks.

    AQE detects skew by input bytes, so it misses a key with a small input that fans out in the
    join. `skewed` must have `counted` rows and be materialized, so that the salt is deterministic.
    `tasks` comes from `get_join_task_count`, so a value above 1 means there are no hot keys.
    """
    limit = max_group_rows(skewed.sparkSession)
    hot_keys = (
        skewed.groupBy(key)
        .agg(F.ceil(F.count("*") / limit).alias("_shares"))
        .where(F.col("_shares") > 1)
    )
    hot_key_count = hot_keys.count() if tasks == 1 and counted > limit else 0
    if not hot_key_count:
        return repartition_and_join(rows, skewed, [key], tasks)
    hot_keys = broadcast_if_small(materialize(hot_keys), hot_key_count)
    num_salts = F.coalesce("_shares", F.lit(1))
    with_row_id = skewed.withColumn("_number", F.monotonically_increasing_id()).join(
        hot_keys, key, "left"
    )
    salted = with_row_id.select(
        *skewed.columns, F.pmod(F.xxhash64("_number"), num_salts).alias("_share")
    )
    replicated = rows.join(hot_keys, key, "left").select(
        *rows.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_share")
    )
    return (
        force_shuffle_join(replicated)
        .join(spread(salted, key, "_share"), [key, "_share"])
        .drop("_share")
    )
