"""Compact the request logs into a layout that lets jobs prune reads and avoid shuffling response bodies.

Each log is bucketed by URL, with its current responses in a separate partition, so frequently refetched URLs
do not skew the tasks that read their buckets. Current reports and the fixture list are
also partitioned by match day.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions.keys import DEFAULT_SITES, Sites
from matchmart.operators.reshape import union_with_source
from matchmart.operators.skew import prepare_skew_join_lookup
from matchmart.runtime import run_concurrently, new_scratch_folder
from matchmart.schemas import INPUT_SCHEMAS
from matchmart.sinks.catalog import TableLayout
from matchmart.sinks.warehouse import ParquetWarehouse
from matchmart.sources.responses import (
    LOGS,
    MATCH_DAY,
    REPORT_DAYS,
    SUPERSEDED,
    PARTITION_DEFAULTS,
)
from matchmart.sources.tables import InputFolder, has_table, read_table, table_bytes
from matchmart.sources.versions import (
    select_responses_to_retain,
    build_url_versions,
    with_responses,
)

BUCKET_BYTES = 1 << 30
# Additional tables required by the load jobs and the star schema.
_AUXILIARY_TABLES = ("team_map", "player_map", "appearance_store")


def _bucket_count(spark: SparkSession, log_bytes: int) -> int:
    """Choose a bucket count from the log size. One task reads each bucket, so aim for at least one per core."""
    target_buckets = max(
        log_bytes // BUCKET_BYTES, spark.sparkContext.defaultParallelism, 2
    )
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def _assign_report_days(
    reports: DataFrame,
    fixture_list: DataFrame,
    warehouse: ParquetWarehouse,
    sites: Sites,
) -> DataFrame:
    """Assign each current report its earliest date in the fixture list, and save the mapping to `REPORT_DAYS`.

    That table is written before the log and retains its existing rows, so it is valid for both the old and new log.
    """
    valid_fixtures = fixture_list.dropna(subset=["url_code", "match_date"])
    url = sites.report_url(sites.match_link(F.col("url_code"))).alias("url")
    days = valid_fixtures.groupBy(url).agg(F.min("match_date").alias(MATCH_DAY))
    merged_days = (
        days.union(warehouse.read(REPORT_DAYS)).distinct()
        if warehouse.exists(REPORT_DAYS)
        else days
    )
    warehouse.replace(REPORT_DAYS, merged_days)
    joined = reports.join(prepare_skew_join_lookup(days), "url", "left")
    day = F.when(~F.col(SUPERSEDED), F.col(MATCH_DAY))
    return joined.select(
        *reports.columns,
        F.coalesce(day, F.lit(PARTITION_DEFAULTS[MATCH_DAY])).alias(MATCH_DAY)
    )


def _write_bucketed_by_url(
    warehouse: ParquetWarehouse, log: str, rows: DataFrame, buckets: int
) -> None:
    partition_cols = [name for name in PARTITION_DEFAULTS if name in rows.columns]
    # Rebalance so tasks don't each write a small file to every bucket. Spark splits large buckets across tasks.
    keyed = rows.withColumn(
        "_file", F.xxhash64(*partition_cols, F.pmod(F.hash("url"), F.lit(buckets)))
    )
    warehouse.arrange(
        log,
        keyed.hint("rebalance", "_file").drop("_file"),
        TableLayout(partition_cols, "url", buckets),
    )


def compact_request_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Compact the four request logs by dropping unchanged refetches, and return each URL's version history.

    Retains each version's first and last response, and all failures. `output_dir` becomes a Parquet warehouse
    that also includes the mapping tables and the appearance store, so jobs can use it as their data folder.
    Each table is replaced atomically, and compaction is idempotent.
    """
    tables = InputFolder(spark, data_dir)
    warehouse = ParquetWarehouse(
        spark, output_dir or new_scratch_folder(spark, "compacted-logs")
    )

    def compact_log(log: str) -> DataFrame:
        retained = select_responses_to_retain(tables[log])
        if log == "report_pages":
            retained = _assign_report_days(
                retained, tables["fixture_list"], warehouse, sites
            )
        rows = with_responses(retained, tables[log].select(*INPUT_SCHEMAS[log]))
        _write_bucketed_by_url(
            warehouse,
            log,
            rows,
            buckets or _bucket_count(spark, table_bytes(spark, data_dir, log)),
        )
        return build_url_versions(warehouse.read(log))

    fixtures = tables["fixture_list"].hint("rebalance", "match_date")
    steps = [partial(compact_log, log) for log in LOGS]
    steps += [
        partial(
            warehouse.arrange, "fixture_list", fixtures, TableLayout(["match_date"])
        )
    ]
    auxiliary_tables = filter(partial(has_table, spark, data_dir), _AUXILIARY_TABLES)
    steps += [
        partial(warehouse.replace, name, tables[name]) for name in auxiliary_tables
    ]
    return union_with_source(
        dict(zip(LOGS, run_concurrently(spark, steps))), "source_table"
    )


def url_history(spark: SparkSession, data_dir: str, url: str) -> DataFrame:
    """Return all saved responses for a URL. In a compacted log, only that URL's bucket is scanned."""
    logs = {
        log: read_table(spark, data_dir, log)
        .where(F.col("url") == url)
        .drop(*PARTITION_DEFAULTS)
        for log in LOGS
    }
    return union_with_source(logs, "source_table")
