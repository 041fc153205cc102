"""Incrementally ingest request logs into the warehouse so each refresh picks up newly saved responses."""

from collections import ChainMap
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions.keys import DEFAULT_SITES, Sites
from matchmart.jobs.api_tables import CSV_FOLDERS
from matchmart.jobs.appearances import APPEARANCES, ensure_appearances
from matchmart.jobs.refresh import refresh_from_tables
from matchmart.operators.differences import row_changes
from matchmart.operators.reshape import union_with_source
from matchmart.runtime import run_with_row_count, run_concurrently
from matchmart.schemas import INPUT_SCHEMAS
from matchmart.settings import FIRST_INGESTION_DAY, LAST_SAVED_DAY, SEASON_START
from matchmart.sinks.warehouse import Target, Warehouse, open_warehouse
from matchmart.sources.responses import (
    LOGS,
    REPORT_DAYS,
    PARTITION_DEFAULTS,
    filter_fetched_before,
    get_new_responses,
    deduplicate_fetches,
)
from matchmart.sources.tables import InputFolder, Tables

_REFRESHED_TABLES = (APPEARANCES, *CSV_FOLDERS)


def append_new_responses(warehouse: Warehouse, log: str, offered: DataFrame) -> int:
    """Append responses not already in the log, deduplicated by `fetch_id`, and return the number appended."""
    offered = offered.select(*INPUT_SCHEMAS[log])
    if not warehouse.exists(log):
        return run_with_row_count(
            deduplicate_fetches(offered), partial(warehouse.replace, log)
        )[1]
    existing = warehouse.read(log)
    partition_values = {
        name: F.lit(value)
        for name, value in PARTITION_DEFAULTS.items()
        if name in existing.columns
    }
    return run_with_row_count(
        get_new_responses(offered, existing).withColumns(partition_values),
        partial(warehouse.append, log),
    )[1]


def _snapshot_tables(spark: SparkSession, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Snapshot each existing table in `_REFRESHED_TABLES` for comparison, excluding `extract_date`."""
    names = list(filter(warehouse.exists, _REFRESHED_TABLES))
    snapshots = run_concurrently(
        spark, [partial(warehouse.snapshot, name) for name in names]
    )
    return {name: df.drop("extract_date") for name, df in zip(names, snapshots)}


def _ingest_and_refresh(
    spark: SparkSession,
    offered: Tables,
    warehouse: Warehouse,
    start: date,
    run_date: date,
    strict: bool,
    sites: Sites,
) -> DataFrame:
    def ingest_log(log: str) -> DataFrame:
        """Append new responses and return change counts. Logs are append-only, so stored bodies need not be read."""
        rows_added = append_new_responses(warehouse, log, offered[log])
        counts = {
            "rows_after": warehouse.read(log).count(),
            "rows_added": rows_added,
            "rows_removed": 0,
        }
        return spark.range(1, numPartitions=1).select(
            *(F.lit(n).cast("bigint").alias(k) for k, n in counts.items())
        )

    ensure_appearances(warehouse, offered)
    previous_snapshots = _snapshot_tables(spark, warehouse)
    changes = dict(
        zip(LOGS, run_concurrently(spark, [partial(ingest_log, log) for log in LOGS]))
    )
    stored_tables = {
        name: warehouse.read(name)
        for name in (*LOGS, REPORT_DAYS)
        if warehouse.exists(name)
    }
    refresh_from_tables(
        spark,
        ChainMap(stored_tables, offered),
        warehouse,
        start,
        run_date,
        strict,
        sites,
    )
    for name, df in _snapshot_tables(spark, warehouse).items():
        changes[name] = row_changes(previous_snapshots.get(name, df.limit(0)), df)
    count_cols = (F.col("rows_after").alias("row_count"), "rows_added", "rows_removed")
    return union_with_source(changes, "table_name").select(
        F.lit(run_date).alias("run_date"), "table_name", *count_cols
    )


def take_in_documents(
    spark: SparkSession,
    data_dir: str,
    target: Target = None,
    start: date = SEASON_START,
    run_date: date | None = None,
    strict: bool = False,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Append new responses to the warehouse's logs, then refresh it from them as of `run_date` (default: today).

    Responses are deduplicated by `fetch_id` regardless of status or age, so `data_dir` may contain
    the full history or only recent responses, and an interrupted run is safe to retry. Returns each
    table's row count and the number of rows added and removed, ignoring changes to `extract_date`.
    """
    warehouse = open_warehouse(spark, target)
    return _ingest_and_refresh(
        spark,
        InputFolder(spark, data_dir),
        warehouse,
        start,
        run_date or date.today(),
        strict,
        sites,
    )


def refresh_from_new_documents(
    spark: SparkSession,
    data_dir: str,
    target: Target = None,
    first_run_date: date = FIRST_INGESTION_DAY,
    run_date: date = LAST_SAVED_DAY,
) -> DataFrame:
    """Backfill `take_in_documents` in two runs: responses fetched before `first_run_date`, then all responses."""
    warehouse = open_warehouse(spark, target)
    tables = InputFolder(spark, data_dir)
    first_batch = ChainMap(
        {log: filter_fetched_before(tables[log], first_run_date) for log in LOGS},
        tables,
    )
    first_summary = _ingest_and_refresh(
        spark,
        first_batch,
        warehouse,
        SEASON_START,
        first_run_date,
        False,
        DEFAULT_SITES,
    )
    return first_summary.unionByName(
        take_in_documents(spark, data_dir, warehouse, run_date=run_date)
    )
