"""The nightly warehouse refresh."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions.keys import DEFAULT_SITES, Sites
from matchmart.jobs.api_tables import replace_from_documents
from matchmart.jobs.appearances import APPEARANCES, load_match_days
from matchmart.settings import LAST_SAVED_DAY, SEASON_START
from matchmart.sinks.warehouse import Target, Warehouse, open_warehouse
from matchmart.sources.tables import InputFolder, Tables


def refresh_from_tables(
    spark: SparkSession,
    tables: Tables,
    warehouse: Warehouse,
    start: date,
    run_date: date,
    strict: bool,
    sites: Sites,
) -> DataFrame:
    """Refresh the warehouse from any source of input tables. See `refresh_warehouse`."""
    batch = load_match_days(
        tables, warehouse, start, run_date, F.lit(run_date), strict, sites
    )
    upsert_stats = warehouse.read(APPEARANCES).agg(
        F.lit(APPEARANCES).alias("table_name"),
        F.lit("upsert").alias("write_mode"),
        F.lit(batch.offered).cast("bigint").alias("rows_in"),
        F.lit(batch.rejected).cast("bigint").alias("rows_rejected"),
        F.count("*").alias("row_count"),
    )
    overwrite_stats = replace_from_documents(spark, tables, warehouse, strict, sites)
    overwrite_stats = overwrite_stats.withColumns(
        {"write_mode": F.lit("replace"), "rows_rejected": F.lit(0)}
    )
    return upsert_stats.unionByName(overwrite_stats.select(*upsert_stats.columns))


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: Target = None,
    start: date = SEASON_START,
    run_date: date | None = None,
    strict: bool = False,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Upsert appearances dated before `run_date` (default: today), then overwrite the four API tables.

    If the first step fails, the second does not run. Both are idempotent, so the job is
    safe to rerun after an interruption at any point. Returns each table's write mode
    and its input, rejected and stored row counts.
    """
    warehouse = open_warehouse(spark, target)
    return refresh_from_tables(
        spark,
        InputFolder(spark, data_dir),
        warehouse,
        start,
        run_date or date.today(),
        strict,
        sites,
    )


def refresh_saved_season(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Run `refresh_warehouse` as of the last date with saved responses."""
    return refresh_warehouse(spark, data_dir, target, run_date=LAST_SAVED_DAY)
