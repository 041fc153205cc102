"""Publish game API data as warehouse tables or CSV."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions.keys import DEFAULT_SITES, Sites
from matchmart.jobs.audit import audit_documents, profile_table, run_audited
from matchmart.operators.reshape import union_with_source
from matchmart.plans.marts import ApiTables
from matchmart.runtime import run_with_row_count, run_concurrently, new_scratch_folder
from matchmart.sinks.csv_folders import read_csv_records, write_csv
from matchmart.sinks.warehouse import (
    ParquetWarehouse,
    Target,
    Warehouse,
    open_warehouse,
)
from matchmart.sources.documents import AuditedDocuments
from matchmart.sources.game_api import DECLARED_ARRAYS
from matchmart.sources.json_fields import extract_field_values
from matchmart.sources.json_records import MAX_COLUMNS, build_record_table
from matchmart.sources.responses import get_latest_responses
from matchmart.sources.tables import InputFolder, Tables

BAD_API_DOCUMENTS = "bad_api_documents"

# Maps each warehouse table to its CSV folder name.
CSV_FOLDERS = {
    "players": "elements",
    "teams": "teams",
    "element_types": "positions",
    "player_gw": "player_gw",
}


def _publish_all(
    spark: SparkSession,
    inputs: Tables,
    publish: Callable[[str, DataFrame], DataFrame],
    findings: Warehouse,
    strict: bool,
    sites: Sites,
) -> dict[str, DataFrame]:
    """Extract the four API tables, record bad documents in `findings`, and return each table's `publish` result."""
    documents = AuditedDocuments(inputs)
    tables = ApiTables(documents, sites).published_tables()
    writes = [partial(publish, name, df) for name, df in tables.items()]
    audit = partial(audit_documents, findings, BAD_API_DOCUMENTS, documents, strict)
    return dict(zip(tables, run_audited(spark, writes, [audit], strict)))


def replace_from_documents(
    spark: SparkSession,
    inputs: Tables,
    warehouse: Warehouse,
    strict: bool,
    sites: Sites,
) -> DataFrame:
    """Overwrite the four API tables. Return each stored table's profile and `rows_in`, counted during the write."""

    def overwrite_table(name: str, df: DataFrame) -> DataFrame:
        _, input_count = run_with_row_count(df, partial(warehouse.replace, name))
        rows_in = F.lit(input_count).cast("bigint")
        return profile_table(warehouse.read(name), nulls_as="null_cells").withColumn(
            "rows_in", rows_in
        )

    return union_with_source(
        _publish_all(spark, inputs, overwrite_table, warehouse, strict, sites),
        "table_name",
    )


def replace_api_tables(
    spark: SparkSession,
    data_dir: str,
    target: Target = None,
    strict: bool = False,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Overwrite `players`, `teams`, `element_types` and `player_gw`, and return a profile of each stored table.

    Each table is replaced atomically, but there is no transaction across tables. With `strict`, a missing or
    unusable document fails the run before any of the four is modified.
    """
    warehouse = open_warehouse(spark, target)
    return replace_from_documents(
        spark, InputFolder(spark, data_dir), warehouse, strict, sites
    ).drop("rows_in")


def _diff_schema(df: DataFrame, old_types: dict[str, str]) -> DataFrame:
    """Return one row per column in either schema, with its types, `change` status and non-null count (`filled`)."""
    new_types = dict(df.dtypes)
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(old_types.get(name)).cast("string").alias("old_type"),
            F.lit(new_types.get(name)).cast("string").alias("new_type"),
            F.count(name if name in new_types else F.lit(None)).alias("filled"),
        )
        for name in new_types | old_types
    )
    old, new = F.col("old_type"), F.col("new_type")
    change = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(old != new, "retyped")
        .otherwise("kept")
    )
    stats = df.agg(
        F.array(*column_stats).alias("columns"), F.count("*").alias("row_count")
    )
    return stats.select(F.inline("columns"), "row_count").withColumn("change", change)


def replace_api_records(
    spark: SparkSession,
    data_dir: str,
    target: Target = None,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Overwrite `api_elements`, `api_teams`, `api_element_types` and `api_history`, including every API field.

    The schema is inferred from the responses, so a new field can be queried after the next run. Returns each
    stored table's columns, flagging those that were `added`, `dropped` or `retyped` since the previous run.
    """
    warehouse = open_warehouse(spark, target)
    inputs = InputFolder(spark, data_dir)
    documents = union_with_source(
        {log: get_latest_responses(inputs[log]) for log in DECLARED_ARRAYS},
        "source_table",
    )
    field_values = extract_field_values(documents, "source_table", "url")
    sources = {
        f"api_{array}": (log, array)
        for log, arrays in DECLARED_ARRAYS.items()
        for array in arrays
    }

    def overwrite_table(name: str, log: str, array: str) -> DataFrame:
        old_types = dict(warehouse.read(name).dtypes) if warehouse.exists(name) else {}
        log_values = field_values.where(F.col("source_table") == log)
        warehouse.replace(
            name, build_record_table(log_values, array, "url", max_columns=max_columns)
        )
        return _diff_schema(warehouse.read(name), old_types)

    changes = run_concurrently(
        spark,
        [partial(overwrite_table, name, *source) for name, source in sources.items()],
    )
    return union_with_source(dict(zip(sources, changes)), "table_name")


def export_api_tables_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Overwrite the CSV folders `elements`, `teams`, `positions` and `player_gw` under `output_dir`.

    Returns the records of the three dimension tables exactly as written to the files.
    """
    output_dir = output_dir or new_scratch_folder(spark, "api-export")

    def export_table(name: str, df: DataFrame) -> DataFrame:
        path = f"{output_dir}/{CSV_FOLDERS[name]}"
        write_csv(df, path)
        return read_csv_records(spark, path)

    findings = ParquetWarehouse(spark, f"{output_dir}/audit")
    records = _publish_all(
        spark, InputFolder(spark, data_dir), export_table, findings, strict, sites
    )
    return union_with_source(
        {CSV_FOLDERS[name]: df for name, df in records.items() if name != "player_gw"},
        "table_name",
    )
