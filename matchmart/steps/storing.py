"""Steps that write transformed rows to storage."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.functions.keys import appearance_key
from matchmart.jobs.appearances import batch_size
from matchmart.operators.reshape import union_with_source
from matchmart.plans.queries import appearance_log
from matchmart.runtime import new_scratch_folder
from matchmart.schemas import INPUT_SCHEMAS, to_ddl
from matchmart.sinks.csv_folders import read_csv, write_csv
from matchmart.sinks.warehouse import Target, open_warehouse
from matchmart.sources.tables import read_table


def count_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the next warehouse load would receive and reject."""
    return batch_size(appearance_log(spark, data_dir))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and staged appearances to show every version of each key that the upsert will process."""
    table_names = ("appearance_store", "appearance_batches")
    return union_with_source(
        {name: read_table(spark, data_dir, name) for name in table_names},
        "source_table",
    )


def player_fixture_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored key with the key recomputed from the row's player, gameweek and opponent."""
    stored_df = read_table(spark, data_dir, "appearance_store")
    return stored_df.select("appearance_key", appearance_key().alias("proper_key"))


def sink_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "appearance_store",
) -> DataFrame:
    """Export an input table to `<output_dir>/<table>` as CSV, then read it back."""
    path = f"{output_dir or new_scratch_folder(spark, 'csv-export')}/{table}"
    write_csv(read_table(spark, data_dir, table), path)
    return read_csv(spark, path, to_ddl(INPUT_SCHEMAS[table]))


def sink_table_replace(
    spark: SparkSession,
    data_dir: str,
    target: Target = None,
    table: str = "fixture_list",
) -> DataFrame:
    """Overwrite a warehouse table with the input table of the same name, then read it back."""
    warehouse = open_warehouse(spark, target)
    warehouse.replace(table, read_table(spark, data_dir, table))
    return warehouse.read(table)
