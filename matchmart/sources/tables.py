"""Read input tables stored as `<table>.parquet` datasets in a single directory."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from matchmart.schemas import INPUT_SCHEMAS, to_ddl
from matchmart.sinks.folders import list_entry_names, size_in_bytes
from matchmart.sinks.warehouse import ParquetWarehouse

Tables = Mapping[str, DataFrame]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Check whether `read_table` would find this table."""
    return bool(
        list_entry_names(spark, table_path(data_dir, name))
    ) or ParquetWarehouse(spark, data_dir).exists(name)


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size in bytes of the files that `read_table` would read."""
    path = table_path(data_dir, name)
    warehouse = ParquetWarehouse(spark, data_dir)
    in_warehouse = warehouse.exists(name) and not list_entry_names(spark, path)
    return size_in_bytes(spark, warehouse.location(name) if in_warehouse else path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema from a plain directory or a Parquet warehouse.

    Either may be partitioned. Declared columns keep their schema order and precede any added by the warehouse.
    """
    warehouse = ParquetWarehouse(spark, data_dir)
    schema = INPUT_SCHEMAS.get(name, {})
    if warehouse.exists(name) and not list_entry_names(
        spark, table_path(data_dir, name)
    ):
        df = warehouse.read(name)
        return df.select(*dict.fromkeys([*schema, *df.columns]))
    return (
        spark.read.schema(to_ddl(INPUT_SCHEMAS[name]))
        .parquet(table_path(data_dir, name))
        .select(*schema)
    )


class InputFolder(Tables):
    """Lazy mapping of table names to DataFrames. Only the tables that a job accesses need to exist."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_SCHEMAS)

    def __len__(self) -> int:
        return len(INPUT_SCHEMAS)
