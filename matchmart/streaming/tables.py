"""Output tables for streaming jobs. Job state is kept separately, in Spark's state store."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchmart.operators.skew import prepare_skew_join_lookup
from matchmart.sinks.warehouse import ParquetWarehouse


@dataclass(frozen=True)
class ResultTable:
    """A warehouse table that is fully rewritten as a new version by each micro-batch that changes it."""

    warehouse: ParquetWarehouse
    name: str

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        return self.warehouse.read(self.name)

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the rows read back from storage."""
        self.warehouse.replace(self.name, df)
        return df.sparkSession.read.schema(df.schema).parquet(
            self.warehouse.location(self.name)
        )

    def seed(self, df: DataFrame) -> None:
        """Create the table from `df` if it does not exist."""
        if not self.warehouse.exists(self.name):
            self.warehouse.replace(self.name, df)

    def replace(self, keys_df: DataFrame, updates_df: DataFrame) -> None:
        """Replace all rows matching `keys_df` with `updates_df`. Idempotent, so it is safe to retry after a restart."""
        if not self.warehouse.exists(self.name):
            self.warehouse.replace(self.name, updates_df)
        elif not keys_df.isEmpty():
            unchanged_df = self.read().join(
                prepare_skew_join_lookup(keys_df), keys_df.columns, "left_anti"
            )
            self.warehouse.replace(self.name, updates_df.unionByName(unchanged_df))
