"""Streaming upsert of staged rows into the appearance table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.plans.appearances import APPEARANCE_UPSERT_SPEC, get_rows_missing_key
from matchmart.runtime import run_concurrently
from matchmart.schemas import INPUT_SCHEMAS
from matchmart.sources.tables import has_table, read_table
from matchmart.streaming.job import StreamJob

_KEY = APPEARANCE_UPSERT_SPEC.key


class AppearanceUpsert(StreamJob):
    """Upserts staged appearances in `row_id` order, regardless of arrival order.

    The table is seeded from `initial`, if given. Rows with a null key are written to `rejected`.
    """

    inputs = ("appearance_batches",)

    def __init__(
        self, spark: SparkSession, folder: str, initial: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        self.appearances, self.initial, self.rejected = map(
            self.table, ("appearances", "initial", "rejected")
        )
        if initial is not None:
            self._start_as(initial)

    def _start_as(self, df: DataFrame) -> None:
        self.initial.seed(
            df.select(_KEY, F.struct(*APPEARANCE_UPSERT_SPEC.kept).alias("stored"))
        )
        self.appearances.seed(
            df.select(
                *APPEARANCE_UPSERT_SPEC.columns,
                F.lit(None).cast("bigint").alias("last_row_id")
            )
        )

    def seed(self, data_dir: str) -> None:
        """Seed the tables from `appearance_store` in `data_dir`, if it exists."""
        if has_table(self.spark, data_dir, "appearance_store"):
            self._start_as(read_table(self.spark, data_dir, "appearance_store"))

    def prepare(self, df: DataFrame) -> DataFrame:
        """Aggregate each key's earliest insert-only values and latest updatable values. Null-key rows stay separate."""
        return df.groupBy(
            _KEY, F.when(F.col(_KEY).isNull(), F.col("row_id")).alias("keyless_row")
        ).agg(
            F.min_by(F.struct(*APPEARANCE_UPSERT_SPEC.kept), "row_id").alias("first"),
            F.max(
                F.struct("row_id", "batch_id", *APPEARANCE_UPSERT_SPEC.updated)
            ).alias("last"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the keys in the micro-batch, preserving the insert-only columns of seeded rows."""
        rejected_df = get_rows_missing_key(
            batch_df.select(_KEY, "first.*", "last.*")
        ).select(*INPUT_SCHEMAS["appearance_batches"])
        self._start_as(rejected_df.limit(0))
        valid_df = batch_df.dropna(subset=[_KEY])
        joined_df = valid_df.join(
            self.initial.read().join(valid_df.select(_KEY), _KEY, "left_semi"),
            _KEY,
            "left",
        )
        merged_df = joined_df.withColumn("first", F.coalesce("stored", "first")).select(
            _KEY, "first.*", "last.*"
        )
        updates_df = merged_df.select(
            *APPEARANCE_UPSERT_SPEC.columns, F.col("row_id").alias("last_row_id")
        )
        run_concurrently(
            batch_df.sparkSession,
            [
                partial(self.appearances.replace, valid_df.select(_KEY), updates_df),
                partial(
                    self.rejected.replace, rejected_df.select("row_id"), rejected_df
                ),
            ],
        )

    def result(self) -> DataFrame:
        """Return the appearance table, including the ID of the latest staged row for each key."""
        return self.appearances.read()
