"""Shared infrastructure for streaming jobs: file sources, checkpointing and backfills from saved tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial
from math import ceil
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchmart.operators.reshape import union_with_source
from matchmart.runtime import run_concurrently, session_settings
from matchmart.schemas import INPUT_SCHEMAS, to_ddl
from matchmart.sinks.folders import list_entry_names
from matchmart.sinks.warehouse import ParquetWarehouse
from matchmart.sources.tables import read_table, table_bytes, table_path
from matchmart.streaming.tables import ResultTable

FILES_PER_BATCH = 10_000
INPUT_BYTES_PER_PARTITION = 16 * 2**20

_STATE_STORE = "spark.sql.streaming.stateStore"
_SETTINGS = {
    # Rows may arrive arbitrarily late, so state is never evicted. Keep it on disk and checkpoint only the changelog.
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
# The first micro-batch runs immediately. This interval then idles the query so it can be stopped between batches.
_INDEFINITE_INTERVAL = "100000 days"
_POLL_SECONDS = 0.05


class StreamSource(NamedTuple):
    """A file source's input directory and maximum number of files per micro-batch."""

    path: str
    files_per_batch: int = FILES_PER_BATCH


class StreamJob(ABC):
    """Streams Parquet files from `<input_dir>/<input table>.parquet/` into tables in `folder` in micro-batches.

    `folder` is a Parquet warehouse. It also holds the checkpoint and state, so a restarted job resumes
    where it stopped.
    """

    inputs: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> ResultTable:
        """Return the named table in the job's warehouse."""
        return ResultTable(ParquetWarehouse(self.spark, self.folder), name)

    def seed(self, data_dir: str) -> None:
        """Seed the job's tables with any initial data in `data_dir`. This is idempotent."""

    @abstractmethod
    def prepare(self, df: DataFrame) -> DataFrame:
        """Build the job's stateful aggregation over the union of its inputs, tagged by `source_table`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables from the new state of the keys in a micro-batch. Must be idempotent."""

    def _run(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state as the micro-batch is consumed, so it must be fully materialized exactly once.
        self.apply(self.table("last_batch").overwrite(batch_df), batch_id)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed micro-batch."""

    def start(self, input_dir: str, interval: str | None = None) -> StreamingQuery:
        """Poll for new files every `interval`. If no interval is given, process the available files and stop."""
        return self.start_on(
            {name: StreamSource(table_path(input_dir, name)) for name in self.inputs},
            interval,
        )

    def start_on(
        self, sources: Mapping[str, StreamSource], interval: str | None = None
    ) -> StreamingQuery:
        """Start the query as in `start`, with a separate directory and batch size for each input."""

        def read_stream(name: str) -> DataFrame:
            path, files_per_batch = sources[name]
            reader = self.spark.readStream.options(
                maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
            )
            return reader.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(path)

        state_df = self.prepare(
            union_with_source(
                {name: read_stream(name) for name in self.inputs}, "source_table"
            )
        )
        writer = state_df.writeStream.outputMode("update").foreachBatch(self._run)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with session_settings(self.spark, _SETTINGS):
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()


def replay(job: StreamJob, data_dir: str, batches: int = 3) -> DataFrame:
    """Backfill a new job from the tables in `data_dir` in about `batches` micro-batches and return its result.

    The job is stopped after its first batch and resumed from its checkpoint, to fail fast if the location
    does not support checkpointing. Extra batches are needed only if each would exceed `FILES_PER_BATCH` files.
    """
    job.seed(data_dir)
    source_tasks = [
        partial(_prepare_source, job, data_dir, name, batches) for name in job.inputs
    ]
    sources = dict(zip(job.inputs, run_concurrently(job.spark, source_tasks)))
    with session_settings(
        job.spark,
        {
            "spark.sql.shuffle.partitions": str(
                _estimate_shuffle_partitions(job, data_dir)
            )
        },
    ):
        initial_query = job.start_on(sources, interval=_INDEFINITE_INTERVAL)
        try:
            while (
                initial_query.lastProgress is None
                and not initial_query.awaitTermination(_POLL_SECONDS)
            ):
                pass
        finally:
            initial_query.stop()
        job.start_on(sources).awaitTermination()
    return job.result()


def _prepare_source(
    job: StreamJob, data_dir: str, name: str, batches: int
) -> StreamSource:
    """Return an input's stream source. Batches read whole files, so a table with too few is copied into smaller ones."""
    df = read_table(job.spark, data_dir, name)
    path = table_path(data_dir, name)
    num_files = len(df.inputFiles())
    if num_files < max(batches, 2) or not list_entry_names(job.spark, path):
        staging_dir = f"{job.folder}/inbox"
        path = table_path(staging_dir, name)
        df.write.option("maxRecordsPerFile", ceil(df.count() / batches)).parquet(path)
        num_files = len(read_table(job.spark, staging_dir, name).inputFiles())
    return StreamSource(path, min(ceil(num_files / batches), FILES_PER_BATCH))


def _estimate_shuffle_partitions(job: StreamJob, data_dir: str) -> int:
    """Estimate the shuffle partition count from the input size, since Spark never coalesces stateful partitions."""
    input_bytes = sum(table_bytes(job.spark, data_dir, name) for name in job.inputs)
    num_partitions = max(
        input_bytes // INPUT_BYTES_PER_PARTITION,
        job.spark.sparkContext.defaultParallelism,
    )
    return min(num_partitions, int(job.spark.conf.get("spark.sql.shuffle.partitions")))
