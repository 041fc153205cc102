"""Spark session setup, shared scratch storage, and concurrent execution of independent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on this tuning."""
    builder = SparkSession.builder.appName("matchmart").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries copy them at start and keep them after the block."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as the session names it in `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="matchmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage for output with no caller-specified location."""
    return f"{get_checkpoint_folder(spark)}/matchmart/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def run_with_row_count(
    rows: DataFrame, action: Callable[[DataFrame], T]
) -> tuple[T, int]:
    """Run an action that scans all of `rows` once, and return its result and the row count without an extra job."""
    observation = Observation()
    result = action(rows.observe(observation, F.count("*").alias("rows")))
    # Spark reports no metrics when it determines that a plan is empty without executing it.
    return result, observation.get.get("rows", 0)


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet. Use instead of `materialize` for wide rows and iterative self-joins.

    A checkpoint takes several times the space. It also inherits its plan's size estimate, which a self-join
    squares on every iteration until planning stalls. Reading back from Parquet resets the estimate.
    """
    path = new_scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a scan, this is the total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so that a small one does not leave the cluster idle.

    Results are returned in the order of `actions`. All actions finish before the first error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Run `materialize` on several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )
