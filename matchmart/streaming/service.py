"""Entry point for running a streaming job against a live input directory."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.streaming.actual_vs_expected import ActualVersusExpected
from matchmart.streaming.appearances import AppearanceUpsert
from matchmart.streaming.documents import HistoryIngest, ReportIngest
from matchmart.streaming.prices import PriceChanges
from matchmart.streaming.weekly_totals import WeeklyTeamTotals

JOBS = {
    "appearances": AppearanceUpsert,
    "reports": ReportIngest,
    "histories": HistoryIngest,
    "prices": PriceChanges,
    "weekly_totals": WeeklyTeamTotals,
    "actual_vs_expected": ActualVersusExpected,
}


def follow_inbox(
    spark: SparkSession,
    data_dir: str,
    job: str,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Stream new files from `<data_dir>/<input table>.parquet/` into the job's tables in `output_dir`.

    With an `interval` such as "1 minute", the job polls for new files until it is stopped. The
    appearance table is seeded from `appearance_store` in `data_dir`, if it exists.
    """
    stream_job = JOBS[job](spark, output_dir)
    stream_job.seed(data_dir)
    stream_job.start(data_dir, interval).awaitTermination()
    return stream_job.result()
