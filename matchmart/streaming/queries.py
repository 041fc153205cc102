"""Queries that backfill each streaming job from saved tables into a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.runtime import new_scratch_folder
from matchmart.streaming.actual_vs_expected import ActualVersusExpected
from matchmart.streaming.appearances import AppearanceUpsert
from matchmart.streaming.documents import HistoryIngest, ReportIngest
from matchmart.streaming.job import replay
from matchmart.streaming.prices import PriceChanges
from matchmart.streaming.weekly_totals import WeeklyTeamTotals


def stream_appearance_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all staged rows and return the upserted appearance table."""
    return replay(
        AppearanceUpsert(spark, new_scratch_folder(spark, "appearance-upsert")),
        data_dir,
    )


def stream_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all report responses and return the latest player lines for each report."""
    return replay(
        ReportIngest(spark, new_scratch_folder(spark, "report-ingest")), data_dir
    )


def stream_player_gameweeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all player documents and return the scoring history."""
    return replay(
        HistoryIngest(spark, new_scratch_folder(spark, "history-ingest")), data_dir
    )


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all API snapshots and return the price change feed."""
    return replay(
        PriceChanges(spark, new_scratch_folder(spark, "price-changes")), data_dir
    )


def stream_weekly_team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all player facts and return the weekly team totals."""
    return replay(
        WeeklyTeamTotals(spark, new_scratch_folder(spark, "weekly-totals")), data_dir
    )


def stream_actual_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay staged appearances and player documents and return actual points alongside expected metrics."""
    return replay(
        ActualVersusExpected(spark, new_scratch_folder(spark, "actual-vs-expected")),
        data_dir,
    )
