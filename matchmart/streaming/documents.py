"""Streaming ingestion of responses into tables that hold the rows of the latest document per URL."""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.operators.selection import last_rows
from matchmart.plans.player_facts import player_gameweeks
from matchmart.runtime import run_concurrently
from matchmart.sources.documents import PARSERS
from matchmart.sources.game_api import extract_history_rows
from matchmart.sources.reports import report_lines
from matchmart.sources.responses import FETCH_ORDER, is_successful, is_usable
from matchmart.streaming.job import StreamJob


class DocumentIngest(StreamJob):
    """Replaces all rows for a URL when a newer response arrives, ignoring failed, stale and duplicate responses.

    The state holds the latest parsed document per URL, so a document with no rows still supersedes an older one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.rows, self.quarantine = self.table("rows"), self.table("quarantine")

    @abstractmethod
    def flatten(self, documents_df: DataFrame) -> DataFrame:
        """Flatten parsed documents into output rows, each with its source `url`."""

    def prepare(self, df: DataFrame) -> DataFrame:
        """Parse successful responses and keep the latest per URL. Retain the body only for unusable documents."""
        (input_table,) = self.inputs
        parsed_df = PARSERS[input_table](
            df.where(is_successful()).select("url", *FETCH_ORDER, "body")
        )
        return last_rows(
            parsed_df.withColumn("body", F.when(~is_usable(), F.col("body"))),
            ["url"],
            FETCH_ORDER,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Replace the rows for each URL in the micro-batch, and quarantine its latest document if unusable."""
        unusable_df = batch_df.where(~is_usable()).select(
            "url", *FETCH_ORDER, "verdict", "body"
        )
        run_concurrently(
            batch_df.sparkSession,
            [
                partial(
                    self.rows.replace, batch_df.select("url"), self.flatten(batch_df)
                ),
                partial(
                    self.quarantine.replace, unusable_df.select("fetch_id"), unusable_df
                ),
            ],
        )

    def result(self) -> DataFrame:
        """Return the rows of the latest document for each URL."""
        return self.rows.read()


class ReportIngest(DocumentIngest):
    """Parses incoming match reports and keeps the latest version of each report's player lines."""

    inputs = ("report_pages",)

    def flatten(self, documents_df: DataFrame) -> DataFrame:
        """Extract the player lines, each with its source `fetch_id`."""
        return report_lines(documents_df, "fetch_id")


class HistoryIngest(DocumentIngest):
    """Updates the scoring history incrementally per player to avoid reparsing every document."""

    inputs = ("player_docs",)

    def flatten(self, documents_df: DataFrame) -> DataFrame:
        """Extract the scoring rows, each with its source `url`, `entry_no` and `fetch_id`."""
        return player_gameweeks(
            extract_history_rows(documents_df, "fetch_id"),
            "url",
            "entry_no",
            "fetch_id",
        )
