"""Join game points with expected stats from two streams, either of which may arrive first or be corrected later."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchmart.functions.keys import appearance_key
from matchmart.operators.selection import last_rows
from matchmart.runtime import run_concurrently
from matchmart.sources.game_api import extract_history_rows, parse_histories
from matchmart.sources.responses import FETCH_ORDER, is_successful
from matchmart.streaming.job import StreamJob

_KEY = "appearance_key"
_ACTUAL_COLUMNS = (
    "player_id",
    "fixture_id",
    "minutes",
    "points",
    "goals_scored",
    "assists",
)
_EXPECTED_COLUMNS = ("xg", "npxg", "xa")


def _join_actual_and_expected(
    actual_df: DataFrame, expected_df: DataFrame
) -> DataFrame:
    return (
        last_rows(actual_df, [_KEY], ["url", "entry_no"])
        .join(expected_df, _KEY)
        .drop("entry_no")
    )


class ActualVersusExpected(StreamJob):
    """Joins each key's latest staged appearance to its entry in the latest player documents.

    Spark's stream-stream join cannot retract rows, but a newer document may drop an entry. The state
    therefore only tracks the latest records on each side, and each batch recomputes the join for the affected keys.
    """

    inputs = ("appearance_batches", "player_docs")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.expected, self.actual, self.combined = map(
            self.table, ("expected", "actual", "combined")
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        """Track the latest staged stats per key and the latest document per URL. Each row has a key or a URL."""
        staged_df = df.dropna(subset=[_KEY]).select(_KEY, "row_id", *_EXPECTED_COLUMNS)
        documents = parse_histories(
            df.where(is_successful()).select("url", *FETCH_ORDER, "body")
        ).drop("body")
        return last_rows(
            staged_df.unionByName(documents, True),
            [_KEY, "url"],
            ["row_id", *FETCH_ORDER],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Store both sides of the batch, then rewrite the combined rows for its keys and its documents' previous keys."""
        staged_df = batch.dropna(subset=[_KEY]).select(_KEY, *_EXPECTED_COLUMNS)
        urls = batch.select("url").dropna()
        actual_df = (
            extract_history_rows(batch)
            .withColumn(_KEY, appearance_key())
            .dropna(subset=[_KEY])
        )
        actual_df = actual_df.select(_KEY, "url", "entry_no", *_ACTUAL_COLUMNS)
        run_concurrently(
            batch.sparkSession,
            [
                partial(self.expected.replace, staged_df.select(_KEY), staged_df),
                partial(self.actual.replace, urls, actual_df),
                partial(
                    self.combined.seed,
                    _join_actual_and_expected(actual_df, staged_df).limit(0),
                ),
            ],
        )
        stale_df = self.combined.read().join(urls, "url", "left_semi")
        keys = (
            staged_df.select(_KEY)
            .union(actual_df.select(_KEY))
            .union(stale_df.select(_KEY))
        )
        affected_keys = self.table("last_keys").overwrite(keys.distinct())
        join_inputs = (
            table.read().join(affected_keys, _KEY, "left_semi")
            for table in (self.actual, self.expected)
        )
        self.combined.replace(affected_keys, _join_actual_and_expected(*join_inputs))

    def result(self) -> DataFrame:
        """Return one row per key that has both actual and expected stats."""
        return self.combined.read().drop("url")
