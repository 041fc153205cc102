"""Per-run access to the documents in the four request logs."""

from pyspark.sql import DataFrame

from matchmart.operators.reshape import union_with_source
from matchmart.runtime import materialize_as_table
from matchmart.sources.game_api import parse_histories, parse_snapshots
from matchmart.sources.reports import parse_reports
from matchmart.sources.responses import (
    MATCH_DAY,
    REPORT_DAYS,
    get_latest_responses,
    get_latest_responses_for_urls,
    find_unusable_documents,
    prune_match_day_partitions,
)
from matchmart.sources.schedules import parse_schedules
from matchmart.sources.tables import Tables

PARSERS = {
    "schedule_pages": parse_schedules,
    "report_pages": parse_reports,
    "snapshot_docs": parse_snapshots,
    "player_docs": parse_histories,
}


class Documents:
    """Parses the latest documents lazily, as part of each query that uses them."""

    def __init__(self, tables: Tables):
        self.tables = tables

    def responses(
        self, log: str, urls: DataFrame | None = None, url_count: int | None = None
    ) -> DataFrame:
        """Return a log's latest responses, optionally filtered by `url` to `urls`, which has `url_count` rows."""
        log_df = self.tables[log]
        if urls is None:
            return get_latest_responses(log_df)
        if MATCH_DAY in log_df.columns:
            log_df = prune_match_day_partitions(log_df, urls, self.tables[REPORT_DAYS])
        return get_latest_responses_for_urls(log_df, urls, url_count)

    def parsed(
        self, log: str, urls: DataFrame | None = None, url_count: int | None = None
    ) -> DataFrame:
        """Return the rows of `responses`, replacing each body with its parsed content and verdict."""
        return PARSERS[log](self.responses(log, urls, url_count)).drop("body")


class AuditedDocuments(Documents):
    """Parses each log once and tracks unusable documents, for jobs with multiple outputs."""

    def __init__(self, tables: Tables):
        super().__init__(tables)
        self._problems: dict[str, DataFrame] = {}

    def parsed(
        self, log: str, urls: DataFrame | None = None, url_count: int | None = None
    ) -> DataFrame:
        """Like `Documents.parsed`, but eagerly materialize the result to shared storage."""
        documents = materialize_as_table(super().parsed(log, urls, url_count))
        self._problems[log] = find_unusable_documents(
            documents, self.tables[log] if urls is None else urls
        )
        return documents

    def problems(self) -> DataFrame:
        """Return `source_table`, `url` and `verdict` for each missing or unusable document requested so far."""
        return union_with_source(self._problems, "source_table")
