"""Extraction queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.operators.reshape import union_with_source
from matchmart.sources import game_api, reports, schedules
from matchmart.sources.documents import Documents
from matchmart.sources.html_tables import extract_table_rows
from matchmart.sources.json_fields import build_field_inventory, extract_field_values
from matchmart.sources.json_records import MAX_COLUMNS, build_record_table
from matchmart.sources.responses import (
    HTML_LOGS,
    JSON_LOGS,
    LOGS,
    get_latest_responses,
    summarize_fetches,
    good_responses,
)
from matchmart.sources.tables import InputFolder, read_table
from matchmart.sources.workbook_files import read_workbooks


def parsed_log(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    """Parse the latest documents in a request log."""
    return Documents(InputFolder(spark, data_dir)).parsed(log)


def current_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response that jobs read and the failed fetch count for each URL in each log."""
    summaries = {
        log: summarize_fetches(read_table(spark, data_dir, log)) for log in LOGS
    }
    return union_with_source(summaries, "source_table").drop("last_status")


def html_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every table row in the latest HTML pages, with its cells and header."""
    logs = {log: read_table(spark, data_dir, log) for log in HTML_LOGS}
    return extract_table_rows(
        get_latest_responses(union_with_source(logs, "source_table")), "source_table"
    ).drop("parent_table_no")


def rows_with_nesting(pages: DataFrame) -> DataFrame:
    """Return every table row with its cell links and parent table. `pages` must have `url` and `body` columns."""
    return extract_table_rows(pages, with_hrefs=True).drop("header")


def nested_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows, links and parent of every table in the latest schedule pages, at any nesting depth."""
    return rows_with_nesting(
        get_latest_responses(read_table(spark, data_dir, "schedule_pages"))
    )


def html_link_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links in each schedule table, with distinct report links numbered in page order."""
    return schedules.extract_schedule_links(
        parsed_log(spark, data_dir, "schedule_pages")
    )


def schedule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every league's schedule as typed rows, including unplayed matches."""
    return schedules.schedule_rows(parsed_log(spark, data_dir, "schedule_pages"))


def pair_links_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair schedule rows with report links by position and flag rows that would get the wrong report."""
    paired = schedules.pair_rows_by_position(
        parsed_log(spark, data_dir, "schedule_pages")
    )
    own_link = F.col("match_link").alias("own_link")
    return paired.select(
        "url",
        "seq",
        "match_date",
        "home_name",
        "away_name",
        "paired_link",
        own_link,
        "shifted",
    )


def report_player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home and away player rows from the latest match reports."""
    return reports.report_lines(parsed_log(spark, data_dir, "report_pages"))


def json_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history entries from the latest player documents."""
    return game_api.extract_history_rows(parsed_log(spark, data_dir, "player_docs"))


def api_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest game API documents into path/value rows, including undeclared fields."""
    documents = {
        log: get_latest_responses(read_table(spark, data_dir, log)) for log in JSON_LOGS
    }
    return extract_field_values(
        union_with_source(documents, "source_table"), "source_table", "url"
    ).drop("field")


def api_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field the game API has ever sent, by JSON type: when seen, how often, and if a table reads it."""
    documents = {
        log: good_responses(read_table(spark, data_dir, log)) for log in JSON_LOGS
    }
    values = extract_field_values(
        union_with_source(documents, "source_table"),
        "source_table",
        "fetch_id",
        "fetched_at",
    )
    return build_field_inventory(values, game_api.DECLARED_ARRAYS)


def api_records(
    spark: SparkSession,
    data_dir: str,
    log: str = "snapshot_docs",
    array: str = "elements",
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Return an array from the latest API documents with one typed column per field. Defaults to the players array."""
    values = extract_field_values(
        get_latest_responses(read_table(spark, data_dir, log)), "url"
    )
    return build_record_table(values, array, "url", max_columns=max_columns)


def scan_workbook_files(
    spark: SparkSession, data_dir: str, sheet: str | None = None
) -> DataFrame:
    """Read `sheet` (default: the first) from every XLSX file under `data_dir` as rows of cell text with their header.

    An unreadable file produces a single row with `sheet_row` 0 and null cells.
    """
    rows = read_workbooks(spark, data_dir, sheet).where(
        (F.col("sheet_row") > 1) | F.col("cells").isNull()
    )
    return rows.select(
        "file_path", "sheet_row", "header", F.col("cells.text").alias("cells")
    )
