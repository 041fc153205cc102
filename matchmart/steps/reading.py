"""Steps that parse raw payloads into typed values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions import football
from matchmart.functions.parsing import to_integer, to_number, to_utc_time
from matchmart.operators.reshape import union_with_source
from matchmart.plans.dimensions import extract_api_players
from matchmart.plans.matches import filter_played_matches
from matchmart.quality.documents import get_required_urls
from matchmart.schemas import ICT_COLUMNS
from matchmart.sources import game_api, mapping_files, reports, schedules
from matchmart.sources.html_tables import cells_by_header
from matchmart.sources.queries import html_link_extract, parsed_log, schedule_rows
from matchmart.sources.responses import LOGS, get_latest_responses
from matchmart.sources.tables import InputFolder, read_table


def _read_non_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedules.extract_non_blank_rows(
        parsed_log(spark, data_dir, "schedule_pages")
    )


def _read_player_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.extract_player_tables(parsed_log(spark, data_dir, "report_pages"))


def _read_history_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_api.explode_entries(
        parsed_log(spark, data_dir, "player_docs"), "history", "url"
    )


def resource_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the URLs to fetch for all reports and player documents required by the jobs."""
    return union_with_source(get_required_urls(InputFolder(spark, data_dir)), "kind")


def scan_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw response body that the jobs read for each URL."""
    bodies = {
        name: get_latest_responses(read_table(spark, data_dir, name)).select(
            "url", "fetch_id", "body"
        )
        for name in LOGS
    }
    return union_with_source(bodies, "source_table")


def json_snapshot_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the three snapshot arrays, keeping each entry's source document and position."""
    snapshots = parsed_log(spark, data_dir, "snapshot_docs")
    return union_with_source(
        {
            name: game_api.explode_entries(snapshots, name, "url")
            for name in game_api.SNAPSHOT_ARRAYS
        },
        "array_name",
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the snapshot players to the eight columns stored in the warehouse."""
    return extract_api_players(parsed_log(spark, data_dir, "snapshot_docs"))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename history columns to the model's names, leaving timestamps and indices as strings."""
    return _read_history_entries(spark, data_dir).withColumnsRenamed(
        game_api.MODEL_COLUMN_NAMES
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw value of the four API indices with its parsed number and occurrence count."""
    grouped_values = (
        _read_history_entries(spark, data_dir)
        .unpivot([], list(ICT_COLUMNS), "field", "text")
        .groupBy("field", "text")
    )
    return grouped_values.agg(
        to_number(F.col("text")).alias("number"), F.count("*").alias("entries")
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history entry's raw kickoff time and the UTC date used by date range filters."""
    kickoff_date = to_utc_time(F.col("kickoff_time")).cast("date").alias("kickoff_date")
    return _read_history_entries(spark, data_dir).select(
        "url", "entry_no", "kickoff_time", kickoff_date
    )


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fields of the submitted team files as strings."""
    return mapping_files.team_fields(
        mapping_files.parse_team_files(read_table(spark, data_dir, "mapping_files"))
    )


def scan_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of each submitted workbook as rows of cell strings with their header."""
    workbooks = mapping_files.open_workbooks(
        read_table(spark, data_dir, "mapping_files"), "players", "fixtures"
    )
    cell_texts = F.col("cells.text").alias("cells")
    return mapping_files.rows_below_header(workbooks).select(
        "file_path", "sheet_row", "header", cell_texts
    )


def flatten_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player table's column names, flattened from its two header rows."""
    return _read_player_tables(spark, data_dir).select("url", "side", "header")


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells of the report rows that have no blank cells."""
    return reports.extract_complete_rows(_read_player_tables(spark, data_dir)).select(
        "url", "side", "row_no", "cells"
    )


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells of the schedule rows that have at least one non-blank cell."""
    return _read_non_blank_rows(spark, data_dir).select("url", "row_no", "cells")


def renumber_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each schedule row's `seq` to its original table row number."""
    return _read_non_blank_rows(spark, data_dir).select("url", "row_no", "seq")


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schedule row's raw and parsed gameweek."""
    raw_gw = cells_by_header(schedules.HEADERS)["Wk"]
    return _read_non_blank_rows(spark, data_dir).select(
        "url", "row_no", raw_gw.alias("text"), to_integer(raw_gw).alias("gw")
    )


def split_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each played match's raw score and its parsed home and away goals."""
    home, away = football.split_score(F.col("score"))
    matches = filter_played_matches(schedule_rows(spark, data_dir))
    return matches.select(
        "url", "seq", "score", home.alias("home_goals"), away.alias("away_goals")
    )


def filter_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter schedule links to report links, which contain the competition name."""
    return (
        html_link_extract(spark, data_dir)
        .where("is_report")
        .select("url", "link_no", "href")
    )


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate report links, keeping the first occurrence on each page."""
    return (
        html_link_extract(spark, data_dir)
        .dropna(subset=["report_no"])
        .drop("is_report")
    )
