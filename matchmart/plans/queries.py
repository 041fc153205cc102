"""Entry points that compute individual tables of the data model from a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.operators.reshape import union_with_source
from matchmart.plans import appearances, dimensions, player_versions
from matchmart.plans.marts import ApiTables, StarSchema, build_appearance_batch
from matchmart.plans.season import SeasonArchive
from matchmart.settings import LAST_SAVED_DAY, SEASON_START
from matchmart.sources.documents import Documents
from matchmart.sources.queries import json_history_rows, parsed_log
from matchmart.sources.tables import InputFolder, read_table


def _load_documents(spark: SparkSession, data_dir: str) -> Documents:
    return Documents(InputFolder(spark, data_dir))


def match_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played matches with score, expected goals, report link and both team ids."""
    return StarSchema(_load_documents(spark, data_dir)).match_list


def link_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match dimension: API fixtures joined to report site matches, even if their gameweeks differ."""
    return SeasonArchive(_load_documents(spark, data_dir)).fixtures


def player_match_xg(
    spark: SparkSession,
    data_dir: str,
    start: date = SEASON_START,
    stop: date = LAST_SAVED_DAY,
) -> DataFrame:
    """Return expected goals, assists and clean sheets per appearance from `start` to `stop` inclusive."""
    return StarSchema(_load_documents(spark, data_dir), start, stop).player_match_xg


def audit_unmapped_players(
    spark: SparkSession,
    data_dir: str,
    start: date = SEASON_START,
    stop: date = LAST_SAVED_DAY,
) -> DataFrame:
    """Return appearances whose player name did not resolve to an id and needs a crosswalk entry."""
    return appearances.get_unmapped_appearances(
        player_match_xg(spark, data_dir, start, stop)
    )


def player_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player dimension with price, ownership share, team and position."""
    return dimensions.player_info(parsed_log(spark, data_dir, "snapshot_docs"))


def team_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team dimension, using team names from the game API."""
    return dimensions.build_team_dimension(parsed_log(spark, data_dir, "snapshot_docs"))


def player_history(
    spark: SparkSession,
    data_dir: str,
    start: date = SEASON_START,
    stop: date = LAST_SAVED_DAY,
) -> DataFrame:
    """Return scoring rows from `start` to `stop` inclusive for all squad members of the teams that played."""
    return StarSchema(_load_documents(spark, data_dir), start, stop).player_history


def player_statistics(
    spark: SparkSession,
    data_dir: str,
    start: date = SEASON_START,
    stop: date = LAST_SAVED_DAY,
) -> DataFrame:
    """Return the main fact table: game scoring and expected stats per player and fixture."""
    return StarSchema(_load_documents(spark, data_dir), start, stop).player_statistics


def player_statistics_as_of(
    spark: SparkSession,
    data_dir: str,
    start: date = SEASON_START,
    stop: date = LAST_SAVED_DAY,
) -> DataFrame:
    """Return the main fact table using the team at kickoff, so transferred players keep their expected stats."""
    return StarSchema(
        _load_documents(spark, data_dir), start, stop
    ).player_statistics_as_of


def appearance_log(
    spark: SparkSession,
    data_dir: str,
    start: date = SEASON_START,
    run_date: date = LAST_SAVED_DAY,
) -> DataFrame:
    """Return the keyed appearances to upsert on `run_date`, covering `start` through the day before the run."""
    return build_appearance_batch(
        _load_documents(spark, data_dir), start, run_date, F.lit(run_date)
    ).drop("load_order")


def snapshot_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of players, teams and positions, keeping the API's column names."""
    return union_with_source(
        ApiTables(_load_documents(spark, data_dir)).dimension_tables, "source_table"
    )


def player_gameweeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listed player's full scoring history, with the same key as the appearance table."""
    return ApiTables(_load_documents(spark, data_dir)).player_gameweeks


def history_team_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring row with the player's team and price at kickoff."""
    versions = player_versions.build_player_versions(
        read_table(spark, data_dir, "snapshot_docs")
    )
    return player_versions.get_history_with_team_at_kickoff(
        json_history_rows(spark, data_dir), versions
    )
