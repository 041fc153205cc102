"""Steps that join typed rows from the two sources into fact tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.analytics.archive import unpivot_team_matches
from matchmart.analytics.queries import matches_per_day
from matchmart.functions.football import clean_sheet_probability
from matchmart.functions.keys import name_key
from matchmart.operators.reshape import both_sides
from matchmart.operators.skew import force_shuffle_join
from matchmart.plans import appearances, dimensions, matches, player_facts
from matchmart.plans.marts import StarSchema
from matchmart.plans.queries import match_list, player_info, player_match_xg
from matchmart.runtime import materialize
from matchmart.settings import LAST_SAVED_DAY, SEASON_START
from matchmart.sources.documents import Documents
from matchmart.sources.queries import parsed_log, report_player_rows, schedule_rows
from matchmart.sources.tables import InputFolder, read_table


def join_team_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full schedule, including future matches, with home and away team IDs."""
    return matches.with_team_ids(
        schedule_rows(spark, data_dir), read_table(spark, data_dir, "team_map")
    )


def join_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match list by pairing each page's n-th report link with its n-th row."""
    return StarSchema(
        Documents(InputFolder(spark, data_dir)), pairing="position"
    ).match_list


def filter_date_between(
    spark: SparkSession,
    data_dir: str,
    start: date = SEASON_START,
    stop: date = LAST_SAVED_DAY,
) -> DataFrame:
    """Return the played matches whose reports the star schema reads: `start` to `stop`, inclusive."""
    return matches.filter_matches_between(match_list(spark, data_dir), start, stop)


def filter_date_window(
    spark: SparkSession,
    data_dir: str,
    start: date = SEASON_START,
    run_date: date = LAST_SAVED_DAY,
) -> DataFrame:
    """Return the fixtures whose reports a warehouse load reads: `start` (inclusive) to `run_date` (exclusive)."""
    return appearances.get_fixtures_in_window(
        read_table(spark, data_dir, "fixture_list"), start, run_date
    )


def count_matches_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches that each daily load reads, across all leagues."""
    return (
        matches_per_day(spark, data_dir)
        .groupBy("match_date")
        .agg(F.sum("matches").alias("matches"))
    )


def join_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fixture in the load window to its saved report."""
    fixtures = filter_date_window(spark, data_dir)
    pages = Documents(InputFolder(spark, data_dir)).responses("report_pages", fixtures)
    return fixtures.join(force_shuffle_join(pages), "url").select(
        *fixtures.columns, "fetch_id", "body"
    )


def unpivot_home_away(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the fixture list to one row per fixture and team."""
    fixtures = read_table(spark, data_dir, "fixture_list")
    return both_sides(
        fixtures, ["league_id", "gw", "match_date"], id=("team_id", "opponent_id")
    )


def stamp_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich report rows with their fixture's gameweek, date, team and opponent, before name resolution."""
    return appearances.join_lines_to_fixtures(
        filter_date_window(spark, data_dir), report_player_rows(spark, data_dir)
    )


def player_name_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and crosswalk join key for each player name and team in the reports."""
    names = (
        stamp_context(spark, data_dir)
        .groupBy("player", "team_id")
        .agg(F.count("*").alias("lines"))
    )
    return names.withColumn("name_key", name_key())


def join_player_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all matching crosswalk IDs for each player name and team in the reports."""
    return appearances.resolve_player_ids(
        player_name_key(spark, data_dir), read_table(spark, data_dir, "player_map")
    )


def join_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's players with the position referenced by their `element_type`."""
    players = dimensions.extract_players_with_positions(
        parsed_log(spark, data_dir, "snapshot_docs")
    )
    return players.select(
        "url",
        "id",
        "element_type",
        "position.singular_name_short",
        "position.singular_name",
    )


def filter_equals(
    spark: SparkSession, data_dir: str, team_id: int | None = None
) -> DataFrame:
    """Return one team's players.

    Defaults to the largest squad, where misassigned players accumulate. Ties are broken by lowest team ID.
    """
    players = materialize(player_info(spark, data_dir))
    if team_id is None:
        squad_sizes = players.dropna(subset=["team_id"]).groupBy("team_id").count()
        team_id = squad_sizes.agg(
            F.min_by("team_id", F.struct(-F.col("count"), "team_id"))
        ).first()[0]
    return player_facts.filter_players_by_team(players, team_id)


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct team IDs in the match reports."""
    return player_facts.get_distinct_team_ids(player_match_xg(spark, data_dir))


def semi_join_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players whose history the star schema reads: those whose team appears in the match reports."""
    players = player_info(spark, data_dir)
    return player_facts.filter_players_by_appearance_teams(
        players, player_match_xg(spark, data_dir)
    ).select(*players.columns)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the report columns used in the player facts: IDs and stats, without names."""
    return player_facts.select_expected_stats(player_match_xg(spark, data_dir))


def join_facts_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player facts before nulls are filled, so missing stats can be distinguished from zeros."""
    model = StarSchema(Documents(InputFolder(spark, data_dir)))
    return player_facts.join_expected_stats(
        model.player_history, model.stored_appearances, model.fact_tasks
    )


def fill_missing_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the archive's missing expected stats with zeros, as is done for the current season's facts."""
    facts = read_table(spark, data_dir, "player_archive")
    return player_facts.fill_missing_expected_stats(
        facts.select("player_id", "fixture_id", "minutes", "xg", "npxg", "xa")
    )


def expected_clean_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's clean sheet probability for every archived match."""
    team_matches = unpivot_team_matches(
        read_table(spark, data_dir, "match_archive"), "fixture_id"
    )
    return team_matches.select(
        "fixture_id",
        "side",
        "team_id",
        "xga",
        clean_sheet_probability(F.col("xga")).alias("xcs"),
    )
