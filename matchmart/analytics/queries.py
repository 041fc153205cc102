"""Dashboard queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchmart.analytics import (
    dashboards,
    distributions,
    fixtures,
    players,
    scoring,
    squads,
    teammates,
    teams,
)
from matchmart.plans.dimensions import player_info, build_team_dimension
from matchmart.plans.marts import StarSchema
from matchmart.plans.matches import build_team_statistics
from matchmart.plans.queries import match_list
from matchmart.settings import LAST_SAVED_DAY, SEASON_START
from matchmart.sources.documents import Documents
from matchmart.sources.tables import InputFolder, read_table


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's attacking and defensive form before every match."""
    return teams.team_form(read_table(spark, data_dir, "match_archive"))


def clean_sheet_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare clean-sheet probabilities with observed clean-sheet rates per competition."""
    return teams.clean_sheet_calibration(read_table(spark, data_dir, "match_archive"))


def points_conceded_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average fantasy points each team concedes per match to each opposing position."""
    return teams.points_conceded_by_position(
        read_table(spark, data_dir, "player_archive")
    )


def matches_per_day(
    spark: SparkSession,
    data_dir: str,
    start: date = SEASON_START,
    stop: date = LAST_SAVED_DAY,
) -> DataFrame:
    """Count scheduled matches per league and day from `start` (inclusive) to `stop` (exclusive)."""
    return fixtures.matches_per_day(
        read_table(spark, data_dir, "fixture_list"), start, stop
    )


def fixture_difficulty(
    spark: SparkSession, data_dir: str, run_date: date = LAST_SAVED_DAY
) -> DataFrame:
    """Rate each team's next five fixtures by the opponent's mean xG for and against."""
    team_statistics = build_team_statistics(match_list(spark, data_dir))
    return fixtures.fixture_difficulty(
        read_table(spark, data_dir, "fixture_list"), team_statistics, run_date
    )


def blank_and_double_gameweeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gameweeks in which a team has no fixture or more than one."""
    return fixtures.blank_and_double_gameweeks(
        read_table(spark, data_dir, "fixture_list")
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate player facts for every combination of dashboard filters."""
    return dashboards.dashboard_cube(read_table(spark, data_dir, "player_archive"))


def player_dashboard_extract(
    spark: SparkSession,
    data_dir: str,
    start: date = SEASON_START,
    stop: date = LAST_SAVED_DAY,
) -> DataFrame:
    """Denormalize the current season's star schema to one row per player."""
    star_schema = StarSchema(Documents(InputFolder(spark, data_dir)), start, stop)
    return dashboards.player_dashboard_extract(
        player_info(star_schema.snapshots),
        build_team_dimension(star_schema.snapshots),
        star_schema.player_statistics,
        star_schema.fact_tasks,
    )


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's season totals, per-90 rates, and goals and assists above their expected values."""
    return players.player_season_totals(read_table(spark, data_dir, "player_archive"))


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's recent form and appearances since a goal or assist, before every fixture."""
    return players.player_form(read_table(spark, data_dir, "player_archive"))


def expected_player_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each player's fantasy points using expected metrics instead of actuals."""
    tables = InputFolder(spark, data_dir)
    return scoring.expected_player_points(
        tables["player_archive"], tables["match_archive"]
    )


def scoring_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each player's fantasy points by scoring category, including the unexplained residual."""
    return scoring.scoring_breakdown(read_table(spark, data_dir, "player_archive"))


def best_value_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by points-to-price ratio per competition and position."""
    return players.best_value_players(read_table(spark, data_dir, "player_archive"))


def ownership_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players with the largest ownership gains and losses per competition and gameweek."""
    return players.ownership_movers(read_table(spark, data_dir, "player_archive"))


def position_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each appearance's percentiles within its competition and position."""
    return distributions.position_percentiles(
        read_table(spark, data_dir, "player_archive")
    )


def approx_position_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the ICT index per competition and position."""
    return distributions.approx_position_quantiles(
        read_table(spark, data_dir, "player_archive")
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct players appeared per competition and month, with rollups over both dimensions."""
    return distributions.approx_distinct_players(
        read_table(spark, data_dir, "player_archive")
    )


def team_of_the_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest-scoring valid starting eleven per competition and gameweek."""
    return squads.team_of_the_week(read_table(spark, data_dir, "player_archive"))


def best_squad_in_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fifteen-player squad with the most season points within the budget, per league."""
    return squads.best_squad_in_budget(read_table(spark, data_dir, "player_archive"))


def teammate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation of teammates' fantasy points over their shared matches."""
    return teammates.teammate_correlation(read_table(spark, data_dir, "player_archive"))
