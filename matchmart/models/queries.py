"""Model queries over a directory of input tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from matchmart.models import (
    elo,
    forecasts,
    outlook,
    places,
    profiles,
    projection,
    strength,
    transfers,
)
from matchmart.plans.dimensions import player_info
from matchmart.settings import CLUB_LIMIT, LAST_SAVED_DAY, TRAINING_CUTOFF
from matchmart.sources.documents import Documents
from matchmart.sources.game_api import extract_history_rows_with_context
from matchmart.sources.queries import schedule_rows
from matchmart.sources.responses import filter_fetched_before
from matchmart.sources.tables import InputFolder, read_table


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running Elo ratings for all teams, match by match."""
    return elo.elo_ratings(read_table(spark, data_dir, "match_archive"))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attack and defence ratings, adjusted for opponent strength and home advantage."""
    return strength.team_strength_ratings(read_table(spark, data_dir, "match_archive"))


def projected_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the current season's final table: points to date plus expected points from remaining fixtures."""
    return projection.project_league_table(schedule_rows(spark, data_dir))


def season_place_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's probability of finishing the current season in each league position."""
    return places.estimate_place_probabilities(
        projection.forecast_season(schedule_rows(spark, data_dir))
    )


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar players to each regular player across all leagues."""
    return profiles.find_similar_players(read_table(spark, data_dir, "player_archive"))


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular players into six playing styles based on their profiles."""
    return profiles.cluster_player_styles(read_table(spark, data_dir, "player_archive"))


def predict_player_points(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and actual game points for every player fixture on or after `cutoff`."""
    tables = InputFolder(spark, data_dir)
    return forecasts.predict_player_points(
        tables["player_archive"], tables["match_archive"], cutoff
    )


def predict_playing_time(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of playing at least 60 minutes for every player fixture on or after `cutoff`."""
    return forecasts.predict_playing_time(
        read_table(spark, data_dir, "player_archive"), cutoff
    )


def predict_match_outcome(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict home win, draw and away win probabilities for every match on or after `cutoff`."""
    return forecasts.predict_match_outcome(
        read_table(spark, data_dir, "match_archive"), cutoff
    )


def forecast_gameweek_points(
    spark: SparkSession,
    data_dir: str,
    run_date: date = LAST_SAVED_DAY,
    gameweeks: int = 5,
) -> DataFrame:
    """Forecast every listed player's points in each of the next `gameweeks` after `run_date`.

    Only responses fetched on or before that day are read, so a past date gives a point-in-time forecast.
    """
    tables = InputFolder(spark, data_dir)
    next_day = run_date + timedelta(days=1)
    docs = Documents(
        {
            name: filter_fetched_before(tables[name], next_day)
            for name in ("snapshot_docs", "player_docs")
        }
    )
    players = player_info(docs.parsed("snapshot_docs"))
    history = extract_history_rows_with_context(docs.parsed("player_docs"))
    return outlook.forecast_gameweeks(
        players,
        history,
        tables["fixture_list"],
        tables["player_archive"],
        run_date,
        gameweeks,
    )


def plan_transfers(
    spark: SparkSession,
    data_dir: str,
    run_date: date = LAST_SAVED_DAY,
    gameweeks: int = 5,
    club_limit: int = CLUB_LIMIT,
) -> DataFrame:
    """Recommend a squad, starting eleven, captain and transfer for each of the next `gameweeks` in every league."""
    forecast = forecast_gameweek_points(spark, data_dir, run_date, gameweeks)
    return transfers.plan_transfers(forecast, club_limit=club_limit)
