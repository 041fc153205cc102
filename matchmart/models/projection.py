"""Project the final league table for the current season."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.analytics.archive import filter_valid_xg
from matchmart.analytics.standings import result_chances
from matchmart.functions.aggregates import total
from matchmart.functions.football import league_points, split_score
from matchmart.models.strength import team_strength_ratings
from matchmart.operators.reshape import both_sides, with_column_evaluated_once
from matchmart.operators.skew import force_shuffle_join, spread
from matchmart.runtime import materialize

# Default home and away expected goals for a league with no matches played yet.
TYPICAL_XG = {"home": 1.5, "away": 1.2}


def _to_archive_schema(schedule: DataFrame) -> DataFrame:
    """Convert schedule rows to the match archive schema. IDs are hashed from names, so crosswalk gaps drop no matches."""
    home_goals, away_goals = split_score(F.col("score"))
    is_repeated_header = (
        F.col("gw").isNull()
        & (F.col("home_name") == "Home")
        & (F.col("away_name") == "Away")
    )
    return (
        schedule.dropna(subset=["home_name", "away_name"])
        .where(~is_repeated_header)
        .select(
            *("url", "home_name", "away_name", "home_xg", "away_xg"),
            F.xxhash64("url").alias("league_id"),
            F.col("seq").alias("fixture_id"),
            *(F.xxhash64(f"{side}_name").alias(f"{side}_id") for side in TYPICAL_XG),
            home_goals.alias("home_goals"),
            away_goals.alias("away_goals"),
        )
    )


def _with_forecast_xg(unplayed: DataFrame, matches: DataFrame) -> DataFrame:
    """Set each side's expected goals to the league mean times its attack rating times the opponent's defence rating."""
    ratings = force_shuffle_join(team_strength_ratings(matches).drop("matches"))
    league_means = (
        filter_valid_xg(matches)
        .groupBy("league_id")
        .agg(*(F.avg(f"{side}_xg").alias(side) for side in TYPICAL_XG))
    )
    rated = unplayed.join(league_means, "league_id", "left").fillna(TYPICAL_XG)
    for side in TYPICAL_XG:
        join_keys = ["league_id", f"{side}_id"]
        strength_columns = [f"{side}_attack", f"{side}_defence"]
        rated = rated.join(
            ratings.toDF(*join_keys, *strength_columns), join_keys, "left"
        ).fillna(1.0, strength_columns)
    home_xg = F.col("home") * F.col("home_attack") * F.col("away_defence")
    away_xg = F.col("away") * F.col("away_attack") * F.col("home_defence")
    return rated.withColumns({"home_xg": home_xg, "away_xg": away_xg}).select(
        *unplayed.columns
    )


def forecast_season(schedule: DataFrame) -> DataFrame:
    """Return every scheduled match with its goals or, if unplayed, its `home_win`, `draw` and `away_win` probabilities."""
    matches = materialize(_to_archive_schema(schedule))
    is_completed = F.col("home_goals").isNotNull()
    forecast = spread(_with_forecast_xg(matches.where(~is_completed), matches), "url")
    forecast = with_column_evaluated_once(
        forecast, "chances", result_chances(F.col("home_xg"), F.col("away_xg"))
    )
    return matches.where(is_completed).unionByName(
        forecast.select("*", "chances.*"), allowMissingColumns=True
    )


def project_league_table(schedule: DataFrame) -> DataFrame:
    """Project standings per schedule page and team from current points plus expected points in unplayed matches."""
    season = forecast_season(schedule)
    team_matches = both_sides(
        season,
        ["url", "draw"],
        name=("team_name", "opponent"),
        goals=("gf", "ga"),
        win=("win", "loss"),
    )
    points = F.sum(league_points(F.col("gf"), F.col("ga")))
    team_totals = team_matches.groupBy("url", "team_name").agg(
        F.count("gf").alias("played"),
        points.alias("points"),
        F.count("win").alias("remaining"),
        F.round(points + total(3 * F.col("win") + F.col("draw")), 6).alias(
            "projected_points"
        ),
    )
    # Each window partition holds only the teams of one schedule page.
    standings_window = Window.partitionBy("url").orderBy(
        F.desc("projected_points"), "team_name"
    )
    return team_totals.withColumn(
        "projected_place", F.row_number().over(standings_window)
    )
