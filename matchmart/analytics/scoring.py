"""Fantasy scoring rules, applied to actual and expected metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.analytics.archive import distinct_facts
from matchmart.functions.aggregates import zero_if_null, total
from matchmart.functions.football import lookup_by_position, clean_sheet_probability
from matchmart.schemas import COUNT_COLUMNS
from matchmart.settings import FULL_APPEARANCE_MINUTES

# Points awarded for a goal, an assist and a clean sheet.
GOAL_POINTS = {"GKP": 6, "DEF": 6, "MID": 5}
OTHER_GOAL_POINTS = 4
ASSIST_POINTS = 3
CLEAN_SHEET_POINTS = {"GKP": 4, "DEF": 4, "MID": 1}

# Points awarded for saves, and deducted for goals conceded, cards, own goals and missed penalties.
SAVES_PER_POINT = 3
PENALTY_SAVE_POINTS = 5
POINTS_PER_TWO_CONCEDED = {"GKP": -1, "DEF": -1}
DEDUCTION_POINTS = {
    "yellow_cards": -1,
    "red_cards": -3,
    "own_goals": -2,
    "penalties_missed": -2,
}


def expected_player_points(
    player_archive: DataFrame, match_archive: DataFrame
) -> DataFrame:
    """Recompute each player's points using expected goals, assists and clean sheets instead of actuals."""
    facts = distinct_facts(
        player_archive,
        *("opponent_id", "position_code", "minutes", "points"),
        *("goals_scored", "assists", "clean_sheets", "xg", "xa"),
    )
    enriched_facts = facts.join(
        match_archive.select("fixture_id", "home_id", "home_xg", "away_xg"),
        "fixture_id",
        "left",
    )
    opponent_xg = F.when(
        F.col("opponent_id") == F.col("home_id"), F.col("home_xg")
    ).otherwise(F.col("away_xg"))
    xcs = F.when(
        F.col("minutes") >= FULL_APPEARANCE_MINUTES,
        clean_sheet_probability(opponent_xg),
    )
    expected_points = (
        zero_if_null("points")
        + lookup_by_position(GOAL_POINTS, OTHER_GOAL_POINTS)
        * zero_if_null(F.col("xg") - zero_if_null("goals_scored"))
        + ASSIST_POINTS * zero_if_null(F.col("xa") - zero_if_null("assists"))
        + lookup_by_position(CLEAN_SHEET_POINTS, 0)
        * zero_if_null(xcs - zero_if_null("clean_sheets"))
    )
    return enriched_facts.groupBy("player_id").agg(
        F.count("*").alias("fixtures"),
        total("points").alias("points"),
        F.round(F.sum(expected_points), 6).alias("expected_points"),
    )


def scoring_breakdown(player_archive: DataFrame) -> DataFrame:
    """Break down each player's points by category. `unexplained` is the residual, which indicates missing data."""
    metrics = (
        zero_if_null(name).cast("bigint").alias(name)
        for name in ("minutes", "points", *COUNT_COLUMNS)
    )
    minutes = F.col("minutes")
    points_by_category = {
        "from_minutes": (minutes > 0).cast("int")
        + (minutes >= FULL_APPEARANCE_MINUTES).cast("int"),
        "from_goals": lookup_by_position(GOAL_POINTS, OTHER_GOAL_POINTS)
        * F.col("goals_scored"),
        "from_assists": ASSIST_POINTS * F.col("assists"),
        "from_clean_sheets": lookup_by_position(CLEAN_SHEET_POINTS, 0)
        * F.col("clean_sheets"),
        "from_saves": F.floor(F.col("saves") / SAVES_PER_POINT)
        + PENALTY_SAVE_POINTS * F.col("penalties_saved"),
        "from_bonus": F.col("bonus"),
        "from_conceding": lookup_by_position(POINTS_PER_TWO_CONCEDED, 0)
        * F.floor(F.col("goals_conceded") / 2),
        "from_mishaps": sum(
            points * F.col(name) for name, points in DEDUCTION_POINTS.items()
        ),
    }
    breakdown = {
        "points": F.col("points"),
        **points_by_category,
        "unexplained": F.col("points") - sum(points_by_category.values()),
    }
    by_player = distinct_facts(player_archive, "position_code", *metrics).groupBy(
        "player_id"
    )
    return by_player.agg(*(F.sum(expr).alias(name) for name, expr in breakdown.items()))
