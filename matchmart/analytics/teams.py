"""Team form and defensive metrics."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from matchmart.analytics.archive import (
    distinct_facts,
    unpivot_team_matches,
    filter_completed_matches,
)
from matchmart.functions.aggregates import zero_if_null, total
from matchmart.functions.football import clean_sheet_probability
from matchmart.operators.ordered import OrderedGroups
from matchmart.settings import SQUAD_POSITION_QUOTAS

CALIBRATION_BANDS = 10


def team_form(matches: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute each team's rolling points and expected goals over the `window_size` matches before every match."""

    def build_form_columns(team_window: WindowSpec) -> dict[str, Column]:
        trailing_window = team_window.rowsBetween(-window_size, -1)
        return {
            "form_matches": F.count("*").over(trailing_window).cast("int"),
            "form_points": zero_if_null(F.sum("points").over(trailing_window)).cast(
                "int"
            ),
            "form_xgf": F.avg("xgf").over(trailing_window),
            "form_xga": F.avg("xga").over(trailing_window),
            "form_xcs": F.avg(clean_sheet_probability(F.col("xga"))).over(
                trailing_window
            ),
            "rest_days": F.datediff(
                "match_date", F.lag("match_date").over(team_window)
            ),
        }

    dated_matches = filter_completed_matches(matches).where(
        F.col("match_date").isNotNull()
    )
    team_matches = unpivot_team_matches(
        dated_matches, "fixture_id", "match_date"
    ).withColumn("away", F.col("side") == "away")
    with_form = (
        OrderedGroups.of(
            team_matches, ["team_id"], ["match_date", "fixture_id", "away"]
        )
        .look_back(window_size, build_form_columns)
        .rows
    )
    return with_form.select(
        "fixture_id",
        "side",
        "team_id",
        "form_matches",
        "form_points",
        "form_xgf",
        "form_xga",
        "form_xcs",
        "rest_days",
    )


def clean_sheet_calibration(matches: DataFrame) -> DataFrame:
    """Compare predicted and observed clean-sheet rates per competition, in ten equal-width probability bins."""
    team_matches = unpivot_team_matches(matches, "competition").where(
        F.col("ga").isNotNull() & (F.col("xga") >= 0)
    )
    predicted = clean_sheet_probability(F.col("xga"))
    observed = (F.col("ga") == 0).cast("int")
    band = F.least(
        F.floor(predicted * CALIBRATION_BANDS), F.lit(CALIBRATION_BANDS - 1)
    ).cast("int")
    return team_matches.groupBy("competition", band.alias("band")).agg(
        F.count("*").alias("sides"),
        F.avg(predicted).alias("mean_xcs"),
        F.avg(observed).alias("observed_rate"),
        F.avg((predicted - observed) * (predicted - observed)).alias("brier"),
    )


def points_conceded_by_position(player_archive: DataFrame) -> DataFrame:
    """Compute the average fantasy points each team concedes per match to each opposing position."""
    position = F.col("position_code")
    position_filters = {
        f"{code.lower()}_points": position == code for code in SQUAD_POSITION_QUOTAS
    }
    position_filters["other_points"] = position.isNull() | ~position.isin(
        *SQUAD_POSITION_QUOTAS
    )
    facts = distinct_facts(
        player_archive,
        "league_id",
        F.col("opponent_id").alias("team_id"),
        position,
        "points",
    )
    per_match = facts.groupBy("league_id", "team_id", "fixture_id").agg(
        *(
            total(F.when(condition, F.col("points"))).alias(name)
            for name, condition in position_filters.items()
        )
    )
    return per_match.groupBy("league_id", "team_id").agg(
        F.count("*").alias("matches"),
        *(F.avg(name).alias(name) for name in position_filters),
    )
