"""Forecasts of player points, playing time and match outcomes.

Each model trains on the days before a cutoff and predicts every row on or after it. Predictions
are returned alongside actual values, so the output also serves as a holdout evaluation set.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.analytics.archive import (
    distinct_facts,
    unpivot_team_matches,
    filter_completed_matches,
)
from matchmart.functions.aggregates import zero_if_null
from matchmart.models.features import RollingAverages
from matchmart.models.learning import (
    fit_ridge_regression,
    fit_logistic_regression,
    split_examples,
)
from matchmart.settings import FULL_APPEARANCE_MINUTES, SQUAD_POSITION_QUOTAS

PLAYER_WINDOWS = {"last": 1, "form": 5, "season": None}
SCORING_AVERAGES = RollingAverages(
    {"points": 2.0, "minutes": 45.0, "ict": 2.0, "xgi": 0.1},
    PLAYER_WINDOWS,
    prior_weight=0.5,
)
SELECTION_AVERAGES = RollingAverages(
    {"hour": 0.45, "appeared": 0.7, "minutes": 45.0}, PLAYER_WINDOWS, prior_weight=0.5
)
TEAM_AVERAGES = RollingAverages(
    dict.fromkeys(("xgf", "xga", "gf", "ga"), 1.4), {"season": None}, prior_weight=3
)

OUTCOMES = ("home", "draw", "away")
TYPICAL_PRICE = 50

# Probability floor, so that no outcome is predicted to be impossible.
MIN_PROBABILITY = 0.001


def kickoff_day() -> Column:
    """Return the UTC date of `kickoff_time`, aliased as `day`."""
    return F.col("kickoff_time").cast("date").alias("day")


def listing_features() -> list[Column]:
    """Return the pre-match features from the game's player list: one-hot encoded position and price."""
    position_indicators = [
        F.col("position_code").eqNullSafe(code).cast("int")
        for code in SQUAD_POSITION_QUOTAS
    ]
    return [*position_indicators, F.coalesce("price", F.lit(TYPICAL_PRICE))]


def _home_indicator() -> Column:
    return F.coalesce(F.col("was_home").cast("double"), F.lit(0.5))


def match_context_features(*strengths: Column) -> list[Column]:
    """Scale the venue and team `strengths` by the player's average points, since they affect substitutes less."""
    return [
        factor * F.col("season_points") for factor in (_home_indicator(), *strengths)
    ]


def position_features(*strengths: Column) -> list[Column]:
    """Return interaction terms of position with minutes, price, venue, team `strengths` and ICT index.

    Defenders earn points for clean sheets and forwards for goals, so each position needs its own weights.
    """
    *position_indicators, price = listing_features()
    minutes_interactions = [
        factor * F.col("season_minutes")
        for factor in (F.lit(1), price, _home_indicator(), *strengths)
    ]
    return [
        indicator * factor
        for indicator in position_indicators
        for factor in (*minutes_interactions, F.col("season_ict"))
    ]


def _get_matchup_averages(
    fixtures: DataFrame, match_archive: DataFrame, roles: list[str]
) -> DataFrame:
    """Return both teams' averages, prefixed by role, for each distinct `day` and `<role>_id` pair in `fixtures`."""
    id_columns = [f"{role}_id" for role in roles]
    matchups = fixtures.select(*id_columns, "day").distinct()
    lookup_keys = matchups.select(
        F.explode(F.array(*id_columns)).alias("team_id"), "day"
    )
    dated_matches = (
        filter_completed_matches(match_archive)
        .withColumnRenamed("match_date", "day")
        .where(F.col("day").isNotNull())
    )
    team_matches = unpivot_team_matches(dated_matches, "day").withColumns(
        {"xgf": F.coalesce("xgf", "gf"), "xga": F.coalesce("xga", "ga")}
    )
    daily_averages = TEAM_AVERAGES.by_day(
        team_matches.unionByName(lookup_keys, allowMissingColumns=True), "team_id"
    )
    for role in roles:
        matchups = TEAM_AVERAGES.attach(
            matchups, daily_averages, f"{role}_id", f"{role}_"
        )
    return matchups


def predict_player_points(
    player_archive: DataFrame, match_archive: DataFrame, cutoff: date
) -> DataFrame:
    """Predict game points from the player's rolling averages, position and price, the venue and both teams' strength."""
    facts = distinct_facts(
        player_archive,
        *(
            kickoff_day(),
            "team_id",
            "opponent_id",
            "was_home",
            "position_code",
            "price",
        ),
        *(zero_if_null(name).alias(name) for name in ("points", "minutes")),
        zero_if_null("ict_index").alias("ict"),
        (zero_if_null("xg") + zero_if_null("xa")).alias("xgi"),
    )
    matchup_averages = _get_matchup_averages(
        player_archive.select("*", kickoff_day()), match_archive, ["team", "opponent"]
    )
    examples = SCORING_AVERAGES.added_to(facts, "player_id", player_archive).join(
        matchup_averages, ["team_id", "opponent_id", "day"]
    )
    strengths = (
        F.col(f"{role}_season_{xg}")
        for role in ("team", "opponent")
        for xg in ("xgf", "xga")
    )
    features = [
        *SCORING_AVERAGES.columns(),
        *listing_features(),
        *match_context_features(*strengths),
    ]
    training, holdout = split_examples(
        examples, ["player_id", "fixture_id", "points"], features, "points", cutoff
    )
    return holdout.select(
        "player_id",
        "fixture_id",
        "points",
        fit_ridge_regression(training).alias("predicted_points"),
    )


def predict_playing_time(player_archive: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that a player plays at least an hour from their rolling averages, position and price."""
    facts = distinct_facts(
        player_archive,
        kickoff_day(),
        "position_code",
        "price",
        zero_if_null("minutes").alias("minutes"),
    )
    facts = facts.select(
        "*",
        (F.col("minutes") >= FULL_APPEARANCE_MINUTES).cast("int").alias("hour"),
        (F.col("minutes") > 0).cast("int").alias("appeared"),
    )
    examples = SELECTION_AVERAGES.added_to(facts, "player_id", player_archive)
    features = [*SELECTION_AVERAGES.columns(), *listing_features()]
    training, holdout = split_examples(
        examples, ["player_id", "fixture_id"], features, "hour", cutoff
    )
    _, probability = fit_logistic_regression(training, classes=2)
    played_hour = (F.col("label") == 1).alias("played_hour")
    return holdout.select(
        "player_id", "fixture_id", played_hour, probability.alias("probability")
    )


def predict_match_outcome(match_archive: DataFrame, cutoff: date) -> DataFrame:
    """Predict home win, draw and away win probabilities from the differences in the teams' rolling averages."""
    completed_matches = filter_completed_matches(match_archive).where(
        F.col("match_date").isNotNull()
    )
    goal_difference = F.col("home_goals").cast("bigint") - F.col("away_goals")
    matches = completed_matches.withColumns(
        {
            "day": F.col("match_date"),
            "outcome_no": (1 - F.signum(goal_difference)).cast("int"),
        }
    )
    examples = matches.join(
        _get_matchup_averages(matches, match_archive, ["home", "away"]),
        ["home_id", "away_id", "day"],
    )
    difference_features = [
        F.col(f"home_{name}") - F.col(f"away_{name}")
        for name in TEAM_AVERAGES.columns()
    ]
    training, holdout = split_examples(
        examples,
        ["fixture_id", "outcome_no"],
        difference_features,
        "outcome_no",
        cutoff,
    )
    probabilities = (
        MIN_PROBABILITY + (1 - 3 * MIN_PROBABILITY) * probability
        for probability in fit_logistic_regression(training, len(OUTCOMES))
    )
    return holdout.select(
        "fixture_id",
        F.get(F.lit(list(OUTCOMES)), "outcome_no").alias("outcome"),
        *(
            probability.alias(f"p_{outcome}")
            for outcome, probability in zip(OUTCOMES, probabilities)
        ),
    )
