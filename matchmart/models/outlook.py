"""Forecast every listed player's points for the upcoming gameweeks of the current season.

Last season's archive, this season's scoring and the unplayed fixtures are unioned into one
timeline. A regression is trained on the historical rows and predicts the future ones.
"""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.analytics.archive import distinct_facts
from matchmart.functions.aggregates import zero_if_null
from matchmart.models.features import RollingAverages
from matchmart.models.forecasts import (
    kickoff_day,
    listing_features,
    position_features,
    match_context_features,
)
from matchmart.models.learning import fit_ridge_regression, split_examples
from matchmart.operators.reshape import both_sides
from matchmart.operators.selection import last_rows, top_n_per_group
from matchmart.operators.skew import prepare_skew_join_lookup, force_shuffle_join
from matchmart.runtime import materialize_as_table, materialize_concurrently

# Use long windows only: missing the last match is a weak predictor a month ahead.
PLAYER_AVERAGES = RollingAverages(
    {"points": 2.0, "minutes": 45.0, "ict": 2.0},
    {"form": 8, "season": None},
    prior_weight=1,
)
CONCEDED_AVERAGES = RollingAverages({"points": 2.0}, {"season": None}, prior_weight=100)

_LISTING_COLUMNS = ["player_name", "position_code", "team_id", "price"]
_SCORING_COLUMNS = [
    *("player_id", "fixture_id", "kickoff_time", "opponent_id", "was_home", "price"),
    *("points", "minutes", "ict_index"),
]
_GAMEWEEK_KEY = ["league_id", "gw"]
# A gameweek's matches are expected within this many days of its median date.
_MAX_DAYS_FROM_MEDIAN = 3


def _estimate_missing_fixture_probabilities(team_fixtures: DataFrame) -> DataFrame:
    """Estimate, per team, the probability that a blank gameweek is caused by a fixture missing from the list.

    A team with a true blank still has a full season, because the match is listed in another gameweek
    or all teams have as many byes. Any shortfall in fixtures is divided evenly among the team's blanks.
    """
    fixtures_by_team = (
        team_fixtures.drop("match_date").distinct().groupBy("league_id", "team_id")
    )
    team_schedules = fixtures_by_team.agg(
        F.count("*").alias("listed"), F.collect_set("gw").alias("busy")
    )
    gameweeks_by_league = team_schedules.withColumn("gw", F.explode("busy")).groupBy(
        "league_id"
    )
    season_lengths = gameweeks_by_league.agg(
        F.max(F.size("busy")).alias("full"),
        F.size(F.collect_set("gw")).alias("gameweeks"),
    )
    probability = F.greatest(
        F.try_divide(
            F.col("full") - F.col("listed"), F.col("gameweeks") - F.size("busy")
        ),
        F.lit(0),
    )
    return team_schedules.join(
        prepare_skew_join_lookup(season_lengths), "league_id"
    ).select("league_id", "team_id", probability.alias("omitted"))


def _find_rescheduled_fixtures(
    unplayed: DataFrame, future_gameweeks: DataFrame
) -> DataFrame:
    """Return fixtures dated outside their gameweek, reassigned to the future gameweek with the nearest median date."""
    calendars = future_gameweeks.groupBy("league_id").agg(
        F.collect_list(F.struct("gw", "median")).alias("calendar")
    )

    def distance_to_gameweek(gameweek: Column) -> Column:
        return F.struct(
            F.abs(F.datediff("match_date", gameweek["median"])),
            gameweek["gw"].alias("gw"),
        )

    rescheduled = unplayed.where("doubtful").join(
        prepare_skew_join_lookup(calendars), "league_id"
    )
    return rescheduled.withColumn(
        "gw", F.array_min(F.transform("calendar", distance_to_gameweek))["gw"]
    ).drop("calendar")


def get_upcoming_fixtures(
    fixture_list: DataFrame, today: date, count: int
) -> DataFrame:
    """Return each team's fixtures in its league's next `count` gameweeks, with the `chance` that they take place.

    A blank gameweek has a null opponent. Gameweeks are dated by their median match date, because individual
    dates go stale. Unplayed fixtures listed in these gameweeks stay there regardless of date. Those with
    another gameweek, or none, such as postponed matches, are assigned by date.
    `doubtful` flags a fixture whose date and listed gameweek disagree.
    """
    valid_fixtures = fixture_list.dropna(subset=["league_id", "home_id", "away_id"])
    gameweek_dates = (
        valid_fixtures.dropna(subset=["gw"])
        .groupBy(*_GAMEWEEK_KEY)
        .agg(F.percentile_approx("match_date", 0.5).alias("median"))
    )
    future_gameweeks = gameweek_dates.where(F.col("median") > today)
    is_on_schedule = (F.col("median") > today) & (
        F.abs(F.datediff("match_date", "median")) <= _MAX_DAYS_FROM_MEDIAN
    )
    has_date_mismatch = F.col("match_date").isNotNull() & ~is_on_schedule.eqNullSafe(
        True
    )
    flagged_fixtures = valid_fixtures.join(
        prepare_skew_join_lookup(gameweek_dates), _GAMEWEEK_KEY, "left"
    ).withColumn("doubtful", has_date_mismatch)
    team_fixtures, target_gameweeks = materialize_concurrently(
        both_sides(
            flagged_fixtures,
            [*_GAMEWEEK_KEY, "match_date", "doubtful"],
            id=("team_id", "opponent_id"),
        ),
        top_n_per_group(future_gameweeks, ["league_id"], ["gw"], count).select(
            *_GAMEWEEK_KEY
        ),
    )
    unplayed = team_fixtures.where(
        F.col("match_date").isNull() | (F.col("match_date") > today)
    )
    rescheduled = _find_rescheduled_fixtures(
        unplayed.join(target_gameweeks, _GAMEWEEK_KEY, "left_anti"), future_gameweeks
    )
    grouped_fixtures = unplayed.unionByName(rescheduled).groupBy(
        *_GAMEWEEK_KEY, "team_id", "opponent_id", "side"
    )
    deduplicated_fixtures = grouped_fixtures.agg(
        F.bool_and("doubtful").alias("doubtful")
    )
    team_gameweeks = _estimate_missing_fixture_probabilities(team_fixtures).join(
        prepare_skew_join_lookup(target_gameweeks), "league_id"
    )
    return team_gameweeks.join(
        deduplicated_fixtures, [*_GAMEWEEK_KEY, "team_id"], "left"
    ).select(
        *(*_GAMEWEEK_KEY, "team_id", "opponent_id", "doubtful"),
        (F.col("side") == "home").alias("was_home"),
        F.when(F.col("opponent_id").isNull(), F.col("omitted"))
        .otherwise(1)
        .alias("chance"),
    )


def _get_player_results(
    scoring: DataFrame, today: date, *pre_match_columns: str
) -> DataFrame:
    """Return one row per player and fixture up to `today`, with the metrics used by `PLAYER_AVERAGES`."""
    metric_columns = {"points": "points", "minutes": "minutes", "ict": "ict_index"}
    return distinct_facts(
        scoring.where((kickoff_day() <= today) & F.col("player_id").isNotNull()),
        *(kickoff_day(), "opponent_id", *pre_match_columns),
        *(zero_if_null(column).alias(name) for name, column in metric_columns.items()),
    )


def forecast_gameweeks(
    players: DataFrame,
    history: DataFrame,
    fixture_list: DataFrame,
    player_archive: DataFrame,
    today: date,
    count: int,
) -> DataFrame:
    """Return `forecast_points` per league, upcoming gameweek and player: 0 in a true blank, summed in a double.

    `players` is the player dimension and `history` holds the API's scoring rows with match context; rows
    after `today` are ignored. `doubtful_fixtures` counts the fixtures whose date and listed gameweek disagree.
    """
    tomorrow = today + timedelta(days=1)
    listings = players.dropna(subset=["player_id"]).select(
        "player_id", *_LISTING_COLUMNS
    )
    deduplicated_players = force_shuffle_join(
        last_rows(listings, ["player_id"], _LISTING_COLUMNS)
    )
    history = materialize_as_table(history.select(*_SCORING_COLUMNS))
    season_results, unplayed = materialize_concurrently(
        _get_player_results(history, today, "was_home", "price").join(
            deduplicated_players.select("player_id", "position_code"), "player_id"
        ),
        deduplicated_players.join(
            get_upcoming_fixtures(fixture_list, today, count), "team_id"
        ).withColumn("day", F.lit(tomorrow)),
    )

    archived_results = _get_player_results(
        player_archive, today, "was_home", "position_code", "price"
    )
    timeline = archived_results.unionByName(
        season_results, allowMissingColumns=True
    ).unionByName(unplayed, allowMissingColumns=True)
    all_player_ids = reduce(
        DataFrame.union,
        (df.select("player_id") for df in (player_archive, season_results, unplayed)),
    )
    examples = CONCEDED_AVERAGES.attach(
        timeline,
        CONCEDED_AVERAGES.by_day(timeline, "opponent_id"),
        "opponent_id",
        "conceded_",
    )
    examples = PLAYER_AVERAGES.added_to(examples, "player_id", sized_by=all_player_ids)
    examples = materialize_as_table(examples.drop("fixture_id", "minutes", "ict"))
    points_conceded = F.col("conceded_season_points")
    features = [
        *PLAYER_AVERAGES.columns(),
        *listing_features(),
        *match_context_features(points_conceded),
        *position_features(points_conceded),
    ]
    group_columns = ["league_id", "gw", "player_id", *_LISTING_COLUMNS]
    passthrough_columns = [*group_columns, "opponent_id", "chance", "doubtful"]
    training, upcoming = split_examples(
        examples, passthrough_columns, features, "points", tomorrow, stored=True
    )
    expected_points = F.col("chance") * F.greatest(
        fit_ridge_regression(training), F.lit(0.0)
    )
    return upcoming.groupBy(*group_columns).agg(
        F.count("opponent_id").cast("int").alias("fixtures"),
        F.count_if("doubtful").cast("int").alias("doubtful_fixtures"),
        F.round(F.sum(expected_points), 3).alias("forecast_points"),
    )
