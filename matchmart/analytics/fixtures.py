"""Current-season schedule analytics: daily match counts, blank and double gameweeks, and fixture difficulty."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.analytics.archive import add_empty_gameweeks
from matchmart.functions.aggregates import zero_if_null
from matchmart.functions.football import clean_sheet_probability
from matchmart.operators.reshape import both_sides
from matchmart.operators.selection import top_n_per_group
from matchmart.operators.skew import prepare_skew_join_lookup


def matches_per_day(fixture_list: DataFrame, start: date, stop: date) -> DataFrame:
    """Count scheduled matches per league and day in [`start`, `stop`), with 0 for days without a match."""
    days = F.when(
        F.lit(start < stop), F.sequence(F.lit(start), F.date_sub(F.lit(stop), 1))
    )
    # Out-of-range dates are set to null rather than filtered out, to keep leagues with no match in the range.
    day = F.when(
        (F.col("match_date") >= start) & (F.col("match_date") < stop),
        F.col("match_date"),
    )
    daily_counts = (
        fixture_list.where(F.col("league_id").isNotNull())
        .groupBy("league_id", day.alias("day"))
        .count()
    )
    count_entries = F.collect_list(
        F.when(F.col("day").isNotNull(), F.struct("day", "count"))
    )
    calendars = daily_counts.groupBy("league_id").agg(
        F.map_from_entries(count_entries).alias("busy_days")
    )
    match_count = zero_if_null(F.try_element_at("busy_days", "match_date")).alias(
        "matches"
    )
    return calendars.withColumn("match_date", F.explode(days)).select(
        "league_id", "match_date", match_count
    )


def fixture_difficulty(
    fixture_list: DataFrame,
    team_statistics: DataFrame,
    run_date: date,
    num_fixtures: int = 5,
) -> DataFrame:
    """Return each team's next `num_fixtures` fixtures after `run_date`, with the opponent's mean xG for and against."""
    upcoming = (
        fixture_list.where(F.col("match_date") > run_date)
        .select("match_date", "home_id", "away_id")
        .dropna()
    )
    team_fixtures = both_sides(
        upcoming.distinct(), ["match_date"], id=("team_id", "opponent_id")
    )
    team_fixtures = team_fixtures.withColumn("at_home", F.col("side") == "home")
    next_fixtures = top_n_per_group(
        team_fixtures,
        ["team_id"],
        ["match_date", "opponent_id", F.desc("at_home")],
        num_fixtures,
        "next_no",
    )
    opponent_stats = team_statistics.groupBy(F.col("team_id").alias("opponent_id")).agg(
        F.avg("xgf").alias("opponent_xgf"), F.avg("xga").alias("opponent_xga")
    )
    return next_fixtures.join(
        prepare_skew_join_lookup(opponent_stats), "opponent_id", "left"
    ).select(
        *(
            "team_id",
            "next_no",
            "match_date",
            "opponent_id",
            "at_home",
            "opponent_xgf",
            "opponent_xga",
        ),
        clean_sheet_probability(F.col("opponent_xgf")).alias("xcs"),
    )


def blank_and_double_gameweeks(fixture_list: DataFrame) -> DataFrame:
    """Find the league gameweeks in which a team has no fixture (blank) or more than one (double)."""
    fixtures = (
        fixture_list.select("league_id", "gw", "home_id", "away_id").dropna().distinct()
    )
    team_fixtures = both_sides(
        fixtures, ["league_id", "gw"], id=("team_id", "opponent_id")
    )
    # Count a fixture only once if a team is listed against itself.
    team_fixtures = team_fixtures.where(
        (F.col("side") == "home") | (F.col("team_id") != F.col("opponent_id"))
    )
    fixture_count = F.count("opponent_id")
    team_gameweeks = add_empty_gameweeks(team_fixtures).groupBy(
        "league_id", "team_id", "gw"
    )
    return team_gameweeks.agg(
        fixture_count.cast("int").alias("fixtures"),
        F.when(fixture_count == 0, "blank").otherwise("double").alias("kind"),
        F.sort_array(F.collect_list("opponent_id")).alias("opponent_ids"),
    ).where(F.col("fixtures") != 1)
