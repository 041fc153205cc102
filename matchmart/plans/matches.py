"""Played matches and the team fact table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.football import clean_sheet_probability, split_score
from matchmart.operators.reshape import both_sides

_SCHEDULE_COLUMNS = (
    "gw",
    "match_date",
    "home_name",
    "home_xg",
    "score",
    "away_xg",
    "away_name",
    "match_link",
)


def filter_played_matches(schedule: DataFrame) -> DataFrame:
    """Return schedule rows with a report link, which excludes future and postponed matches."""
    return schedule.where(F.col("match_link").isNotNull())


def with_team_ids(
    schedule: DataFrame, team_map: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return schedule rows with both teams' API ids, joined on exact name, followed by `passthrough_cols`.

    Matches with an unmapped team are dropped, and duplicate mappings produce duplicate matches;
    `quality.crosswalks.find_unmapped_teams` reports both cases. The crosswalk grows with the number
    of leagues, so Spark decides whether to broadcast it based on its size.
    """
    matches = schedule
    for side in ("home", "away"):
        teams = team_map.select(
            *(
                F.col(f"team_{suffix}").alias(f"{side}_{suffix}")
                for suffix in ("name", "id", "code")
            )
        )
        matches = matches.join(teams, f"{side}_name")
    return matches.select(
        *_SCHEDULE_COLUMNS,
        "home_id",
        "home_code",
        "away_id",
        "away_code",
        *passthrough_cols,
    )


def filter_matches_between(matches: DataFrame, start: date, stop: date) -> DataFrame:
    """Return matches from `start` to `stop` inclusive."""
    return matches.where(F.col("match_date").between(start, stop))


def get_matches_without_gameweek(matches: DataFrame) -> DataFrame:
    """Return matches without an integer gameweek. Their appearances cannot be joined to API rows."""
    return matches.where(F.col("gw").isNull())


def build_team_statistics(matches: DataFrame) -> DataFrame:
    """Build one row per team and match with goals, expected goals and clean sheet probability."""
    home_goals, away_goals = split_score(F.col("score"))
    sides = both_sides(
        matches.withColumns({"home_goals": home_goals, "away_goals": away_goals}),
        ["gw", "match_date"],
        name=("team_name", "opponent_name"),
        id=("team_id", "opponent_id"),
        code=("team_code", "opponent_code"),
        xg=("xgf", "xga"),
        goals=("gf", "ga"),
    )
    return sides.select(
        "gw",
        "match_date",
        F.col("side").alias("home_away"),
        *("team_name", "team_id", "team_code"),
        *("opponent_name", "opponent_id", "opponent_code"),
        *("xgf", "xga", "gf", "ga"),
        clean_sheet_probability(F.col("xga")).alias("xcs"),
    )
