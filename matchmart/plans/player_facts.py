"""Player fact tables: game scoring per player and fixture, with and without expected stats."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.keys import appearance_key
from matchmart.operators.skew import (
    prepare_skew_join_lookup,
    repartition_and_join,
    force_shuffle_join,
)
from matchmart.schemas import COUNT_COLUMNS, ICT_COLUMNS

_FACT_KEY = ["player_id", "gw", "team_id", "opponent_id"]
_SCORING_COLUMNS = [
    "player_id",
    "fixture_id",
    "minutes",
    "points",
    "gw",
    *COUNT_COLUMNS,
    *ICT_COLUMNS,
    "team_id",
    "opponent_id",
]
_EXPECTED_STAT_COLUMNS = ["played", "xg", "npxg", "xa", "xcs"]


def get_distinct_team_ids(appearances: DataFrame) -> DataFrame:
    """Return the distinct `team_id` values in `appearances`."""
    return appearances.select("team_id").distinct()


def filter_players_by_team(players: DataFrame, team_id: int | None) -> DataFrame:
    """Return the players on the given team."""
    return players.where(F.col("team_id") == team_id)


def filter_players_by_appearance_teams(
    players: DataFrame, appearances: DataFrame
) -> DataFrame:
    """Return all players whose team occurs in `appearances`, including those who did not play."""
    return players.join(
        prepare_skew_join_lookup(get_distinct_team_ids(appearances)),
        "team_id",
        "left_semi",
    )


def squad_scoring(squad_history: DataFrame, start: date, stop: date) -> DataFrame:
    """Select scoring rows from `start` to `stop` inclusive from history already joined to each player's team.

    `team_id` is the player's current team, even for matches before a transfer.
    """
    history_in_range = squad_history.where(
        F.col("kickoff_time").cast("date").between(start, stop)
    )
    return history_in_range.select(*_SCORING_COLUMNS, "kickoff_time")


def select_expected_stats(appearances: DataFrame) -> DataFrame:
    """Drop the report's player name, which is no longer needed after id resolution."""
    return appearances.drop("player")


def join_expected_stats(
    history: DataFrame, appearances: DataFrame, tasks: int = 1
) -> DataFrame:
    """Left join scoring rows to appearances, adding position and expected stats (null if unmatched)."""
    scoring_cols = [name for name in history.columns if name not in _FACT_KEY]
    facts = repartition_and_join(
        history,
        force_shuffle_join(select_expected_stats(appearances)),
        _FACT_KEY,
        tasks,
        "left",
    )
    return facts.select(*_FACT_KEY, "pos", *_EXPECTED_STAT_COLUMNS, *scoring_cols)


def fill_missing_expected_stats(facts: DataFrame) -> DataFrame:
    """Fill nulls in `played` and the expected stats with 0. An absent player's `xcs` is 0, not 1."""
    return facts.fillna(
        0, [name for name in _EXPECTED_STAT_COLUMNS if name in facts.columns]
    )


def player_statistics(
    history: DataFrame, appearances: DataFrame, tasks: int = 1
) -> DataFrame:
    """Build the main fact table: every scoring row with its expected stats, defaulting to 0.

    `played` indicates that a report line was matched. Even with minutes played, it is 0 for unmapped
    or transferred players and for matches whose gameweek differs between the sources.
    """
    return fill_missing_expected_stats(join_expected_stats(history, appearances, tasks))


def player_gameweeks(history: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Project history rows to the warehouse schema, adding the join key shared with appearances."""
    return history.select(
        *passthrough_cols,
        *(
            "player_id",
            "fixture_id",
            "opponent_id",
            "gw",
            "minutes",
            *COUNT_COLUMNS,
            "ict_index",
            "selected",
        ),
        appearance_key().alias("player_fixture_id"),
    )
