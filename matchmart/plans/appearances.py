"""Build player appearances by joining report lines to matches and resolving player names to API ids."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.football import clean_sheet_probability
from matchmart.functions.keys import DEFAULT_SITES, Sites, appearance_key, name_key
from matchmart.operators.reshape import both_sides
from matchmart.operators.skew import (
    BROADCAST_ROWS,
    repartition_and_join,
    get_join_task_count,
    force_shuffle_join,
)
from matchmart.operators.upsert import UpsertSpec
from matchmart.schemas import APPEARANCE_SCHEMA

# An upsert updates an appearance's stats but preserves the columns that identify the player and fixture.
APPEARANCE_UPSERT_SPEC = UpsertSpec(
    tuple(APPEARANCE_SCHEMA),
    "appearance_key",
    kept=("player_id", "opponent_id", "gw", "player"),
)

# Two teams of 11 starters and 5 substitutes. Only used to estimate task counts.
LINES_PER_REPORT = 32


def get_line_join_task_count(matches: DataFrame, report_count: int) -> int:
    """Return the task count for joining the lines of the `report_count` reports referenced by `matches.url`."""
    return get_join_task_count(
        matches.dropna(subset=["url"]),
        ["url", "home_id", "away_id"],
        report_count,
        LINES_PER_REPORT,
    )


def resolve_player_ids(
    lines: DataFrame, player_map: DataFrame, tasks: int = 1
) -> DataFrame:
    """Add `player_id` by exact name and team. Unmapped names get null; duplicate mappings duplicate rows."""
    keyed_lines = lines.withColumn("name_key", name_key())
    crosswalk = player_map.select("name_key", "player_id")
    if tasks > 1 and crosswalk.count() <= BROADCAST_ROWS:
        crosswalk, tasks = F.broadcast(crosswalk), 1
    return repartition_and_join(
        keyed_lines, crosswalk, ["name_key"], tasks, "left"
    ).drop("name_key")


def player_match_xg(
    matches: DataFrame,
    lines: DataFrame,
    player_map: DataFrame,
    *passthrough_cols: str,
    tasks: int = 1
) -> DataFrame:
    """Return expected stats for every appearance in `matches`, joined to report lines on `url`.

    `xcs` is the team's clean sheet probability for the full match, regardless of minutes played.
    """
    sides = both_sides(
        matches,
        ["url", "gw", *passthrough_cols],
        id=("team_id", "opponent_id"),
        xg=("xgf", "xga"),
    )
    match_lines = repartition_and_join(
        force_shuffle_join(lines), sides, ["url", "side"], tasks
    )
    return resolve_player_ids(match_lines, player_map, tasks).select(
        *("gw", "player", "player_id", "pos"),
        F.lit(1).alias("played"),
        *("xg", "npxg", "xa"),
        clean_sheet_probability(F.col("xga")).alias("xcs"),
        *("team_id", "opponent_id", *passthrough_cols),
    )


def get_unmapped_appearances(appearances: DataFrame) -> DataFrame:
    """Return appearances whose player name did not resolve to an id."""
    return appearances.where(F.col("player_id").isNull())


def get_fixtures_in_window(
    fixture_list: DataFrame, start: date, stop: date, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Return fixtures from `start` (inclusive) to `stop` (exclusive), adding each one's report `url`."""
    fixtures = fixture_list.where(
        (F.col("match_date") >= start) & (F.col("match_date") < stop)
    )
    return fixtures.withColumn(
        "url", sites.report_url(sites.match_link(F.col("url_code")))
    )


def join_lines_to_fixtures(
    fixtures: DataFrame, lines: DataFrame, tasks: int = 1
) -> DataFrame:
    """Join report lines to every fixture with the same `url`, adding gameweek, date, team and opponent."""
    sides = both_sides(
        fixtures, ["url", "gw", "match_date"], id=("team_id", "opponent_id")
    )
    return repartition_and_join(
        force_shuffle_join(lines), sides, ["url", "side"], tasks
    )


def appearance_log(
    fixtures: DataFrame,
    lines: DataFrame,
    player_map: DataFrame,
    extract_date: Column,
    tasks: int = 1,
) -> DataFrame:
    """Build keyed warehouse rows for the appearances in `fixtures`, joined to report lines on `url`.

    The extra `load_order` column determines the order in which rows with the same key are applied.
    """
    appearances = resolve_player_ids(
        join_lines_to_fixtures(fixtures, lines, tasks), player_map, tasks
    )
    load_order = F.struct(
        "match_date",
        "url",
        (F.col("side") == "away").alias("away"),
        "row_no",
        "team_id",
    )
    keyed_appearances = appearances.withColumns(
        {"appearance_key": appearance_key(), "extract_date": extract_date}
    )
    return keyed_appearances.select(*APPEARANCE_SCHEMA, load_order.alias("load_order"))


def get_rows_missing_key(appearances: DataFrame) -> DataFrame:
    """Return rows that cannot be stored because a missing player, gameweek or opponent makes the key null."""
    return appearances.where(F.col(APPEARANCE_UPSERT_SPEC.key).isNull())
