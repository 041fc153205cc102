"""Player totals, form, value for money and ownership."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchmart.analytics.archive import KICKOFF_ORDER, distinct_facts
from matchmart.functions.aggregates import zero_if_null, total
from matchmart.operators.ordered import OrderedGroups
from matchmart.operators.selection import last_rows, top_n_per_group
from matchmart.settings import MIN_REGULAR_PLAYER_MINUTES


def player_season_totals(player_archive: DataFrame) -> DataFrame:
    """Compute each player's totals, per-90 rates, and goals and assists above their expected values."""
    facts = distinct_facts(
        player_archive,
        "kickoff_time",
        "team_id",
        "minutes",
        "points",
        "goals_scored",
        "assists",
        "xg",
        "npxg",
        "xa",
    )

    def per_90(metric: Column) -> Column:
        return F.when(total("minutes") > 0, 90 * metric / total("minutes"))

    return facts.groupBy("player_id").agg(
        F.max_by("team_id", F.struct(*KICKOFF_ORDER)).alias("team_id"),
        F.count_if(F.col("minutes") > 0).alias("appearances"),
        total("minutes").alias("minutes"),
        total("points").alias("points"),
        total("goals_scored").alias("goals"),
        *(total(name).alias(name) for name in ("assists", "xg", "npxg", "xa")),
        per_90(total("points")).alias("points_per_90"),
        per_90(total("xg") + total("xa")).alias("xgi_per_90"),
        F.round(F.sum(F.col("goals_scored") - F.col("xg")), 6).alias("goals_over_xg"),
        F.round(F.sum(F.col("assists") - F.col("xa")), 6).alias("assists_over_xa"),
    )


def player_form(player_archive: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute pre-match sums over a player's last `window_size` fixtures, and appearances since a goal or assist."""
    facts = distinct_facts(
        player_archive,
        "kickoff_time",
        zero_if_null("minutes").alias("minutes"),
        "points",
        (zero_if_null("xg") + zero_if_null("xa")).alias("xgi"),
        ((F.col("goals_scored") > 0) | (F.col("assists") > 0)).alias("returned"),
    )

    def build_form_columns(player_window: WindowSpec) -> dict[str, Column]:
        trailing_window = player_window.rowsBetween(-window_size, -1)
        return {
            "form_fixtures": F.count("*").over(trailing_window).cast("int"),
            "form_minutes": zero_if_null(F.sum("minutes").over(trailing_window)),
            "form_points": zero_if_null(F.sum("points").over(trailing_window)),
            "form_xgi": F.round(zero_if_null(F.sum("xgi").over(trailing_window)), 6),
            "after_return": F.lag("returned").over(player_window),
        }

    appeared = (F.col("minutes") > 0).cast("int")
    prior_appearances = F.col("appearances") - appeared
    player_history = (
        OrderedGroups.of(facts, ["player_id"], KICKOFF_ORDER, sized_by=player_archive)
        .look_back(window_size, build_form_columns)
        .running(F.sum, appearances=appeared)
        .running(
            F.max,
            appearances_at_return=F.when(F.col("after_return"), prior_appearances),
        )
    )
    appearances_since_involvement = (
        prior_appearances - zero_if_null("appearances_at_return")
    ).cast("int")
    return player_history.rows.select(
        "player_id",
        "fixture_id",
        "form_fixtures",
        "form_minutes",
        "form_points",
        "form_xgi",
        appearances_since_involvement.alias("drought"),
    )


def best_value_players(player_archive: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` regular players per competition and position, by points divided by latest price."""
    facts = distinct_facts(
        player_archive,
        "kickoff_time",
        "competition",
        "position_code",
        "price",
        "minutes",
        "points",
    )
    latest_attributes = F.max_by(
        F.struct("competition", "position_code", "price"), F.struct(*KICKOFF_ORDER)
    )
    season_totals = facts.groupBy("player_id").agg(
        total("minutes").alias("minutes"),
        total("points").alias("points"),
        latest_attributes.alias("latest"),
    )
    is_eligible = (
        (F.col("minutes") >= MIN_REGULAR_PLAYER_MINUTES)
        & F.col("position_code").isNotNull()
        & (F.col("price") > 0)
    )
    eligible_players = season_totals.select("*", "latest.*").where(is_eligible)
    player_values = eligible_players.withColumn(
        "points_per_price", F.col("points") / F.col("price")
    )
    order_by = [F.desc("points_per_price"), F.desc("points"), "player_id"]
    return top_n_per_group(
        player_values, ["competition", "position_code"], order_by, count
    ).select(
        "competition",
        "position_code",
        "place",
        "player_id",
        "minutes",
        "points",
        "price",
        "points_per_price",
    )


def ownership_movers(player_archive: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` players by ownership gain and by ownership loss, per competition and gameweek."""
    player_gameweek_keys = ["competition", "player_id", "gw"]
    ownership = player_archive.where(F.col("selected").isNotNull()).select(
        *player_gameweek_keys, *KICKOFF_ORDER, "selected"
    )
    # Each window partition has only one row per gameweek.
    player_window = Window.partitionBy("competition", "player_id").orderBy("gw")
    changes = last_rows(ownership, player_gameweek_keys, KICKOFF_ORDER).withColumns(
        {
            "previous_gw": F.lag("gw").over(player_window),
            "owner_change": F.col("selected").cast("bigint")
            - F.lag("selected").over(player_window),
        }
    )
    direction = F.when(F.col("owner_change") > 0, "in").otherwise("out")
    nonzero_changes = changes.where(F.col("owner_change") != 0).withColumn(
        "direction", direction
    )
    order_by = [F.abs("owner_change").desc(), "player_id"]
    return top_n_per_group(
        nonzero_changes, ["competition", "gw", "direction"], order_by, count
    ).select(
        "competition",
        "gw",
        "direction",
        "place",
        "player_id",
        "previous_gw",
        "selected",
        "owner_change",
    )
