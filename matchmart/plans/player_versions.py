"""Track changes to each player's team, position and price that a full table overwrite would lose."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.operators.ordered import OrderedGroups, as_of_join
from matchmart.operators.skew import prepare_skew_join_lookup, force_shuffle_join
from matchmart.runtime import materialize, materialize_concurrently
from matchmart.sources.game_api import explode_entries, parse_snapshots
from matchmart.sources.responses import FETCH_ORDER, good_responses


def extract_player_observations(snapshots: DataFrame) -> DataFrame:
    """Return one row per player entry in each parsed snapshot."""
    players = explode_entries(snapshots, "elements", *FETCH_ORDER).where(
        F.col("id").isNotNull()
    )
    return players.select(
        F.col("id").alias("player_id"),
        *FETCH_ORDER,
        "entry_no",
        F.col("team").alias("team_id"),
        "element_type",
        F.col("now_cost").alias("price"),
    )


def build_player_versions(snapshot_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension from all saved snapshots, versioned on changes to team, position or price.

    A version is valid until the next one begins. A player's absence from a snapshot does not close it.
    """
    observations = materialize(
        extract_player_observations(parse_snapshots(good_responses(snapshot_log)))
    )
    tracked_attrs = F.struct("team_id", "element_type", "price")
    versions = (
        OrderedGroups.of(
            observations, ["player_id"], [*FETCH_ORDER, "entry_no"], dealt=True
        )
        .look_back(
            1,
            lambda window: {
                "changed": ~tracked_attrs.eqNullSafe(F.lag(tracked_attrs).over(window))
            },
        )
        .where(F.col("changed"))
        .numbered("version_no")
        .look_ahead(1, lambda window: {"valid_to": F.lead("fetched_at").over(window)})
    )
    return versions.rows.select(
        "player_id",
        F.col("version_no").cast("int"),
        *("team_id", "element_type", "price"),
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
    )


def with_version_at_kickoff(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Add a `version` struct with the player version valid at kickoff, or null if none existed yet."""
    return as_of_join(
        history,
        versions,
        "player_id",
        at="kickoff_time",
        since="valid_from",
        sequence="version_no",
        name="version",
    )


def get_history_with_team_at_kickoff(
    history: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return each scoring row with the player's team and price at kickoff, plus their current team."""
    events = history.select(
        "url", "entry_no", "player_id", "fixture_id", "kickoff_time"
    )
    events, versions = materialize_concurrently(
        events, versions.drop("element_type", "valid_to")
    )
    versioned_events = with_version_at_kickoff(events, versions)
    current_teams = versions.groupBy("player_id").agg(
        F.max_by("team_id", "version_no").alias("team_now")
    )
    return versioned_events.join(
        force_shuffle_join(prepare_skew_join_lookup(current_teams)), "player_id", "left"
    ).select(
        *("url", "entry_no", "player_id", "fixture_id"),
        F.col("version.team_id").alias("team_then"),
        F.col("version.price").alias("price_then"),
        "team_now",
        F.coalesce(F.col("version.team_id") != F.col("team_now"), F.lit(False)).alias(
            "moved"
        ),
    )
