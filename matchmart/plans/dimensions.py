"""Player, team and position dimensions from parsed API snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.parsing import to_number
from matchmart.sources.game_api import explode_entries


def extract_api_players(snapshots: DataFrame) -> DataFrame:
    """Extract all players from the snapshots, keeping the API's column names."""
    return explode_entries(snapshots, "elements").drop(
        "entry_no", "first_name", "second_name"
    )


def extract_api_teams(snapshots: DataFrame) -> DataFrame:
    """Extract all teams and their standings from the snapshots, keeping the API's column names."""
    return explode_entries(snapshots, "teams").drop("entry_no")


def extract_api_positions(snapshots: DataFrame) -> DataFrame:
    """Extract positions and deduplicate them, since every league's snapshot repeats them."""
    return explode_entries(snapshots, "element_types").drop("entry_no").distinct()


def extract_players_with_positions(snapshots: DataFrame) -> DataFrame:
    """Extract players with a `position` struct, dropping those whose position is missing from their snapshot.

    Positions and players are in the same document, so they are matched without a shuffle.
    """
    positions = F.filter(
        "element_types", lambda position: position["id"] == F.col("element_type")
    )
    return explode_entries(snapshots, "elements", "url", "element_types").withColumn(
        "position", F.explode(positions)
    )


def player_info(snapshots: DataFrame) -> DataFrame:
    """Build the player dimension from all players with a known position."""
    return extract_players_with_positions(snapshots).select(
        F.col("code").alias("player_code"),
        F.col("id").alias("player_id"),
        F.col("now_cost").alias("price"),
        F.col("web_name").alias("player_name"),
        to_number(F.col("selected_by_percent")).alias("selected_by_percent"),
        F.col("team").alias("team_id"),
        "team_code",
        F.col("position.singular_name_short").alias("position_code"),
        F.col("position.singular_name").alias("position_name"),
    )


def build_team_dimension(snapshots: DataFrame) -> DataFrame:
    """Build the team dimension, using team names from the API rather than the report site."""
    return extract_api_teams(snapshots).select(
        F.col("code").alias("team_code"),
        F.col("id").alias("team_id"),
        F.col("name").alias("team_name"),
        F.col("short_name").alias("team_name_short"),
    )
