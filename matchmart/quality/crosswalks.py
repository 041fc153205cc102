"""Data quality checks and mapping suggestions for the team and player crosswalks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.aggregates import zero_if_null
from matchmart.functions.text import fold_name
from matchmart.operators.components import connected_components
from matchmart.operators.reshape import both_sides
from matchmart.operators.skew import (
    prepare_skew_join_lookup,
    force_shuffle_join,
    spread,
)
from matchmart.plans.matches import filter_played_matches
from matchmart.runtime import materialize
from matchmart.sources.game_api import explode_entries

NAMES_PER_SALT_BUCKET = 64


def _classify_mapping_problem(id_column: str) -> Column:
    """Return an aggregate expression that classifies the problem with a key's crosswalk rows, or null if valid."""
    return (
        F.when(F.min(id_column) < F.max(id_column), "conflict")
        .when(F.count(id_column) < F.count("*"), "no_id")
        .when(F.count("*") > 1, "repeated")
    )


def find_unmapped_teams(schedule: DataFrame, team_map: DataFrame) -> DataFrame:
    """Find team names that cause played matches to be dropped (`unlisted`), get null ids or be duplicated."""
    names = (
        filter_played_matches(schedule)
        .select(F.explode(F.array("home_name", "away_name")).alias("team_name"))
        .dropna()
    )
    mapping_stats = team_map.groupBy("team_name").agg(
        _classify_mapping_problem("team_id").alias("problem"),
        F.count("*").alias("map_rows"),
    )
    joined = (
        names.groupBy("team_name")
        .agg(F.count("*").alias("matches"))
        .join(mapping_stats, "team_name", "left")
    )
    problem = F.when(F.col("map_rows").isNull(), "unlisted").otherwise(F.col("problem"))
    result = joined.select(
        "team_name",
        problem.alias("problem"),
        "matches",
        zero_if_null("map_rows").alias("map_rows"),
    )
    return result.dropna(subset=["problem"])


def suggest_team_mappings(
    schedule: DataFrame, team_map: DataFrame, fixtures: DataFrame
) -> DataFrame:
    """Suggest an API team for each name from `find_unmapped_teams` by matching on opponents and dates.

    Each of a name's distinct `matches` counts as a vote for an id if the API `fixtures` include one on that date
    with the id on the same side and one of the opponent's crosswalk ids on the other. `team_id` is the id with
    the most votes (`support`), or the lowest of the `tied` ids with that count. API team names are not used.
    """
    match_key = ["match_date", "home_name", "away_name"]
    schedule = materialize(
        filter_played_matches(schedule).select(*match_key, "match_link")
    )
    unmapped_names = prepare_skew_join_lookup(
        find_unmapped_teams(schedule, team_map).select("team_name")
    )
    sides = both_sides(
        schedule.select(*match_key).distinct(),
        match_key,
        name=("team_name", "opponent_name"),
    )
    sides = sides.join(unmapped_names, "team_name", "left_semi")
    opponents = (
        team_map.select("team_name", "team_id")
        .distinct()
        .toDF("opponent_name", "opponent_id")
    )
    fixture_sides = (
        both_sides(fixtures, ["match_date"], id=("team_id", "opponent_id"))
        .dropna()
        .distinct()
    )
    candidates = sides.join(prepare_skew_join_lookup(opponents), "opponent_name").join(
        force_shuffle_join(prepare_skew_join_lookup(fixture_sides)),
        ["match_date", "side", "opponent_id"],
    )
    match_count = F.count_distinct(F.struct(*match_key))
    votes = candidates.groupBy("team_name", "team_id").agg(match_count.alias("support"))
    by_support = votes.groupBy("team_name", "support").agg(
        F.min("team_id").alias("team_id"), F.count("*").alias("tied")
    )
    best = by_support.groupBy("team_name").agg(
        F.max(F.struct("support", "team_id", "tied")).alias("best")
    )
    result = (
        sides.groupBy("team_name")
        .agg(match_count.alias("matches"))
        .join(best, "team_name", "left")
    )
    tied = F.col("best.tied").cast("int").alias("tied")
    return result.select(
        "team_name", "matches", "best.team_id", "best.support", tied
    ).fillna(0, ["support", "tied"])


def find_crosswalk_conflicts(player_map: DataFrame) -> DataFrame:
    """Find player keys that would duplicate appearances in a join or leave them with a null id."""
    by_key = player_map.where(F.col("name_key").isNotNull()).groupBy("name_key")
    return by_key.agg(
        _classify_mapping_problem("player_id").alias("problem"),
        F.count("*").alias("map_rows"),
        F.sort_array(F.collect_set("player_id")).alias("player_ids"),
    ).dropna(subset=["problem"])


def suggest_player_mappings(unmapped: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Match each unmapped report name to the player on its team whose full name has the lowest edit distance.

    Case, accents and spacing are ignored. `tied` counts the players at that distance, so a
    suggestion with distance 0 and `tied` 1 is safe to accept. Most names match exactly and are
    resolved by an equi-join; only the rest are fuzzy matched against their team's squad.
    """
    names = unmapped.select("player", "team_id").dropna(subset=["team_id"]).distinct()
    names = materialize(names.withColumn("folded", fold_name(F.col("player"))))
    api_players = explode_entries(snapshots, "elements").dropna(subset=["id", "team"])
    normalized = api_players.select(
        "team", "id", fold_name(F.concat_ws(" ", "first_name", "second_name"))
    )
    squads = force_shuffle_join(
        materialize(normalized.toDF("team_id", "player_id", "folded").distinct())
    )
    exact_lookup = squads.groupBy("team_id", "folded").agg(
        F.min("player_id").alias("player_id"),
        F.lit(0).alias("distance"),
        F.count("*").alias("tied"),
    )
    exact_matches = names.join(exact_lookup, ["team_id", "folded"]).drop("folded")
    fuzzy_matches = _find_nearest_name(
        names.join(exact_lookup, ["team_id", "folded"], "left_anti"), squads
    )
    return exact_matches.unionByName(fuzzy_matches).select(
        "player", "team_id", "player_id", "distance", F.col("tied").cast("int")
    )


def _find_nearest_name(names: DataFrame, squads: DataFrame) -> DataFrame:
    """Find the closest squad name in two passes, using length difference as a lower bound on edit distance.

    The first pass compares names of nearly equal length, which resolves single-character typos. For the
    remaining names, its best distance bounds both the length difference and edit distance in the second pass.
    """
    first_pass = _find_nearest_within_bounds(
        names.withColumns({"reach": F.lit(1), "bound": F.lit(None).cast("int")}), squads
    )
    first_pass = materialize(first_pass)
    is_resolved = F.coalesce(F.col("distance") <= 1, F.lit(False))
    bounds = dict.fromkeys(("reach", "bound"), F.col("distance"))
    unresolved = (
        first_pass.where(~is_resolved)
        .withColumns(bounds)
        .select("player", "team_id", "folded", *bounds)
    )
    return (
        first_pass.where(is_resolved)
        .unionByName(_find_nearest_within_bounds(unresolved, squads))
        .drop("folded")
    )


def _find_nearest_within_bounds(names: DataFrame, squads: DataFrame) -> DataFrame:
    """Find the closest same-team name within the optional limits on length difference (`reach`) and edits (`bound`).

    Teams with many names are salted across several buckets to reduce skew.
    """
    bucket_counts = prepare_skew_join_lookup(
        names.groupBy("team_id").agg(
            F.ceil(F.count("*") / NAMES_PER_SALT_BUCKET).alias("shares")
        )
    )
    salted_names = names.join(bucket_counts, "team_id").withColumn(
        "share", F.pmod(F.xxhash64("player"), "shares")
    )
    replicated_squads = squads.join(bucket_counts, "team_id").select(
        "team_id",
        "player_id",
        F.col("folded").alias("candidate"),
        F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"),
    )
    # Include the join key in the grouping keys to avoid shuffling the candidate pairs.
    group_keys = ["team_id", "share", "player", "folded"]
    pairs = spread(salted_names, "team_id", "share").join(
        replicated_squads, ["team_id", "share"], "left"
    )
    lengths = F.length("folded"), F.length("candidate")
    max_length = F.greatest(*lengths)
    edit_distance = F.call_function(
        "levenshtein", "folded", "candidate", F.coalesce("bound", max_length)
    )
    within_length_bound = F.abs(lengths[0] - lengths[1]) <= F.coalesce(
        "reach", max_length
    )
    by_distance = pairs.groupBy(
        *group_keys, F.when(within_length_bound, edit_distance).alias("distance")
    ).agg(
        F.min("player_id").alias("player_id"),
        F.count_distinct("player_id").alias("tied"),
    )
    valid_candidate = F.when(
        F.col("distance") >= 0, F.struct("distance", "player_id", "tied")
    )
    nearest = by_distance.groupBy(*group_keys).agg(
        F.min(valid_candidate).alias("nearest")
    )
    return nearest.select("player", "team_id", "folded", "nearest.*").fillna(
        {"tied": 0}
    )


def find_identity_clusters(player_map: DataFrame) -> DataFrame:
    """Cluster player ids into connected components linked by shared name keys.

    Clusters with multiple players need manual review. `cluster_id` is the lowest player id in the cluster.
    """
    edges = player_map.select("name_key", "player_id").dropna().distinct()
    min_id_by_key = edges.groupBy("name_key").agg(F.min("player_id").alias("owner_id"))
    edges = materialize(
        edges.join(prepare_skew_join_lookup(min_id_by_key), "name_key").select(
            "player_id", "owner_id"
        )
    )
    components = connected_components(edges, "player_id", "owner_id").withColumnRenamed(
        "node", "player_id"
    )
    # Count each key once, under the lowest id it maps to.
    players = edges.groupBy("player_id").agg(
        F.count_if(F.col("player_id") == F.col("owner_id")).alias("keys")
    )
    members = players.join(components, "player_id", "left")
    members = members.withColumn("cluster_id", F.coalesce("component", "player_id"))
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_players"), F.sum("keys").alias("cluster_keys")
    )
    members_with_sizes = members.join(
        prepare_skew_join_lookup(cluster_sizes), "cluster_id"
    )
    return members_with_sizes.select(
        "player_id", "cluster_id", "cluster_players", "cluster_keys"
    )
