"""Pairwise correlation of teammates' fantasy points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.analytics.archive import distinct_facts
from matchmart.operators.skew import (
    prepare_skew_join_lookup,
    force_shuffle_join,
    spread,
)
from matchmart.runtime import materialize
from matchmart.settings import FULL_APPEARANCE_MINUTES

# Upper bound on a team's players with at least 60 minutes in one match. Larger lineups indicate bad ids.
LINEUP_LIMIT = 16
PLAYERS_PER_BLOCK = 256

_LINEUP_KEYS = ["team_id", "fixture_id"]
_PAIR_KEYS = ["team_id", "player_a", "player_b"]


def _suffix_player_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.withColumnsRenamed(
        {"player_id": f"player_{suffix}", "points": f"points_{suffix}"}
    )


def _pair_teammates(df: DataFrame) -> DataFrame:
    """Self-join to produce one row per pair of players in the same lineup."""
    return (
        _suffix_player_columns(df, "a")
        .join(_suffix_player_columns(df, "b"), _LINEUP_KEYS)
        .where(F.col("player_a") < F.col("player_b"))
    )


def pair_teammates_in_blocks(
    df: DataFrame, block_size: int = PLAYERS_PER_BLOCK
) -> DataFrame:
    """Pair teammates in lineups of any size by hashing players into blocks and joining each block pair in one task."""
    block_counts = df.groupBy(*_LINEUP_KEYS).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    with_block_counts = df.join(prepare_skew_join_lookup(block_counts), _LINEUP_KEYS)
    join_keys = [*_LINEUP_KEYS, "block_a", "block_b"]

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        own_block = F.pmod(F.xxhash64("player_id"), "blocks").alias(f"block_{suffix}")
        all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(
            f"block_{other_suffix}"
        )
        return spread(
            _suffix_player_columns(
                with_block_counts.select(*df.columns, own_block, all_blocks), suffix
            ),
            *join_keys,
        )

    pairs = force_shuffle_join(build_join_side("a", "b")).join(
        build_join_side("b", "a"), join_keys
    )
    return pairs.where(F.col("player_a") < F.col("player_b")).drop("block_a", "block_b")


def _find_shared_matches(facts: DataFrame, min_matches: int) -> DataFrame:
    """Find all shared matches of pairs that can reach `min_matches`, without fully self-joining oversized lineups.

    In a normal lineup, each row joins to at most `LINEUP_LIMIT` rows. Oversized lineups are only
    searched for candidate pairs: those found in a normal lineup, and those where both players appear
    in at least `min_matches` oversized lineups and so could qualify on those alone.
    """
    oversized_lineups = (
        facts.groupBy(*_LINEUP_KEYS).count().where(F.col("count") > LINEUP_LIMIT)
    )
    if oversized_lineups.isEmpty():
        return _pair_teammates(facts)
    normal_pairs = _pair_teammates(
        facts.join(oversized_lineups, _LINEUP_KEYS, "left_anti")
    )
    oversized_facts = materialize(
        facts.join(oversized_lineups, _LINEUP_KEYS, "left_semi")
    )
    frequent_players = (
        oversized_facts.groupBy("team_id", "player_id")
        .count()
        .where(F.col("count") >= min_matches)
    )
    frequent_player_pairs = pair_teammates_in_blocks(
        oversized_facts.join(
            prepare_skew_join_lookup(frequent_players),
            ["team_id", "player_id"],
            "left_semi",
        )
    )
    player_a_matches = (
        normal_pairs.select(*_PAIR_KEYS)
        .distinct()
        .join(_suffix_player_columns(oversized_facts, "a"), ["team_id", "player_a"])
    )
    known_pair_matches = player_a_matches.join(
        _suffix_player_columns(oversized_facts, "b"), [*_LINEUP_KEYS, "player_b"]
    )
    return normal_pairs.unionByName(
        known_pair_matches.unionByName(frequent_player_pairs).distinct()
    )


def teammate_correlation(player_archive: DataFrame, min_matches: int = 5) -> DataFrame:
    """Correlate the points of teammates who both played 60+ minutes in at least `min_matches` shared matches.

    The Pearson correlation is computed from integer sums, so it does not depend on row order.
    """
    full_appearances = player_archive.where(
        (F.col("minutes") >= FULL_APPEARANCE_MINUTES) & F.col("points").isNotNull()
    )
    facts = materialize(
        distinct_facts(full_appearances, "team_id", F.col("points").cast("bigint"))
    )
    a = F.col("points_a")
    b = F.col("points_b")
    match_count = F.count("*")
    sum_a = F.sum(a).cast("double")
    sum_b = F.sum(b).cast("double")
    n = match_count.cast("double")
    covariance = n * F.sum(a * b) - sum_a * sum_b
    variance_product = (n * F.sum(a * a) - sum_a * sum_a) * (
        n * F.sum(b * b) - sum_b * sum_b
    )
    pairs = _find_shared_matches(facts, min_matches).groupBy(*_PAIR_KEYS)
    return pairs.agg(
        match_count.alias("matches"),
        F.sum(a + b).alias("joint_points"),
        F.round(F.try_divide(covariance, F.sqrt(variance_product)), 9).alias(
            "correlation"
        ),
    ).where(F.col("matches") >= min_matches)
