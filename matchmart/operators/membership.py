"""A fixed-size membership filter (a single-hash Bloom filter) for pruning wide rows before a shuffle.

Keys are hashed into a bitmap, which is broadcast as a table of its non-zero 64-bit words. False positives
are possible and become more common at tens of millions of keys, so an exact check must follow.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.operators.skew import force_shuffle_join

BITMAP_WORDS = 1 << 21


def _bitmap_position(code: Column) -> tuple[Column, Column]:
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(code, F.lit(64)).cast("int")
    )
    return F.pmod(F.shiftright(code, 6), F.lit(BITMAP_WORDS)), mask


def with_membership(
    rows: DataFrame, members: DataFrame, key: str
) -> tuple[DataFrame, Column]:
    """Return `rows` with two helper columns, and a predicate on them that is true if `key` may be in `members`."""
    word_idx, mask = _bitmap_position(F.xxhash64(key))
    bitmap = members.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    joined = rows.join(F.broadcast(bitmap), word_idx == F.col("_word"), "left")
    return joined, F.coalesce(F.col("_bits").bitwiseAND(mask) != 0, F.lit(False))


def split_by_membership(
    rows: DataFrame, members: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into those whose `key` may be in `members` and definite non-members."""
    joined, maybe_member = with_membership(rows, members, key)
    return joined.where(maybe_member).select(*rows.columns), joined.where(
        ~maybe_member
    ).select(*rows.columns)


def deduplicate_by_keys(
    rows: DataFrame, keys: Sequence[str], selected_keys: DataFrame | None = None
) -> DataFrame:
    """Deduplicate `rows` by `keys`, optionally keeping only `selected_keys`, which must all occur in `rows`.

    Two bitmaps are built from the keys alone: one for keys to keep, one for unselected or duplicate keys. A row
    matching only one is resolved during the scan. Only the few matching both are shuffled for an exact check.
    """
    key_hash = F.xxhash64(*keys)
    hashes = rows.select(
        key_hash.alias("code"),
        F.lit(1).alias("copies"),
        F.lit(selected_keys is None).alias("chosen"),
    )
    if selected_keys is not None:
        hashes = hashes.union(selected_keys.select(key_hash, F.lit(0), F.lit(True)))
    word_idx, mask = _bitmap_position(F.col("code"))
    hash_stats = hashes.groupBy("code").agg(
        F.sum("copies").alias("copies"), F.bool_or("chosen").alias("chosen")
    )
    conditions = {
        "_keep": F.col("chosen"),
        "_drop": ~F.col("chosen") | (F.col("copies") > 1),
    }
    bitmaps = hash_stats.groupBy(word_idx.alias("_word")).agg(
        *(
            F.bit_or(F.when(condition, mask).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        )
    )

    word_idx, mask = _bitmap_position(key_hash)
    maybe_keep, maybe_drop = (F.col(name).bitwiseAND(mask) != 0 for name in conditions)
    candidates = rows.join(F.broadcast(bitmaps), word_idx == F.col("_word")).where(
        maybe_keep
    )
    ambiguous = (
        candidates.where(maybe_drop).select(*rows.columns).dropDuplicates(list(keys))
    )
    if selected_keys is not None:
        # Avoid a semi join: Spark could push it below the bitmap filter, where it would shuffle every row.
        exact_keys = force_shuffle_join(
            selected_keys.select(
                *(F.col(key).alias(f"_chosen_{key}") for key in keys)
            ).distinct()
        )
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_chosen_{key}")) for key in keys
        ]
        ambiguous = ambiguous.join(exact_keys, join_condition).select(*rows.columns)
    return candidates.where(~maybe_drop).select(*rows.columns).unionByName(ambiguous)
