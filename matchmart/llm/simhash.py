"""Near-duplicate detection with SimHash: similar texts get fingerprints with a small Hamming distance.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search in
`pigeonhole`, so a text that makes up a third of the corpus costs the same as a unique one.
"""

from collections.abc import Iterable
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.batches import compute_text_metrics, lengths_to_offsets, segment_sums
from matchmart.llm.pigeonhole import TILE_ROWS, find_spanning_edges
from matchmart.operators.components import connected_components
from matchmart.operators.skew import prepare_skew_join_lookup, broadcast_if_small
from matchmart.runtime import materialize_as_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_LOWEST_BIT_OF_EACH_HALF = np.uint64(1 << 32 | 1)


def _generate_shingles(words: list[bytes], shingle_words: int) -> Iterable[bytes]:
    return map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    tokenized = [text.lower().split() for text in texts]
    shingle_counts = np.array(
        [max(len(words) - shingle_words + 1, 1) if words else 0 for words in tokenized]
    )
    shingles = chain.from_iterable(
        _generate_shingles(words, shingle_words) for words in tokenized
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)),
        np.uint64,
        shingle_counts.sum(),
    )
    offsets = lengths_to_offsets(shingle_counts)
    halves = np.zeros((len(texts), 2), np.uint32)
    for bit in range(32):
        # A single 64-bit sum counts this bit in both the lower and upper 32-bit halves.
        bit_counts = segment_sums(
            hashes >> np.uint64(bit) & _LOWEST_BIT_OF_EACH_HALF, offsets, np.uint64
        )
        halves |= (
            bit_counts.view(np.uint32).reshape(-1, 2) > shingle_counts[:, None] // 2
        ).astype(np.uint32) << np.uint32(bit)
    return halves.view(np.int64).ravel()


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash column `fingerprint`, for use in a `select`.

    Each bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased and words are split on ASCII whitespace. A text with fewer than `shingle_words` words
    is a single shingle, and a null or blank text has fingerprint 0.
    """
    return compute_text_metrics(
        text,
        lambda texts: [_compute_fingerprints(texts, shingle_words)],
        fingerprint=pa.int64(),
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `root` for each row, including duplicates.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the smallest
    id in the connected component. Null ids are skipped, so it is null only if all are. `root`, the
    group's smallest fingerprint, identifies the group even when ids are null or reused. Null and blank
    texts form one group, long texts are hashed in full, other columns are ignored, and empty input
    returns no rows.
    """
    doc_fingerprints = materialize_as_table(
        documents.select("doc_id", fingerprint("text", shingle_words))
    )
    unique_fingerprints = materialize_as_table(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_spanning_edges(
        unique_fingerprints.select("fingerprint"), max_distance, tile_rows
    )
    components = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = unique_fingerprints.join(components, "fingerprint", "left").withColumn(
        "root", F.coalesce("component", "fingerprint")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    groups = with_roots.join(prepare_skew_join_lookup(component_ids), "root")
    return doc_fingerprints.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "root"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id.

    Ties, including groups whose ids are all null, are broken by text hash. All columns are preserved
    regardless of name, and empty input returns no rows.
    """
    groups = materialize_as_table(
        find_near_duplicate_groups(documents, shingle_words, max_distance)
    )
    has_min_id = F.col("doc_id").eqNullSafe(F.col("component_id"))
    is_ambiguous = (F.count("*") > 1) | F.col("doc_id").isNull()
    id_flags = groups.groupBy("doc_id").agg(
        F.bool_or(has_min_id).alias("first"), is_ambiguous.alias("ambiguous")
    )
    excluded_ids = materialize_as_table(
        id_flags.where(~F.col("first") | F.col("ambiguous"))
    )
    n_excluded, n_ambiguous = excluded_ids.agg(
        F.count("*"), F.count_if("ambiguous")
    ).first()
    packed_docs = documents.select("doc_id", F.struct("*").alias("row"))
    retained_docs = packed_docs.dropna(subset="doc_id").join(
        broadcast_if_small(excluded_ids, n_excluded), "doc_id", "left_anti"
    )
    if not n_ambiguous:
        return retained_docs.select("row.*")

    # Null or duplicate ids do not identify a row, so recompute the fingerprints for these rows.
    ambiguous_ids = broadcast_if_small(
        excluded_ids.where("ambiguous").select(F.col("doc_id").alias("id")), n_ambiguous
    )
    ambiguous_docs = packed_docs.join(
        ambiguous_ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi"
    )
    group_lookup = prepare_skew_join_lookup(
        groups.select("fingerprint", "component_id", "root").distinct()
    )
    tied_docs = (
        ambiguous_docs.select("doc_id", "row", fingerprint("row.text", shingle_words))
        .join(group_lookup, "fingerprint")
        .where(has_min_id)
    )
    resolved_docs = tied_docs.groupBy("root").agg(
        F.min_by("row", F.xxhash64("row.text")).alias("row")
    )
    return (
        retained_docs.select("row").union(resolved_docs.select("row")).select("row.*")
    )
