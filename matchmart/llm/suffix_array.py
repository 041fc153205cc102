"""Suffix arrays over integer tokens, used to find n-grams shared across streams."""

import numpy as np


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` tokens, and flag those that share that prefix with the previous suffix.

    Uses prefix doubling, re-sorting only the suffixes still tied (Larsson and Sadakane, 2007). This takes
    log2(depth) sorts however repetitive the input is. Token ids must be zero-based and `depth` at least 2.
    """
    ranks = np.pad(tokens + 1, (0, depth))
    sorted_depth = 1
    suffix_array = np.arange(len(tokens))
    tied = np.arange(len(tokens))
    matches_prev = np.zeros(len(tokens), bool)
    while sorted_depth < depth:
        step = min(sorted_depth, depth - sorted_depth)
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] * (ranks.max() + 1) + ranks[suffixes + step]
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        matches_prev[tied] = same_key = np.diff(keys[sort_order], prepend=-1) == 0
        ranks[suffixes] = np.maximum.accumulate(np.where(same_key, 0, tied)) + 1
        tied = tied[same_key | np.roll(same_key, -1)]
        sorted_depth = sorted_depth + step
    return suffix_array, matches_prev


def count_streams_per_ngram(
    tokens: np.ndarray, stream_ids: np.ndarray, n_counted_streams: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct stream count and the id of the n-gram starting at each position.

    `stream_ids` gives each token's stream in the concatenation. Only ids below `n_counted_streams` are
    counted; the rest are lookup-only. Positions too close to their stream's end get a count of 0.
    """
    suffix_array, matches_prev = build_suffix_array(tokens, ngram_size)
    ngram_ids = np.empty(len(tokens), np.int64)
    ngram_ids[suffix_array] = np.cumsum(~matches_prev) - 1
    is_complete = np.zeros(len(tokens), bool)
    is_complete[: 1 - ngram_size] = (
        stream_ids[: 1 - ngram_size] == stream_ids[ngram_size - 1 :]
    )
    counted_positions = suffix_array[
        (is_complete & (stream_ids < n_counted_streams))[suffix_array]
    ]
    pairs = np.sort(
        ngram_ids[counted_positions] * n_counted_streams + stream_ids[counted_positions]
    )
    distinct_pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return (
        np.bincount(distinct_pairs // max(n_counted_streams, 1), minlength=len(tokens))[
            ngram_ids
        ]
        * is_complete,
        ngram_ids,
    )
