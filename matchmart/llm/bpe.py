"""Byte-level BPE encoding and decoding, by splitting at forced boundaries.

Two bytes that are not adjacent in any vocabulary token can never be merged, so a text can be split
between them without changing its token ids. Together with the tokenizer's own word boundaries, this
yields short fragments, most of which recur. The fragments of a batch are deduplicated and encoded
independently in vectorized passes, and their ids are concatenated. Documents are also independent,
so no shuffle is needed.
"""

import heapq
import re
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.batches import compute_text_metrics, lengths_to_offsets, segment_sums
from matchmart.llm.vocabulary import SPACE, Vocabulary

# Contraction suffixes that byte-level tokenizers treat as separate words.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_BOUNDARY_CLASS = SPACE + 1
_MAX_VECTORIZED_WORD_LENGTH = 64
_MERGED_SENTINEL = -1
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def _find_word_starts(
    joined: str, separator_offsets: np.ndarray, class_lookup: np.ndarray
) -> np.ndarray:
    """Return a mask of the code points that start a word. Merges never cross word boundaries.

    `separator_offsets` locates the separators around each text. A word is a contraction, a run of one character
    class with an optional leading space, or a run of whitespace excluding the last character before a word.
    """
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    classes = class_lookup.take(code_points)
    classes[separator_offsets] = _BOUNDARY_CLASS
    non_space = classes < SPACE
    is_start = np.ones(len(code_points), bool)
    is_start[1:] = (classes[1:] != classes[:-1]) & ~(
        non_space[1:] & (code_points[:-1] == ord(" "))
    )
    is_start[:-1] |= (classes[:-1] == SPACE) & non_space[1:]
    is_start[separator_offsets] = True
    for start, end in map(re.Match.span, _CONTRACTION.finditer(joined)):
        if is_start[start]:
            is_start[start + 1], is_start[end] = False, True
    return is_start


class Codec:
    """BPE encoder and decoder for the texts of one task."""

    def __init__(self, vocabulary: Vocabulary):
        tokens, merges, self._special_ids, self._classes = vocabulary
        self._tokens = pa.array([*tokens, b""], pa.large_binary())
        self._merged_ids = merges[:, 2]
        self._no_merge = len(merges)
        pairs = np.append(
            self._pair(merges[:, 0], merges[:, 1]), np.iinfo(np.int64).max
        )
        self._pair_ranks = np.argsort(pairs)
        self._pairs = pairs[self._pair_ranks]
        self._byte_ids = np.array(
            [tokens.index(bytes([byte])) for byte in range(0x100)]
        )
        self._byte_ranks = self._ranks(self._byte_ids[:, None], self._byte_ids)
        self._forced = np.ones((0x100, 0x100), bool)
        for first, second in {
            pair for token_id in self._merged_ids for pair in pairwise(tokens[token_id])
        }:
            self._forced[first, second] = False
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    @staticmethod
    def _pair(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        return left << 32 | right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = self._pair(left, right)
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], self._no_merge
        )

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._pair_ranks.tolist()))

    def fragments(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split texts at word and forced boundaries.

        Return the fragments, including a separator around each text, and the indices of those separators.
        """
        joined = "\0".join(["", *texts, ""])
        separator_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        data = np.frombuffer(joined.encode(), np.uint8)
        char_starts = np.flatnonzero(data >> 6 != 2)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._forced.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[
            char_starts.take(
                np.flatnonzero(
                    _find_word_starts(joined, separator_offsets, self._classes)
                )
            )
        ] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return fragments, np.searchsorted(offsets, char_starts[separator_offsets])

    def _merge_in_step(
        self, ids: np.ndarray, ranks: np.ndarray, starts: np.ndarray, length: int
    ) -> None:
        """Encode equal-length fragments in place. Each pass applies every fragment's leftmost lowest-rank merge."""
        positions = starts[:, None] + np.arange(length)
        fragment_ids = ids[positions].ravel()
        fragment_ranks = ranks[positions]
        fragment_ranks[:, -1] = self._no_merge
        flat_ranks = fragment_ranks.ravel()
        rows = np.arange(len(starts))
        prev_pos = np.arange(-1, positions.size)
        next_pos = np.arange(1, positions.size + 1)
        while len(rows):
            left = rows * length + fragment_ranks[rows].argmin(axis=1)
            can_merge = flat_ranks[left] < self._no_merge
            rows, left = rows[can_merge], left[can_merge]
            right = next_pos[left]
            fragment_ids[left], fragment_ids[right] = (
                self._merged_ids[flat_ranks[left]],
                _MERGED_SENTINEL,
            )
            flat_ranks[left] = flat_ranks[right] = self._no_merge
            next_pos[left] = successors = next_pos[right]
            prev_pos[successors] = left
            changed = np.concatenate(
                [
                    prev_pos[left[left > rows * length]],
                    left[successors < (rows + 1) * length],
                ]
            )
            flat_ranks[changed] = self._ranks(
                fragment_ids[changed], fragment_ids[next_pos[changed]]
            )
        ids[positions.ravel()] = fragment_ids

    def _merge_with_heap(self, fragment: list[int]) -> list[int]:
        """Encode one long fragment using a heap, in O(n log n) time instead of the O(n^2) of repeated passes."""
        ids = [*fragment, _MERGED_SENTINEL]
        get_rank = self._rank_of_pair.get
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids)))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if (rank := get_rank(self._pair(ids[left], ids[right]))) is not None:
                heapq.heappush(heap, (rank, left))

        for position in range(len(fragment)):
            push_candidate(position, position + 1)
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_pos[left]
            if get_rank(self._pair(ids[left], ids[right])) == rank:
                ids[left], ids[right] = int(self._merged_ids[rank]), _MERGED_SENTINEL
                next_pos[left] = next_pos[right]
                prev_pos[next_pos[left]] = left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return ids[:-1]

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        offsets = np.frombuffer(fragments.buffers()[1], np.int64, len(fragments) + 1)
        data = np.frombuffer(fragments.buffers()[2], np.uint8, offsets[-1])
        ids = self._byte_ids[data]
        ranks = self._byte_ranks[data, np.roll(data, -1)]
        lengths = np.diff(offsets)
        for length in np.unique(lengths).tolist():
            starts = offsets[:-1][lengths == length]
            if length <= _MAX_VECTORIZED_WORD_LENGTH:
                self._merge_in_step(ids, ranks, starts, length)
                continue
            for start in starts:
                ids[start : start + length] = self._merge_with_heap(
                    ids[start : start + length].tolist()
                )
        is_token = ids != _MERGED_SENTINEL
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(segment_sums(is_token, offsets)),
            ids[is_token].astype("<i4"),
        )

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        split_texts = [
            self._specials.split(text.decode(errors="replace")) for text in texts
        ]
        fragments, separator_indices = self.fragments(
            [part for parts in split_texts for part in parts[::2]]
        )
        distinct = fragments.dictionary_encode()
        encoded = self._encode_fragments(distinct.dictionary).take(distinct.indices)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        ordinary_ids = (
            ids[start:end]
            for start, end in zip(
                offsets[separator_indices[:-1] + 1], offsets[separator_indices[1:]]
            )
        )
        for parts in split_texts:
            parts[::2] = [next(ordinary_ids) for _ in parts[::2]]
            parts[1::2] = [
                np.array([self._special_ids[part]], "<i4") for part in parts[1::2]
            ]
        return list(map(np.concatenate, split_texts))

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping unknown ids."""
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        return str(
            tokens.buffers()[2][: tokens.total_values_length], "utf-8", "replace"
        )


def token_ids(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Tokenize text into a `token_ids` column, for use in a `select`. Null and empty texts yield empty arrays.

    No special tokens are added. One that appears literally in the text gets its own id, as in the tokenizers library.
    """
    codec = Codec(vocabulary)
    return compute_text_metrics(
        text, lambda texts: [codec.encode(texts)], token_ids=_TOKEN_IDS_TYPE
    )


def decode_token_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode arrays of token ids to text. Null arrays yield empty strings, and null or unknown ids are skipped.

    Invalid UTF-8, such as a sequence truncated mid-character, is replaced with U+FFFD.
    """
    codec = Codec(vocabulary)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [
                (
                    codec.decode(row.values.fill_null(-1).to_numpy())
                    if row.is_valid
                    else ""
                )
                for row in batch
            ]
            yield pa.array(texts, pa.string())

    return decode(ids)


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode every text in one pass, returning one row per input row, including duplicates.

    The output columns are `doc_id`, `token_ids`, `ids_sha256` (the hash of the ids as little-endian 32-bit
    integers) and `decoded`. Null text is treated as empty, long texts are not truncated, other columns are
    ignored, and an empty input yields no rows.
    """
    codec = Codec(vocabulary)

    def encode_and_decode(texts: list[bytes]) -> tuple:
        encoded = codec.encode(texts)
        return (
            encoded,
            [sha256(ids).hexdigest() for ids in encoded],
            list(map(codec.decode, encoded)),
        )

    output_types = {
        "token_ids": _TOKEN_IDS_TYPE,
        "ids_sha256": pa.string(),
        "decoded": pa.string(),
    }
    return documents.select(
        "doc_id", compute_text_metrics("text", encode_and_decode, **output_types)
    )
