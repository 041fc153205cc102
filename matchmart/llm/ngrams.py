"""Vectorized hashing of word and character n-grams. Each text's n-grams are independent of the rest of the batch."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from matchmart.llm.batches import Words, lengths_to_offsets

# The odd 64-bit multiplier used in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NGrams(NamedTuple):
    """64-bit n-gram hashes in text order. The hashes of text `i` span `offsets[i]` to `offsets[i + 1]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def buckets(self, bits: int) -> np.ndarray:
        """Map each n-gram to one of `2 ** bits` feature buckets."""
        return ((self.hashes * _HASH_MULTIPLIER) >> np.uint64(64 - bits)).view(np.int64)

    def cells(self, bits: int) -> np.ndarray:
        """Return each n-gram's flat index in a row-major text-by-feature matrix."""
        return np.repeat(
            np.arange(len(self.counts)) << bits, self.counts
        ) + self.buckets(bits)


def word_unigrams(words: Words) -> NGrams:
    """Return one hash per word."""
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return NGrams(hashes[words.codes], words.offsets)


def bigrams(unigrams: NGrams) -> NGrams:
    """Hash each pair of adjacent unigrams. The last unigram of a text is paired with an end-of-text sentinel."""
    next_hashes = np.roll(unigrams.hashes, -1)
    next_hashes[unigrams.offsets[1:][unigrams.counts > 0] - 1] = 0
    return NGrams(unigrams.hashes * _HASH_MULTIPLIER + next_hashes, unigrams.offsets)


def character_ngrams(texts: Sequence[bytes], length: int) -> NGrams:
    """Hash each sliding window of `length` code points, padding every text with spaces."""
    padding = " " * (length - 1)
    decoded = [text.decode(errors="replace") for text in texts]
    code_points = np.frombuffer(
        padding.join(["", *decoded, ""]).encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets([len(text) + len(padding) for text in decoded])
    hashes = np.full(offsets[-1], length, np.uint64)
    for shift in range(length):
        hashes *= _HASH_MULTIPLIER
        hashes += code_points[shift : shift + len(hashes)]
    return NGrams(hashes, offsets)
