"""Running NumPy code on a text column, a bounded slice of it at a time.

A text is never cut, so a Python worker needs up to some 50 times the longest text's size in memory.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 1 << 19
SLICE_ROWS = 512
WHITE_SPACE = b" \t\n\v\f\r"


def text_or_empty(text: Column | str) -> Column:
    """A column as text, with null read as the empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit(""))


def encode_utf8(text: Column | str) -> Column:
    """The bytes of a text; null has none."""
    return text_or_empty(text).cast("binary")


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several pieces starts when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounded_ranges(
    weights: np.ndarray, max_weight: int, max_length: int | None = None
) -> Iterator[slice]:
    """Consecutive ranges that cover all of `weights`, each within the limits unless it is a single item."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        fitting = (
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right"))
            - 1
            - start
        )
        stop = start + max(1, min(fitting, max_length or fitting))
        yield slice(start, stop)
        start = stop


def batch_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Whole texts in lists of about `SLICE_BYTES`. A longer text is a list of its own."""
    for rows in bounded_ranges(
        pc.binary_length(texts).to_numpy(), SLICE_BYTES, SLICE_ROWS
    ):
        yield texts[rows].to_pylist()


def compute_text_metrics(
    text: Column | str, measure: Callable[[list[bytes]], Sequence], **types: pa.DataType
) -> Column:
    """The columns named in `types`, for a `select`. `measure` gets UTF-8 texts and returns one array for each.

    They come out of a generator, so `measure` runs once however often later steps use or filter on them.
    """

    @F.arrow_udf(from_arrow_type(pa.struct(types)))
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in batch_texts(batch):
                columns = [
                    pa.array(values, kind)
                    for values, kind in zip(measure(texts), types.values(), strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, list(types))

    return F.inline(F.array(measured(encode_utf8(text))))


def matrix_sum(
    rows: DataFrame,
    terms: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    height: int,
    width: int,
) -> np.ndarray:
    """The sum of the matrices that `terms` makes of every batch. Tasks add up their own before the shuffle."""
    names = [f"column{number}" for number in range(width)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (term for batch in batches for term in terms(batch)),
            np.zeros((height, width)),
        )
        yield pa.record_batch([np.arange(height), *total.T], ["line", *names])

    schema = ", ".join(["line bigint", *(f"{name} double" for name in names)])
    sums = rows.mapInArrow(add_up, schema).groupBy("line").sum(*names).toArrow()
    total = np.zeros((height, width))
    total[sums["line"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums.columns[1:]]
    )
    return total


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of `values` from each offset to the next; zero where the two are equal."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    filled = offsets[:-1] < offsets[1:]
    if filled.any():
        sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def factorize_keys(keys: np.ndarray) -> np.ndarray:
    """Number the distinct keys from 0, so that equal keys and only those get equal numbers."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


class Words(NamedTuple):
    """The words of several texts, in order. Those of text `i` are `offsets[i]` to `offsets[i + 1]`."""

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def text_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def in_repeated_triples(self) -> np.ndarray:
        """Which words lie in a run of three that occurs at least twice in their own text."""
        size = len(self.vocabulary)
        text = self.text_numbers
        starts = np.flatnonzero(text[:-2] == text[2:])
        pairs = factorize_keys(
            (text[starts] * size + self.codes[starts]) * size + self.codes[starts + 1]
        )
        triples = factorize_keys(pairs * size + self.codes[starts + 2])
        repeated = starts[np.bincount(triples)[triples] > 1]
        inside = np.zeros(len(self.codes), bool)
        inside[repeated[:, None] + np.arange(3)] = True
        return inside


def split_words(texts: Sequence[bytes], separators: bytes = WHITE_SPACE) -> Words:
    """Split UTF-8 texts at runs of ASCII `separators`, without making a Python object of any word."""
    joined = separators[:1].join([b"", *texts, b""])
    in_word = np.frombuffer(
        joined.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[::2], edges[1::2]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(joined.translate(None, separators)),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return Words(words.indices.to_numpy().astype(np.int64), words.dictionary, offsets)
