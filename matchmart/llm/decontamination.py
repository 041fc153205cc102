"""Detect and remove benchmark contamination in training text.

Normalised benchmark items are indexed in a generalised suffix automaton, and each document's words are
streamed through it, so the corpus is scanned without a shuffle. An automaton holds a bounded number of
words. Larger benchmarks are sharded across several automata, all matched in a single scan of the corpus.
Each automaton is built by a task, written to shared scratch storage, and loaded once per worker.
"""

import pickle
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.batches import Words, compute_text_metrics, split_words, encode_utf8
from matchmart.llm.spans import replace_spans
from matchmart.llm.suffix_automaton import UNKNOWN_TOKEN, SuffixAutomaton
from matchmart.operators.skew import spread
from matchmart.runtime import new_scratch_folder
from matchmart.sinks.folders import qualify_path

# Replaces a removed passage. The ellipsis counts as a word, so the words on either side do not become adjacent.
OMISSION_MARKER = "[…]"

# Words are runs of digits, lower-cased ASCII letters and any non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
_WORD_BYTE_MASK = bytes(byte not in _SEPARATORS for byte in range(0x100))

_POSITION_TYPE = pa.struct({"word": pa.int64(), "letter": pa.int64()})
_HIT_FIELDS = {
    "n_words": pa.int64(),
    "longest_match": pa.int64(),
    "item_ids": pa.list_(pa.string()),
    "spans": pa.list_(pa.struct({"start": _POSITION_TYPE, "end": _POSITION_TYPE})),
}


class OverlapLimits(NamedTuple):
    """Thresholds for benchmark overlap detection.

    `window` is the match window size in words. A document is contaminated when matches cover at least
    `coverage_percent` of its words. Spans of at least `cut_words` words are removed from the remaining documents.
    Shorter items are left in because they also occur as common phrases.

    `automaton_bytes` is the approximate amount of benchmark text per automaton and does not affect results. Building
    one needs 50 times that much memory. The scan needs 12 times the size of the whole benchmark: once per machine if
    scratch storage is a mounted directory, and otherwise once per Python worker.
    """

    window: int = 13
    coverage_percent: int = 5
    automaton_bytes: int = 8_000_000
    cut_words: int = 5


def _word_char_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word, in code points."""
    in_word = np.frombuffer(b"\0" + text.translate(_WORD_BYTE_MASK) + b"\0", bool)
    byte_offsets = np.flatnonzero(in_word[1:] != in_word[:-1])
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 2)
    char_offsets = byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
    return char_offsets[::2], char_offsets[1::2]


def _merge_windows(text: bytes, starts: np.ndarray, ends: np.ndarray) -> list[tuple]:
    """Merge overlapping windows into spans with both word and code point offsets."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_disjoint = starts[1:] >= ends[:-1]
    starts = starts[np.append(True, is_disjoint)]
    ends = ends[np.append(is_disjoint, True)]
    char_starts, char_ends = _word_char_offsets(text)
    return list(zip(zip(starts, char_starts[starts]), zip(ends, char_ends[ends - 1])))


class _Matcher:
    """Matches texts against a suffix automaton built from one shard of `item_id` and `text` rows."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(
            [text.lower() for text in items["text"].to_pylist()], _SEPARATORS
        )
        self._item_ids = items["item_id"].combine_chunks()
        self._vocabulary = words.vocabulary
        self._automaton = SuffixAutomaton(words.codes, words.offsets, window)

    def hits(self, words: Words) -> Iterator[tuple]:
        """Yield (text index, longest match length, item ids, window starts, window ends) for each matching text."""
        tokens = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(UNKNOWN_TOKEN)
            .to_numpy()[words.codes]
        )
        matches = self._automaton.windows_in(tokens, words.offsets)
        for text_index in np.flatnonzero(np.diff(matches.offsets)):
            rows = slice(*matches.offsets[text_index : text_index + 2])
            item_ids = self._item_ids.take(
                self._automaton.sequences_with(matches.windows[rows])
            )
            yield text_index, matches.matched[
                rows
            ].max(), item_ids.to_pylist(), matches.starts[rows], matches.ends[rows]


def _scan_texts(texts: list[bytes], matchers: Sequence[_Matcher]) -> tuple:
    """Compute the `_HIT_FIELDS` columns. Texts are split into words once and reused by all matchers."""
    words = split_words([text.lower() for text in texts], _SEPARATORS)
    hits_by_text = defaultdict(list)
    for matcher in matchers:
        for text_index, *hits in matcher.hits(words):
            hits_by_text[text_index].append(hits)
    longest_matches = [0] * len(texts)
    item_ids = [()] * len(texts)
    spans = [()] * len(texts)
    for text_index, hits in hits_by_text.items():
        lengths, matched_ids, starts, ends = zip(*hits)
        longest_matches[text_index] = max(lengths)
        item_ids[text_index] = sorted(set().union(*matched_ids) - {None})
        spans[text_index] = _merge_windows(
            texts[text_index], np.concatenate(starts), np.concatenate(ends)
        )
    return words.counts, longest_matches, item_ids, spans


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped, Spark-style URI to a file system and a path."""
    return FileSystem.from_uri(quote(uri, safe="/:@"))


def _save_matcher(matcher: _Matcher, fs: FileSystem, path: str) -> None:
    """Write a pickled matcher followed by its out-of-band array buffers, to allow zero-copy loading."""
    buffers = []
    schema = pa.schema({"piece": pa.large_binary()})
    pickled = cloudpickle.dumps(matcher, protocol=5, buffer_callback=buffers.append)
    with fs.open_output_stream(path) as stream, pa.ipc.new_stream(
        stream, schema
    ) as writer:
        for buffer in (pickled, *buffers):
            writer.write(pa.record_batch([[bytes(buffer)]], schema))


def _load_matcher(uri: str) -> _Matcher:
    fs, path = _resolve_uri(uri)
    with (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_stream(path)
    ) as stream:
        pickled, *buffers = (
            batch["piece"][0].as_buffer() for batch in pa.ipc.open_stream(stream)
        )
    return pickle.loads(pickled, buffers=buffers)


def _build_matchers(benchmark: DataFrame, limits: OverlapLimits) -> list[str]:
    """Build and save a matcher for each benchmark shard. Only the file URIs are collected to the driver."""
    spark = benchmark.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string"), encode_utf8("text").alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.length("text") + 1)).first()[0]
    if not total_bytes:
        # Document word counts are still needed, so use a placeholder item that matches nothing.
        items = spark.range(1).select(
            F.lit(None).cast("string").alias("item_id"), F.lit(b"").alias("text")
        )
        total_bytes = 1
    scratch_uri = qualify_path(spark, new_scratch_folder(spark, "automata"))

    def build_shard(shard_items: pa.Table) -> pa.Table:
        # Each attempt writes its own file, so a failed or retried task cannot corrupt the one that is read.
        (fs, root), filename = _resolve_uri(scratch_uri), uuid.uuid4().hex
        fs.create_dir(root)
        _save_matcher(_Matcher(shard_items, limits.window), fs, f"{root}/{filename}")
        return pa.table({"uri": [f"{scratch_uri}/{filename}"]})

    shard_id = F.pmod(
        F.xxhash64("item_id", "text"), F.lit(-(-total_bytes // limits.automaton_bytes))
    )
    uris_df = (
        spread(items.withColumn("share", shard_id), "share")
        .groupBy("share")
        .applyInArrow(build_shard, "uri string")
    )
    return [row.uri for row in uris_df.collect()]


def _with_hits(
    documents: DataFrame,
    passthrough: Column,
    benchmark: DataFrame,
    limits: OverlapLimits,
) -> DataFrame:
    """Scan documents and return `passthrough` as `row`, the `_HIT_FIELDS` columns, `n_hit` and `contaminated`."""
    uris = _build_matchers(benchmark, limits)
    # Workers reuse a broadcast value across tasks, including any mutations, so it serves as a per-worker cache.
    matcher_cache = documents.sparkSession.sparkContext.broadcast([])

    def scan_batch(texts: list[bytes]) -> tuple:
        matcher_cache.value.extend(map(_load_matcher, uris[len(matcher_cache.value) :]))
        return _scan_texts(texts, matcher_cache.value)

    hits_df = documents.select(
        passthrough.alias("row"),
        compute_text_metrics("text", scan_batch, **_HIT_FIELDS),
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + _span_word_count(span),
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= limits.coverage_percent * F.col("n_words")
    )
    return hits_df.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def _span_word_count(span: Column) -> Column:
    return span["end"]["word"] - span["start"]["word"]


def _to_char_span(span: Column) -> Column:
    return F.struct(
        span["start"]["letter"].alias("start"), span["end"]["letter"].alias("end")
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, limits: OverlapLimits = OverlapLimits()
) -> DataFrame:
    """Report the overlap between each row of `documents` and the `item_id` and `text` rows of `benchmark`.

    A window is `limits.window` consecutive words of an item, or the whole item if it is shorter. Matching
    ignores ASCII case and punctuation. `n_words` is the document's word count, and `n_hit` is the number of
    words covered by matching windows. `spans` holds their code point offsets, `longest_match` the length in
    words of the longest contiguous match, and `item_ids` the matched ids, sorted as strings. `contaminated`
    is true when coverage meets or exceeds the threshold.

    Null and empty texts have no words in either input. Duplicate documents each get a row. An id shared by
    several items is listed once, and a null id is omitted, although its item still matches. Texts are
    scanned in full, other columns are ignored, and an empty benchmark matches nothing.
    """
    hits_df = _with_hits(
        documents, F.col("doc_id"), benchmark, limits
    ).withColumnRenamed("row", "doc_id")
    spans = F.transform("spans", _to_char_span).alias("spans")
    return hits_df.select(
        "doc_id", "n_words", "n_hit", "longest_match", "item_ids", spans, "contaminated"
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, limits: OverlapLimits = OverlapLimits()
) -> DataFrame:
    """Drop contaminated documents and remove matching spans of at least `limits.cut_words` words from the rest.

    Each span is replaced with `OMISSION_MARKER`, because joining the surrounding text could create a new match.
    All columns are preserved regardless of name, and texts without such spans are unchanged, including nulls.
    Duplicate rows are treated identically, a document exactly at the coverage threshold is dropped, and an empty
    benchmark removes nothing.
    """
    retained_df = _with_hits(documents, F.struct("*"), benchmark, limits).where(
        ~F.col("contaminated")
    )
    long_spans = F.transform(
        F.filter("spans", lambda span: _span_word_count(span) >= limits.cut_words),
        _to_char_span,
    )
    cleaned_text = replace_spans(
        F.col("row.text"), long_spans, lambda _: F.lit(OMISSION_MARKER)
    )
    return retained_df.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")
