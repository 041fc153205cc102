"""Main text extraction for web pages by removing boilerplate repeated across a host.

Each host's pages are tokenized, concatenated and indexed with a suffix array. Long n-grams shared by
several distinct pages are treated as the site template. Runs of unique text locate each page's article;
`articles` keeps those and removes the text covered by the template.

A host too large for one task is hash-partitioned into parts, with identical results. Each part counts pages
per n-gram with its own suffix array, and the counts are summed across the host by 64-bit n-gram hash.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from matchmart.llm.articles import HostSize, MeasuredBlock, RepeatLimits, clean_page
from matchmart.llm.batches import (
    compute_text_metrics,
    lengths_to_offsets,
    split_words,
    text_or_empty,
)
from matchmart.llm.host_counts import HostCounter, HashCounts
from matchmart.llm.html_blocks import Block, BlockReader
from matchmart.llm.suffix_array import count_streams_per_ngram
from matchmart.operators.skew import broadcast_if_small
from matchmart.runtime import materialize_as_table

_COUNT_COLUMNS = ("n_blocks", "n_repeated_blocks", "n_marked_blocks")
# The multiplier is odd, so mixing a hash is invertible and loses no information.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Reserved hashes used to aggregate a part's page and word counts alongside its n-gram counts.
_SIZE_HASHES = np.array([0, 1], np.uint64)
# Minimum size assumed per page, since even an empty page adds overhead to a task.
_MIN_PAGE_BYTES = 200
# Sentinel tokens for the start and end of a block. These bytes never occur in valid UTF-8.
_OPEN, _CLOSE = b"\xfe ", b" \xff"
_NUM_TOKEN_CONTEXTS = 8


def _token_contexts(blocks: Block) -> np.ndarray:
    """Return a context id for each block.

    Tokens match only within a context, so links or teasers on other pages do not mark their article as repeated.
    """
    body_context = np.minimum(3 + blocks.doubts, _NUM_TOKEN_CONTEXTS - 1)
    return np.select(
        [blocks.headline > 0, blocks.furniture > 0, blocks.mostly_links > 0],
        [0, 1, 2],
        body_context,
    )


class _TokenStreams:
    """Concatenated token streams for pages from one host. Duplicate rows count as one page."""

    def __init__(self, pages: pa.Table, limits: RepeatLimits):
        _, unique_indices, self.page_of_row = np.unique(
            pages["identity"].to_numpy(), return_index=True, return_inverse=True
        )
        decompress = zstandard.ZstdDecompressor().decompress
        num_features = len(Block._fields) - 1
        texts_by_page = [
            decompress(page).splitlines()
            for page in pages["texts"].take(unique_indices).to_pylist()
        ]
        markup_features = np.frombuffer(
            b"".join(map(decompress, pages["marks"].take(unique_indices).to_pylist())),
            "<u4",
        ).reshape(-1, num_features)
        texts = [text for page in texts_by_page for text in page]
        self.blocks = Block(texts, *markup_features.T.astype(np.int64))
        self.block_offsets = lengths_to_offsets(list(map(len, texts_by_page)))
        self.word_counts = np.array([text.count(b" ") + 1 for text in texts], int)
        self.length = limits.min_tokens
        # Pad short labels and site names to a full n-gram so that they match regardless of the surrounding text.
        is_label = (
            self.blocks.set_apart | self.blocks.headline
        ) > self.blocks.furniture
        end_token_counts = np.maximum(
            is_label * (self.length - 1 - self.word_counts), 1
        ).tolist()
        self.words = split_words(
            [
                _OPEN + text + _CLOSE * count
                for text, count in zip(texts, end_token_counts)
            ]
        )
        self.voices = np.repeat(_token_contexts(self.blocks), self.words.counts)
        self.page_of_token = np.repeat(
            np.arange(len(unique_indices)),
            np.diff(self.words.offsets[self.block_offsets]),
        )
        self.size = HostSize(sum(map(bool, texts_by_page)), int(self.word_counts.sum()))

    def pages_sharing(self) -> np.ndarray:
        """Count the pages containing the n-gram that starts at each token, using a suffix array."""
        tokens = self.words.codes * _NUM_TOKEN_CONTEXTS + self.voices
        return count_streams_per_ngram(
            tokens, self.page_of_token, len(self.block_offsets) - 1, self.length
        )[0]

    def substrings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of n-grams that do not cross a page boundary."""
        word_hashes = np.fromiter(
            map(
                xxh3_64_intdigest, self.words.vocabulary.to_numpy(zero_copy_only=False)
            ),
            np.uint64,
        )
        tokens = np.pad(
            word_hashes[self.words.codes] + self.voices.astype(np.uint64),
            (0, self.length),
        )
        hashes = np.uint64(0)
        for shift in range(self.length):
            hashes = (
                hashes ^ tokens[shift : shift + len(self.voices)]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        starts = np.flatnonzero(
            self.page_of_token[: 1 - self.length]
            == self.page_of_token[self.length - 1 :]
        )
        return starts, np.maximum(hashes[starts], len(_SIZE_HASHES))


def _distinct_part_hashes(limits: RepeatLimits, pages: pa.Table) -> np.ndarray:
    hashes = np.sort(
        np.append(_SIZE_HASHES, _TokenStreams(pages, limits).substrings()[1])
    )
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _count_part_hashes(limits: RepeatLimits, pages: pa.Table) -> HashCounts:
    streams = _TokenStreams(pages, limits)
    starts, hashes = streams.substrings()
    unique_hashes, inverse_indices = np.unique(hashes, return_inverse=True)
    counts = np.zeros(len(unique_hashes), np.int64)
    counts[inverse_indices] = streams.pages_sharing()[starts]
    return HashCounts(
        np.append(_SIZE_HASHES, unique_hashes), np.append(streams.size, counts)
    )


def _clean_whole_host(limits: RepeatLimits, pages: pa.Table) -> pa.Table:
    streams = _TokenStreams(pages, limits)
    return _clean_pages(pages, streams, streams.pages_sharing(), streams.size, limits)


def _clean_part(
    limits: RepeatLimits, pages: pa.Table, places: np.ndarray, sums: np.ndarray
) -> pa.Table:
    """Clean one part of a host. `sums` holds the host-wide counts above 1, at indices `places` in the part's counts."""
    streams = _TokenStreams(pages, limits)
    starts, hashes = streams.substrings()
    unique_hashes, inverse_indices = np.unique(hashes, return_inverse=True)
    counts = np.ones(len(_SIZE_HASHES) + len(unique_hashes), np.int64)
    ngram_page_counts = np.zeros(len(streams.voices), np.int64)
    counts[places] = sums
    host_size, pages_per_hash = np.split(counts, [len(_SIZE_HASHES)])
    ngram_page_counts[starts] = pages_per_hash[inverse_indices]
    return _clean_pages(
        pages, streams, ngram_page_counts, HostSize(*host_size.tolist()), limits
    )


def _clean_pages(
    pages: pa.Table,
    streams: _TokenStreams,
    ngram_page_counts: np.ndarray,
    host_size: HostSize,
    limits: RepeatLimits,
) -> pa.Table:
    """Remove boilerplate. `ngram_page_counts` holds the host-wide page count of the n-gram starting at each token."""
    max_page_counts = np.ones(len(ngram_page_counts), np.int64)
    for shift in range(min(limits.min_tokens, len(max_page_counts))):
        np.maximum(
            max_page_counts[shift:],
            ngram_page_counts[: len(max_page_counts) - shift],
            out=max_page_counts[shift:],
        )
    blocks = _measure_blocks(streams, max_page_counts)
    results = [
        clean_page(blocks[start:stop], host_size, limits)
        for start, stop in pairwise(streams.block_offsets.tolist())
    ]
    types = {"text": pa.string(), **dict.fromkeys(_COUNT_COLUMNS, pa.int64())}
    columns = pa.array(results, pa.struct(types)).take(streams.page_of_row).flatten()
    return pa.table(
        [pages["page_id"], pages["url"], *columns], ["page_id", "url", *types]
    )


def _measure_blocks(
    streams: _TokenStreams, max_page_counts: np.ndarray
) -> list[MeasuredBlock]:
    word_counts = streams.word_counts
    radix = max_page_counts.max(initial=0) + 1
    # Each block consists of one start token, its words and its end tokens.
    lengths = np.column_stack(
        [np.ones_like(word_counts), word_counts, streams.words.counts - 1 - word_counts]
    ).ravel()
    word_page_counts = max_page_counts[
        np.repeat(np.tile([False, True, False], len(word_counts)), lengths)
    ]
    offsets = lengths_to_offsets(word_counts)
    sorted_keys = np.sort(
        np.repeat(np.arange(len(word_counts)) * radix, word_counts) + word_page_counts
    )
    texts, *markup_features = streams.blocks
    metrics = (
        *markup_features,
        word_counts,
        sorted_keys[offsets[:-1] + word_counts // 2] % radix,
        sorted_keys[offsets[1:] - 1] % radix,
    )
    page_counts_by_block = (
        word_page_counts[start:stop] for start, stop in pairwise(offsets.tolist())
    )
    return list(
        map(
            MeasuredBlock,
            texts,
            *(metric.tolist() for metric in metrics),
            page_counts_by_block,
        )
    )


def _extract_host(url: Column) -> Column:
    """Return the lowercase hostname of a URL. Null and empty URLs map to ''."""
    return F.lower(
        F.regexp_extract(
            text_or_empty(url), r"^\s*(?:(?:[\w+.-]+:)?//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
        )
    )


def _parse_pages(pages: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Parse each page into newline-delimited block `texts` and their markup features (`marks`).

    Both are zstd-compressed, which is more compact than shuffle compression alone.
    """

    def parse_batch(htmls: list[bytes]) -> tuple[list, list]:
        reader = BlockReader()
        compress = zstandard.ZstdCompressor().compress
        parsed_pages = [reader.read(html.decode(errors="replace")) for html in htmls]
        texts = [
            compress("\n".join(block.text for block in page).encode())
            for page in parsed_pages
        ]
        return texts, [
            compress(np.array([block[1:] for block in page], "<u4").tobytes())
            for page in parsed_pages
        ]

    blocks = compute_text_metrics(
        "html", parse_batch, texts=pa.binary(), marks=pa.binary()
    )
    return pages.select("host", *passthrough_cols, "page_id", "url", "identity", blocks)


def _find_large_hosts(pages: DataFrame, part_bytes: int) -> DataFrame:
    """Return each `host` that needs more than one part, with its number of `parts`."""
    num_parts = F.ceil(
        F.sum(F.greatest(F.octet_length("html"), F.lit(_MIN_PAGE_BYTES))) / part_bytes
    )
    hosts = pages.groupBy("host").agg(num_parts.alias("parts"))
    return materialize_as_table(hosts.where(F.col("parts") > 1))


def extract_main_text(
    pages: DataFrame, limits: RepeatLimits = RepeatLimits(), part_bytes: int = 1 << 20
) -> DataFrame:
    """Extract the article from each (`page_id`, `url`, `html`) row, as blocks separated by blank lines.

    Returns `page_id`, `url`, `text` and three counts: `n_blocks` in total, `n_repeated_blocks` removed as
    repeated text, and a further `n_marked_blocks` removed because the markup identifies them as menus, adverts,
    comments or similar. `text` is empty if the page is null, empty or has no article. Duplicate rows each get a
    result but count as one page, and every copy of an article keeps its text. Ties between candidates go to the
    first. Rows without a URL are grouped as one host, other columns are ignored, and empty input returns
    no rows.

    Large hosts are hash-partitioned into parts averaging at most `part_bytes` of HTML. Pages are never split.
    """
    row_hash = F.xxhash64("page_id", "url", "html").alias("identity")
    pages = pages.select(
        _extract_host(F.col("url")).alias("host"),
        "page_id",
        F.col("url").cast("string"),
        row_hash,
        "html",
    )
    count_fields = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, {count_fields}"
    large_hosts = _find_large_hosts(pages, part_bytes)
    num_large_hosts, max_parts = large_hosts.agg(F.count("*"), F.max("parts")).first()
    large_hosts = broadcast_if_small(large_hosts, num_large_hosts)

    def clean_host(host_pages: pa.Table) -> pa.Table:
        return _clean_whole_host(limits, host_pages)

    small_host_results = (
        _parse_pages(pages.join(large_hosts, "host", "left_anti"))
        .groupBy("host")
        .applyInArrow(clean_host, schema)
    )
    large_host_pages = _parse_pages(
        pages.join(large_hosts, "host"),
        "parts",
        F.pmod("identity", "parts").alias("part"),
    )
    # A word and its trailing space take at least two bytes.
    counter = HostCounter(max_parts or 1, part_hashes=-(-part_bytes // 2))
    steps = (
        partial(step, limits)
        for step in (_distinct_part_hashes, _count_part_hashes, _clean_part)
    )
    return small_host_results.union(counter.apply(large_host_pages, *steps, schema))
