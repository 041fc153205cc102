"""Test suffix automaton matching against a brute-force n-gram search."""

import os
import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from matchmart.llm.batches import lengths_to_offsets
from matchmart.llm.decontamination import (
    OverlapLimits,
    decontaminate,
    find_contamination,
)
from matchmart.llm.queries import benchmark_overlap, read_corpus_table
from matchmart.llm.suffix_automaton import UNKNOWN_TOKEN, SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force(texts, items, window=13):
    """Yield the word count, matched word count and matching benchmark item IDs for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[words[start : start + window]].add(str(item_id))
    lengths = set(map(len, item_ids_by_ngram))
    for words in map(words_of, texts):
        spans = [
            range(start, start + length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ]
        matches = {
            span: item_ids_by_ngram[words[span.start : span.stop]]
            for span in spans
            if words[span.start : span.stop] in item_ids_by_ngram
        }
        yield len(words), len(set().union(*matches)), sorted(
            set().union(*matches.values()) - {"None"}
        )


@pytest.mark.parametrize("automaton_bytes", [10**6, 150])
def test_overlapping_items_match_reference_on_small_alphabet(spark, automaton_bytes):
    rng = random.Random(5)

    def make_text(alphabet: str, min_words: int, max_words: int) -> str:
        return "".join(
            word + rng.choice(" ,\n_")
            for word in rng.choices(alphabet, k=rng.randint(min_words, max_words))
        )

    items = [(i % 25, make_text("abcé", 3, 12)) for i in range(30)] + [
        (40, None),
        (41, "?!"),
        (None, "one"),
    ]
    texts = [make_text("aAbcéÉz", 0, 60) for _ in range(400)] + EDGE_CASE_TEXTS
    docs_df = with_conflicting_columns(documents(spark, texts))
    limits = OverlapLimits(window=6, automaton_bytes=automaton_bytes)
    actual = find_contamination(
        docs_df.union(docs_df), table(spark, items + items, ITEMS_SCHEMA), limits
    ).collect()
    expected = list(brute_force(texts, items, window=6))
    assert len(actual) == 2 * len(texts)
    for row in actual:
        assert (row.n_words, row.n_hit, row.item_ids) == expected[row.doc_id]


@pytest.mark.parametrize("seed", range(20))
def test_longest_matches_are_exact_across_lanes(seed):
    rng = random.Random(seed)
    items = [
        bytes(rng.choices(range(3), k=rng.choice([0, 2, 9, 300]))) for _ in range(8)
    ] + [b"\2" * 150]
    suffixes = [
        item[rng.randrange(5) :] for item in rng.choices([*items, b"\xff" * 5], k=15)
    ]
    text = b"".join(suffixes)

    def to_token_ids(data: bytes) -> np.ndarray:
        return np.array(
            [UNKNOWN_TOKEN if byte == 0xFF else byte for byte in data], np.int64
        )

    automaton = SuffixAutomaton(
        to_token_ids(b"".join(items)),
        lengths_to_offsets(list(map(len, items))),
        window=13,
    )
    expected, start = [], 0
    for end in range(1, len(text) + 1):
        while not any(text[start:end] in item for item in items):
            start += 1
        expected.append(end - start)
    assert automaton.longest_matches(to_token_ids(text))[0].tolist() == expected


@pytest.mark.parametrize("automaton_bytes", [8_000_000, 400_000])
def test_scans_corpus_once_for_large_benchmark(
    spark, tmp_path, capsys, automaton_bytes
):
    items = [(item_id, random_text(item_id, 60)) for item_id in range(6000)]
    documents(spark, [items[5999][1], random_text(-9000, 60)]).write.parquet(
        f"{tmp_path}/documents"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = spark.read.parquet(f"{tmp_path}/documents").mapInArrow(
        count_rows, "doc_id bigint, text string"
    )
    result_df = find_contamination(
        docs_df,
        table(spark, items, ITEMS_SCHEMA),
        OverlapLimits(automaton_bytes=automaton_bytes),
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and plan.count("FileScan") == 1
    assert {row.doc_id: row.item_ids for row in result_df.collect()} == {
        0: ["5999"],
        1: [],
    }
    assert rows_read.value == 2


@pytest.mark.parametrize("automaton_bytes", [10**6, 400])
def test_automata_are_built_only_on_executors(spark, monkeypatch, automaton_bytes):
    driver_pid = os.getpid()
    original_init = SuffixAutomaton.__init__

    def guarded_init(*args):
        if os.getpid() == driver_pid:
            raise AssertionError("the calling process builds an automaton")
        original_init(*args)

    monkeypatch.setattr(SuffixAutomaton, "__init__", guarded_init)
    items = [(item_id, random_text(item_id, 20)) for item_id in range(8)]
    docs_df = documents(spark, [text for _, text in items])
    limits = OverlapLimits(automaton_bytes=automaton_bytes)
    actual = find_contamination(
        docs_df, table(spark, items, ITEMS_SCHEMA), limits
    ).collect()
    assert {row.doc_id: row.item_ids for row in actual} == {
        doc_id: [str(doc_id)] for doc_id in range(8)
    }


def test_coverage_threshold_drops_documents_and_length_threshold_redacts_spans(spark):
    item = random_text(1, 20)
    texts = [
        f"{random_text(2, 380)} {item}",
        f"😀 {random_text(3, 379)}, {item.upper()}! end",
        f"{random_text(4, 100)} tiny item",
        " ".join(item.split()[:12]),
        None,
        f"{random_text(5, 150_000)} {item}",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    items_df = table(spark, [(1, item), (2, "Tiny item")], ITEMS_SCHEMA)
    actual = index_by_id(find_contamination(docs_df, items_df))
    assert [actual[doc_id].contaminated for doc_id in range(6)] == [True] + [False] * 5
    assert [actual[doc_id].longest_match for doc_id in range(6)] == [
        20,
        20,
        2,
        0,
        0,
        20,
    ]
    cleaned_df = decontaminate(docs_df, items_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert {row.doc_id: row.text for row in cleaned_df.collect()} == {
        1: texts[1].replace(item.upper(), "[…]"),
        2: texts[2],
        3: texts[3],
        4: None,
        5: texts[5].removesuffix(item) + "[…]",
    }


@pytest.mark.parametrize("automaton_bytes", [10**6, 150])
def test_redaction_does_not_create_new_match(spark, automaton_bytes):
    head = random_text(1, 10)
    inner = random_text(2, 20)
    tail = random_text(3, 10)
    items = [(1, f"{head} {tail}"), (2, inner)]
    docs_df = documents(spark, [f"{random_text(4, 500)} {head} {inner} {tail}"])
    limits = OverlapLimits(automaton_bytes=automaton_bytes)
    [cleaned] = decontaminate(
        docs_df, table(spark, items, ITEMS_SCHEMA), limits
    ).collect()
    [(_, n_hit, _)] = brute_force([cleaned.text], items)
    assert n_hit == 0
    assert cleaned.text.startswith(
        f"{random_text(4, 500)} {head} "
    ) and cleaned.text.endswith(f" {tail}")


def test_redacts_full_item_shorter_than_window(spark):
    item = random_text(1, 7)
    prefix = random_text(2, 400)
    docs_df = documents(spark, [f"{prefix} {item}."])
    items_df = table(spark, [(1, item)], ITEMS_SCHEMA)
    assert decontaminate(docs_df, items_df).first().text == f"{prefix} […]."
    assert (
        decontaminate(docs_df, items_df, OverlapLimits(cut_words=8)).first().text
        == f"{prefix} {item}."
    )


def test_handles_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
    assert decontaminate(
        documents(spark, EDGE_CASE_TEXTS), table(spark, [], ITEMS_SCHEMA)
    ).count() == len(EDGE_CASE_TEXTS)


def test_sample_overlap_matches_reference(spark, sample):
    rows, items = (
        read_corpus_table(spark, sample, name).collect()
        for name in ("documents", "benchmark")
    )
    actual = index_by_id(benchmark_overlap(spark, sample))
    assert any(row.contaminated for row in actual.values())
    for row, (n_words, n_hit, item_ids) in zip(
        rows, brute_force([row.text for row in rows], items)
    ):
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        assert actual[row.doc_id][1:6] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0 and 20 * n_hit >= n_words,
        )
