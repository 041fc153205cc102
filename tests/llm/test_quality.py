"""Test the quality rule statistics against a reference implementation, and both classifiers on held-out labels."""

import random
import re
import zlib
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from matchmart.llm import quality_neighbours
from matchmart.llm.labels import sample_labelled_documents
from matchmart.llm.logistic import calibrate
from matchmart.llm.quality_neighbours import score_by_neighbours, train_neighbour_model
from matchmart.llm.quality_rules import (
    evaluate_quality,
    filter_by_quality,
    train_quality_model,
)
from matchmart.llm.queries import quality_scores, quality_verdicts, read_corpus_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
# Fibonacci hashing multiplier.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def reference_features(text: str | None, bits: int) -> list[list[int]]:
    """Return the hash buckets of words, word bigrams, character bigrams and character trigrams, one n-gram at a time."""
    word_hashes = list(map(xxh3_64_intdigest, (text or "").encode().split()))
    hash_groups = [
        word_hashes,
        [
            word * HASH_MULTIPLIER + next_word
            for word, next_word in zip(word_hashes, [*word_hashes[1:], 0])
        ],
    ]
    for size in (2, 3):
        code_points = list(map(ord, " " * (size - 1) + (text or "") + " " * (size - 1)))
        ngrams = zip(*(code_points[shift:] for shift in range(size)))
        hash_groups.append(
            [
                reduce(
                    lambda acc, code_point: acc * HASH_MULTIPLIER + code_point,
                    ngram,
                    size,
                )
                for ngram in ngrams
            ]
        )
    return [
        [ngram_hash * HASH_MULTIPLIER % 2**64 >> 64 - bits for ngram_hash in hashes]
        for hashes in hash_groups
    ]


def reference_text_stats(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 100 * repeated_words > 50 * len(words)
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_words,
        failed,
    )


def test_text_stats_for_edge_cases_without_training_labels(spark):
    rng = random.Random(2)
    alphabet = [*"abÉ#<😀", " ", " ", "\n", "\r\n", "\xa0"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(300))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        random_text(1, 49),
        random_text(1, 50),
        f"{random_text(2, 15)} {random_text(3, 30)} {random_text(2, 15)}",
        random_text(4, 150_000),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    model = train_quality_model(docs_df, table(spark, [], LABELS_SCHEMA))
    actual = evaluate_quality(docs_df.union(docs_df), model).collect()
    assert len(actual) == 2 * len(texts)
    for row in actual:
        assert row[1:] == (
            *reference_text_stats(texts[row.doc_id]),
            not row.base_failed,
            0.5,
        )
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and set(index_by_id(filtered_df)) == {
        row.doc_id for row in actual if row.kept
    }
    assert evaluate_quality(documents(spark, []), model).isEmpty()


def test_logistic_regression_is_accurate_and_calibrated_on_held_out_labels(
    spark, large_sample
):
    docs_df, labels_df = (
        read_corpus_table(spark, large_sample, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs_df, labels_df.where("doc_id < 2500"))
    predictions = (
        evaluate_quality(docs_df, model)
        .join(labels_df, "doc_id")
        .where("doc_id >= 2500 AND NOT base_failed")
        .toPandas()
    )
    assert (predictions.kept == predictions.quality).mean() > 0.99
    assert ((predictions.probability - predictions.quality) ** 2).mean() < 0.01


def test_probabilities_match_reference(spark, sample):
    docs_df, labels_df = (
        read_corpus_table(spark, sample, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs_df, labels_df)
    texts = [*EDGE_CASE_TEXTS, *(row.text for row in docs_df.take(150))]
    for row in evaluate_quality(documents(spark, texts), model).collect():
        feature_groups = filter(None, reference_features(texts[row.doc_id], 16))
        log_odds = model.bias + sum(
            model.weights[buckets].mean() for buckets in feature_groups
        )
        assert row.probability == pytest.approx(
            (1 + np.tanh(log_odds / 2)) / 2, abs=1e-9
        )


def test_calibration_corrects_overconfident_log_odds():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(size=(20_000, 1))
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-log_odds[:, 0]))).astype(int)
    assert calibrate(4 * log_odds + 2, labels) == pytest.approx((0.25, -0.5), abs=0.05)


def test_sample_text_stats_match_reference(spark, sample):
    actual = index_by_id(quality_verdicts(spark, sample))
    for row in read_corpus_table(spark, sample, "documents").collect():
        assert actual[row.doc_id][1:7] == reference_text_stats(row.text)


def test_training_sample_is_bounded_and_resolves_conflicts(spark):
    docs_df = table(
        spark,
        [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")],
        "doc_id bigint, text string",
    )
    labels_df = table(
        spark,
        [(1, 0), (1, 0), (1, 1), (2, 0), (2, 1), (3, None), (4, 1), (None, 1)],
        LABELS_SCHEMA,
    )
    assert sorted(
        sample_labelled_documents(docs_df, labels_df, "quality", 9).collect()
    ) == [(1, 0, "b"), (2, 1, "")]
    assert sample_labelled_documents(docs_df, labels_df, "quality", 1).count() == 1


def test_blockwise_knn_matches_full_sort(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(130, 5))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = vectors[:30]
    vectors = np.vstack([vectors[30:], vectors[30:60]])
    labels = rng.integers(2, size=len(vectors)).astype(float)
    monkeypatch.setattr(quality_neighbours, "_BLOCK_VECTORS", 16)
    for similarities, score in zip(
        (queries @ vectors.T).round(12),
        quality_neighbours.predict_knn(queries, vectors, labels, 7),
    ):
        is_neighbour = similarities >= sorted(similarities)[-7]
        assert score == pytest.approx(
            np.average(labels[is_neighbour], weights=similarities[is_neighbour]),
            abs=1e-5,
        )


def test_scores_with_duplicate_rows_match_reference(spark, tmp_path):
    """With fewer labelled texts than dimensions, they span the whole latent space, so the reference needs no truncation."""
    texts = [
        random_text(seed, 20 + seed) + " buy it now" * (seed % 4) for seed in range(45)
    ] + EDGE_CASE_TEXTS
    rows = [*enumerate(texts), *[(1, texts[1])] * 20]
    labels = [(n, int(n % 4 < 2)) for n in range(45)]
    table(spark, rows, "doc_id bigint, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table(spark, labels, LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")

    def count_terms(text: str | None) -> np.ndarray:
        words, _, char_bigrams, _ = reference_features(text, 12)
        return np.array(
            [
                reference_text_stats(text)[4],
                *np.bincount(words + char_bigrams, minlength=4096)[1:],
            ]
        ) * bool(words)

    counts = np.array([count_terms(text) for _, text in rows])
    tfidf = counts * (np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))) + 1)
    train_ids, train_labels = np.array(
        [label for label in labels if zlib.crc32(str(label[0]).encode()) % 3 != 1]
    ).T
    latent = tfidf @ np.linalg.qr(tfidf[train_ids].T)[0]
    latent /= np.linalg.norm(latent, axis=1, keepdims=True).clip(1e-9)
    expected = []
    for (doc_id, _), similarities in zip(rows, latent @ latent[train_ids].T):
        neighbours = np.argsort(similarities)[-7:]
        score = (
            np.average(train_labels[neighbours], weights=similarities[neighbours])
            if similarities.any()
            else (train_labels.sum() + 1) / (len(train_labels) + 2)
        )
        expected.append((doc_id, float(score), int(score >= 0.5)))
    assert_rows_equal(
        quality_scores(spark, str(tmp_path)).drop("held_out"), expected, tolerance=1e-5
    )


def test_knn_predicts_held_out_labels(spark, large_sample):
    labels_df = read_corpus_table(spark, large_sample, "labels")
    scores = quality_scores(spark, large_sample).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scores
                    if row.held_out and row.quality == label
                ]
            )
            > 0.95
        )


def test_held_out_labels_do_not_leak_into_scores(spark, sample, tmp_path):
    read_corpus_table(spark, sample, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_quality = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    read_corpus_table(spark, sample, "labels").withColumn(
        "quality", flipped_quality
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert index_by_id(quality_scores(spark, str(tmp_path))) == index_by_id(
        quality_scores(spark, sample)
    )


@pytest.mark.parametrize(
    ("labels", "prior"), [([], 0.5), ([(0, 1), (3, 0), (5, 1)], 0.6)]
)
def test_knn_scores_edge_case_texts(spark, labels, prior):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, random_text(1, 150_000)])
    )
    actual = index_by_id(
        score_by_neighbours(
            docs_df, train_neighbour_model(docs_df, table(spark, labels, LABELS_SCHEMA))
        )
    )
    assert len(actual) == 8
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in actual.values()
    )
    assert (
        actual[0].score == actual[1].score == actual[2].score == prior
        and actual[5].score == actual[6].score
    )


def test_knn_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert score_by_neighbours(
        docs_df, train_neighbour_model(docs_df, table(spark, [], LABELS_SCHEMA))
    ).isEmpty()
