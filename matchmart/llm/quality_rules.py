"""Quality filtering using fixed rules and a calibrated logistic regression on hashed n-grams.

The model is fitted on a bounded sample. Metrics and scores for all documents are then computed in
one pass over Arrow batches, without a shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.batches import (
    WHITE_SPACE,
    Words,
    compute_text_metrics,
    segment_sums,
    split_words,
)
from matchmart.llm.labels import sample_labelled_documents
from matchmart.llm.logistic import calibrate, fit_logistic, logits, build_sparse_blocks
from matchmart.llm.ngrams import NGrams, bigrams, character_ngrams, word_unigrams
from matchmart.runtime import materialize_as_table

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_FEATURE_BITS = 16
_L2_PENALTY = 1e-6
_CALIBRATION_STRIDE = 5
_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATION = bytes(range(0x80, 0xC0))


class QualityLimits(NamedTuple):
    """Quality filter thresholds. A document must meet all three to be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def _extract_ngrams(texts: list[bytes], words: Words) -> Iterator[NGrams]:
    yield (unigrams := word_unigrams(words))
    yield bigrams(unigrams)
    yield from (character_ngrams(texts, length) for length in (2, 3))


class QualityModel(NamedTuple):
    """Logistic regression that predicts good quality from n-gram frequencies, normalized per n-gram type."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: list[bytes], words: Words) -> np.ndarray:
        scores = np.full(len(texts), self.bias)
        for ngrams in _extract_ngrams(texts, words):
            weight_sums = segment_sums(
                self.weights[ngrams.buckets(_FEATURE_BITS)], ngrams.offsets, np.float64
            )
            scores += weight_sums / np.maximum(ngrams.counts, 1)
        return np.exp(-np.logaddexp(0, -scores))


def _pack_features(texts: list[bytes]) -> tuple[list[bytes], list[bytes]]:
    """Serialize each text's sparse feature indices and relative frequencies.

    A text has at most `2 ** _FEATURE_BITS` features, regardless of its length.
    """
    groups = list(_extract_ngrams(texts, split_words(texts)))
    cells, inverse = np.unique(
        np.concatenate([ngrams.cells(_FEATURE_BITS) for ngrams in groups]),
        return_inverse=True,
    )
    weights = np.concatenate(
        [
            np.repeat(1 / np.maximum(ngrams.counts, 1), ngrams.counts)
            for ngrams in groups
        ]
    )
    split_points = np.searchsorted(cells, np.arange(1, len(texts)) << _FEATURE_BITS)
    indices = cells.astype(np.uint16)
    frequencies = np.bincount(inverse, weights).astype(np.float32)
    return tuple(
        [part.tobytes() for part in np.split(values, split_points)]
        for values in (indices, frequencies)
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = 2500,
) -> QualityModel:
    """Fit on 80% of at most `max_training_rows` labelled documents and calibrate on the remaining 20%.

    If the training split is missing either class, the model predicts the smoothed fraction of positive
    labels for every text, which is 0.5 if there are no labels.
    """
    sample = sample_labelled_documents(documents, labels, label_col, max_training_rows)
    features = compute_text_metrics(
        "text", _pack_features, features=pa.binary(), shares=pa.binary()
    )
    features_df = materialize_as_table(
        sample.select(F.xxhash64("doc_id").alias("order"), "label", features)
    )
    examples = sorted(features_df.toLocalIterator(), key=lambda row: row["order"])
    rows = [
        (
            np.frombuffer(row["features"], np.uint16),
            np.frombuffer(row["shares"], np.float32),
        )
        for row in examples
    ]
    y = np.array([row["label"] for row in examples], int)
    num_holdout = len(rows) // _CALIBRATION_STRIDE
    num_features = 1 << _FEATURE_BITS
    if len(set(y[num_holdout:])) < 2:
        return QualityModel(
            np.zeros(num_features),
            float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))),
        )
    weights, bias = fit_logistic(
        build_sparse_blocks(rows[num_holdout:]),
        y[num_holdout:],
        2,
        num_features,
        _L2_PENALTY,
    )
    scale, shift = calibrate(
        logits(build_sparse_blocks(rows[:num_holdout]), weights, bias), y[:num_holdout]
    )
    return QualityModel(weights[0] * scale, float(bias[0]) * scale + shift)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _quality_metrics(model: QualityModel) -> Column:
    def compute_metrics(texts: list[bytes]) -> tuple:
        words = split_words(texts)
        return (
            words.counts,
            [
                len(text.translate(None, WHITE_SPACE + _UTF8_CONTINUATION))
                for text in texts
            ],
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
            list(map(_count_duplicate_lines, texts)),
            segment_sums(words.in_repeated_triples(), words.offsets),
            model.probabilities(texts, words),
        )

    return compute_text_metrics(
        "text",
        compute_metrics,
        **dict.fromkeys(COUNT_COLUMNS, pa.int64()),
        probability=pa.float64(),
    )


def _quality_flags(limits: QualityLimits) -> tuple[Column, Column]:
    num_words = F.col("n_words")
    fails_rules = (num_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * num_words
    )
    return fails_rules, ~fails_rules & (F.col("probability") >= limits.min_probability)


def evaluate_quality(
    documents: DataFrame, model: QualityModel, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Compute quality metrics and flags for each row, including duplicates. Words are split on ASCII whitespace.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (any of `#*$%&|<>`).
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in a word trigram that occurs at least twice.
    - `base_failed`: too few words or too many repeated words. Null and empty texts have zero counts and fail.
    - `kept`: passes the rules, and the model's `probability` is at or above the threshold.

    Texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    fails_rules, passes_filter = _quality_flags(limits)
    metrics_df = documents.select("doc_id", _quality_metrics(model))
    return metrics_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        fails_rules.alias("base_failed"),
        passes_filter.alias("kept"),
        "probability",
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, preserving all input columns regardless of name.

    Null and empty texts are dropped, long texts are not truncated, and thresholds are inclusive. Duplicate rows
    get the same result, and empty input returns no rows.
    """
    _, passes_filter = _quality_flags(limits)
    return (
        documents.select(F.struct("*").alias("row"), _quality_metrics(model))
        .where(passes_filter)
        .select("row.*")
    )
