"""Score document quality by k-nearest-neighbour voting in a latent semantic space.

Texts are converted to hashed TF-IDF vectors, with document frequencies computed over the whole corpus.
A truncated SVD of the labelled sample, computed by subspace iteration on the executors, reduces their
dimensionality. The sample vectors are broadcast and every document is compared with all of them by
blockwise matrix multiplication, so the search is exact and needs no shuffle.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.batches import (
    matrix_sum,
    compute_text_metrics,
    split_words,
    batch_texts,
    encode_utf8,
)
from matchmart.llm.labels import sample_labelled_documents
from matchmart.llm.ngrams import character_ngrams, word_unigrams
from matchmart.runtime import materialize

_TERM_BITS = 12
_TERMS = 1 << _TERM_BITS
_ITERATIONS = 3
_SAMPLE_ROWS_PER_TASK = 2000
_BLOCK_VECTORS = 4096
# Similarities within this tolerance are tied, so floating-point error cannot break ties between identical texts.
_TIE = 1e-9
# Weight of the class prior in every score. It only matters when a document has no similar neighbours.
_PRIOR_WEIGHT = 1e-6


class NeighbourModel(NamedTuple):
    """Fitted k-nearest-neighbour quality model.

    `vectors` and `labels` have one row per labelled document; `idf` and `basis` have one per hashed term.
    """

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _term_counts(texts: list[bytes]) -> np.ndarray:
    """Build a hashed document-term matrix of words, character bigrams and one shared repetition feature.

    Without the shared feature, two texts that repeat different phrases would have nothing in common.
    """
    words = split_words(texts)
    cells = np.concatenate(
        [
            ngrams.cells(_TERM_BITS)
            for ngrams in (word_unigrams(words), character_ngrams(texts, 2))
        ]
    )
    counts = np.bincount(cells, minlength=len(texts) * _TERMS).reshape(
        len(texts), _TERMS
    )
    counts[:, 0] = np.bincount(
        words.text_numbers[words.in_repeated_triples()], minlength=len(texts)
    )
    counts[words.counts == 0] = 0
    return counts


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix / np.where(norms > 0, norms, 1)


def _latent_vectors(
    texts: list[bytes], idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    return _normalize_rows((_term_counts(texts) * idf) @ basis)


def _sum_over_texts(
    documents: DataFrame, part: Callable[[list[bytes]], np.ndarray], width: int
) -> np.ndarray:
    """Apply `part` to each batch of texts and sum the resulting (terms, `width`) matrices."""
    return matrix_sum(
        documents.select(encode_utf8("text")),
        lambda batch: map(part, batch_texts(batch[0])),
        _TERMS,
        width,
    )


def _compute_idf(documents: DataFrame) -> np.ndarray:
    def count_documents(texts: list[bytes]) -> np.ndarray:
        return np.column_stack(
            [np.count_nonzero(_term_counts(texts), axis=0), np.full(_TERMS, len(texts))]
        )

    doc_freq, num_docs = _sum_over_texts(documents, count_documents, 2).T
    return np.log((1 + num_docs) / (1 + doc_freq)) + 1


def _covariance_product(
    basis: np.ndarray, idf: np.ndarray, texts: list[bytes]
) -> np.ndarray:
    tfidf = _normalize_rows(_term_counts(texts) * idf)
    return tfidf.T @ (tfidf @ basis)


def _fit_latent_basis(
    sample: DataFrame, idf: np.ndarray, dimensions: int
) -> np.ndarray:
    """Fit an orthonormal basis of the sample's leading singular vectors. Columns beyond its rank are zero."""
    basis = np.random.default_rng(0).standard_normal((_TERMS, dimensions))
    for _ in range(_ITERATIONS):
        product = _sum_over_texts(
            sample, partial(_covariance_product, basis, idf), dimensions
        )
        singular_vectors, singular_values, _ = np.linalg.svd(
            product, full_matrices=False
        )
        basis = singular_vectors * (singular_values > singular_values[0] * 1e-10)
    return basis


def train_neighbour_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_labelled_rows: int = 10_000,
    dimensions: int = 48,
) -> NeighbourModel:
    """Embed at most `max_labelled_rows` labelled documents. The limit bounds the broadcast size (5.5 MB by default)."""
    idf = _compute_idf(documents)
    # Each task returns a full matrix, so scale the task count with the sample size rather than the corpus size.
    num_tasks = -(-max_labelled_rows // _SAMPLE_ROWS_PER_TASK)
    sample = materialize(
        sample_labelled_documents(
            documents, labels, label_col, max_labelled_rows
        ).repartition(num_tasks)
    )
    basis = _fit_latent_basis(sample, idf, dimensions)

    def embed(texts: list[bytes]) -> list:
        return [list(_latent_vectors(texts, idf, basis))]

    vector_col = compute_text_metrics("text", embed, vector=pa.list_(pa.float64()))
    embedded = sample.select("doc_id", "label", vector_col).toArrow().sort_by("doc_id")
    vectors = (
        embedded["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    return NeighbourModel(
        idf, basis, vectors, embedded["label"].to_numpy().astype(float)
    )


def predict_knn(
    queries: np.ndarray, vectors: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Return the mean label of each query's `k` nearest neighbours, weighted by cosine similarity."""
    top_k = np.zeros((len(queries), k))
    candidates = [(np.empty(0, int), np.empty(0), np.empty(0))]
    for start in range(0, len(vectors), _BLOCK_VECTORS):
        similarities = queries @ vectors[start : start + _BLOCK_VECTORS].T
        top_k = np.partition(np.hstack([top_k, similarities]), -k)[:, -k:]
        rows, columns = np.nonzero(similarities > np.maximum(top_k[:, :1] - _TIE, _TIE))
        candidates.append((rows, similarities[rows, columns], labels[start + columns]))
    rows, similarities, votes = map(np.concatenate, zip(*candidates))
    weights = similarities * (similarities > top_k[rows, 0] - _TIE)
    prior = (labels.sum() + 1) / (len(labels) + 2)
    positive_weight, total_weight = (
        np.bincount(rows, values, len(queries)) for values in (weights * votes, weights)
    )
    return (positive_weight + prior * _PRIOR_WEIGHT) / (total_weight + _PRIOR_WEIGHT)


def score_by_neighbours(
    documents: DataFrame, model: NeighbourModel, k: int = 7
) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and `predicted` (1 if score >= 0.5) for each row, including duplicates.

    The score depends only on the text; other columns are ignored. All vectors tied with the k-th
    neighbour vote, and those without a positive cosine similarity are excluded. A null or empty text has
    no neighbours and gets the smoothed fraction of positive labels, which is 0.5 if there are no labels.
    Long texts are not truncated, and empty input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: list[bytes]) -> list:
        idf, basis, vectors, labels = broadcast_model.value
        return [
            predict_knn(_latent_vectors(texts, idf, basis), vectors, labels, k).round(9)
        ]

    scores = documents.select(
        "doc_id", compute_text_metrics("text", score_batch, score=pa.float64())
    )
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
