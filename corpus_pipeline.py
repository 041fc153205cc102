"""From raw documents to training tokens: filter, deduplicate, decontaminate, mask secrets and encode.

Each stage takes the Spark session, the output of the previous stage, and the data directory, which also
contains the `labels` and `benchmark` tables. All but the last preserve the columns of `documents`.

Every stage processes texts without truncation, accepts nulls in any column and extra columns with any
name, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.bpe import round_trip
from matchmart.llm.decontamination import decontaminate
from matchmart.llm.quality_rules import filter_by_quality, train_quality_model
from matchmart.llm.queries import (
    default_vocabulary,
    read_corpus_table,
    summarize_tokens,
)
from matchmart.llm.secret_scan import mask_secrets
from matchmart.llm.simhash import drop_near_duplicates
from matchmart.runtime import materialize_as_table


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from `text`, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return filter_by_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the smallest id in each group.

    Null and blank texts count as duplicates of each other. If several rows share the smallest id, one is kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents, and strip benchmark passages from those with only a small overlap.

    Null and empty texts are kept, duplicates get the same result, and documents at the coverage limit are dropped.
    """
    return _update_char_counts(
        decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials. All rows are kept, including duplicates, and null and empty texts are unchanged."""
    return _update_char_counts(mask_secrets(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and digests for verifying the round trip.

    Null and empty texts have no tokens, and duplicate rows each produce an output row.
    """
    return summarize_tokens(round_trip(docs, default_vocabulary()))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", remove_benchmark_text),
    ("secret_scans", remove_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory.

    Empty input produces an empty result.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
