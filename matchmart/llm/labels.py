"""Size-limited sampling of labelled documents for training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.batches import text_or_empty
from matchmart.operators.skew import broadcast_if_small


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` (0 or 1) for at most `max_rows` labelled documents.

    The IDs with the lowest hashes are selected, so the sample is independent of partitioning and row
    order. Null IDs and labels are ignored. Duplicate labels for an ID are resolved by majority vote
    (1 on a tie), and duplicate texts by taking the maximum. Null text is treated as an empty string.
    """
    labels_by_doc = labels.where(F.col(label_col).isNotNull()).groupBy("doc_id")
    majority_labels = labels_by_doc.agg(
        (F.avg(F.col(label_col).cast("int")) >= 0.5).cast("int").alias("label")
    )
    matched_labels = majority_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = documents.select("doc_id", text_or_empty("text").alias("text"))
    labelled_texts = texts.join(broadcast_if_small(sampled_labels, max_rows), "doc_id")
    return labelled_texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
