"""Queries that run each corpus operator on a full table, replacing large outputs with digests.

The data directory holds these Parquet tables: `documents` (doc_id, text, source), `pages` (page_id, url, html),
`labels` (doc_id, quality), `benchmark` (item_id, text) and `embeddings` (vec_id, embedding). Each query requires
only the tables it reads.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm import whitening
from matchmart.llm.batches import encode_utf8
from matchmart.llm.bpe import round_trip
from matchmart.llm.decontamination import find_contamination
from matchmart.llm.license_scan import (
    sample_background_paragraphs,
    scan_licenses,
    train_license_model,
)
from matchmart.llm.main_text import extract_main_text
from matchmart.llm.merkle import Manifest, proof_siblings, write_manifest
from matchmart.llm.quality_neighbours import score_by_neighbours, train_neighbour_model
from matchmart.llm.quality_rules import evaluate_quality, train_quality_model
from matchmart.llm.secret_scan import SECRET_RULES, find_secrets
from matchmart.llm.sharding import assign_shards
from matchmart.llm.simhash import find_near_duplicate_groups
from matchmart.llm.url_filter import (
    build_example_table,
    classify_urls,
    build_rule_table,
    train_url_model,
)
from matchmart.llm.vocabulary import Vocabulary, load_vocabulary
from matchmart.llm.warc import index_pages, read_warc, write_warc
from matchmart.runtime import materialize_as_table, new_scratch_folder
from matchmart.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """The vocabulary `byte_bpe_50k.json` in `tokenizer_dir`, or in the folder that `TOKENIZER_DIR` names."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts of likely live secrets and widely copied examples.

    Each document is treated as a repository, with its `source` as the owner. A base rule's span covers the
    full match, so an assignment's span runs from its keyword to the end of its value.
    """

    def count_findings(field: str, value: str) -> Column:
        return (
            F.size(F.filter("findings", lambda finding: finding[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    def build_span(finding: Column) -> Column:
        start = F.when(finding["base"], finding["match_start"]).otherwise(
            finding["start"]
        )
        rank = F.array_position(
            F.lit([rule.kind for rule in SECRET_RULES]), finding["kind"]
        )
        text = F.concat_ws(":", finding["kind"], start, finding["end"])
        return F.struct(start.alias("start"), rank.alias("rank"), text.alias("text"))

    def format_spans(findings: Column | str) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, build_span))["text"], ","
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings("kind", rule.kind) for rule in SECRET_RULES if rule.base),
        F.sha2(
            format_spans(F.filter("findings", lambda finding: finding["base"])), 256
        ).alias("base_sha256"),
        format_spans("findings").alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
        F.array_max("findings.n_owners").alias("max_owners"),
        F.array_max("findings.n_repositories").alias("max_repositories"),
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence family that each document declares, with supporting evidence."""
    documents = read_corpus_table(spark, data_dir, "documents")
    licenses = scan_licenses(
        documents, train_license_model(sample_background_paragraphs(documents))
    )
    return licenses.withColumn("families", F.array_join("families", ","))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its host's boilerplate."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select(
        *texts.columns[:3],
        F.length("text").cast("bigint").alias("n_chars"),
        *texts.columns[3:],
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in `archive_dir` or a scratch directory, then read them back and index them."""
    output_dir = archive_dir or new_scratch_folder(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return index_pages(read_warc(spark, output_dir, strict=True)).drop("path", "offset")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to contiguous shards of nearly equal byte size, counting one separator byte per document.

    The sharding strategy (`law`) is `bytes`. Boundaries are recomputed when the shard count changes, so
    `grown_shard` is always null.
    """
    sizes_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(encode_utf8("text")).cast("bigint") + 1).alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
    )
    return assign_shards(sizes_df, F.col("size"), ["doc_id"], shards).select(
        *sizes_df.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def summarize_tokens(encoded: DataFrame) -> DataFrame:
    """Add token counts to the output of `round_trip` and replace the decoded text with its digest."""
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token IDs and decoded text."""
    encoded = round_trip(
        read_corpus_table(spark, data_dir, "documents"),
        default_vocabulary(tokenizer_dir),
    )
    return summarize_tokens(encoded).drop("token_ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, calibrated probability of good quality, and filter decision."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return evaluate_quality(
        documents,
        train_quality_model(documents, read_corpus_table(spark, data_dir, "labels")),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination, with a count and digest of the matching item IDs."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality by nearest-neighbour voting.

    A third of the documents are marked `held_out`, and their labels are excluded from training.
    """
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_neighbour_model(
        documents, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return score_by_neighbours(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def summarize_proofs(verified: DataFrame) -> DataFrame:
    """Replace each proof in the output of `Manifest.verify` with a digest of its sibling hashes."""
    digest = F.sha2(F.array_join(proof_siblings(F.col("proof")), ""), 256).alias(
        "proof_sha256"
    )
    return verified.select(
        "doc_id", "leaf", "subroot", "root", digest, "folded_root", "verified"
    )


def manifest_proofs(
    spark: SparkSession,
    data_dir: str,
    manifest_dir: str | None = None,
    copy_dir: str | None = None,
) -> DataFrame:
    """Write a Merkle manifest of the documents, then verify them (or the copy in `copy_dir`) against it."""
    output_dir = manifest_dir or new_scratch_folder(spark, "manifest")
    manifest = write_manifest(
        read_corpus_table(spark, data_dir, "documents"), output_dir
    )
    return summarize_proofs(
        manifest.verify(read_corpus_table(spark, copy_dir or data_dir, "documents"))
    )


def manifest_differences(
    spark: SparkSession, data_dir: str, manifest_dir: str
) -> DataFrame:
    """Return the documents removed, changed, duplicated or added since the manifest in `manifest_dir` was written."""
    return Manifest(spark, manifest_dir).differences(
        read_corpus_table(spark, data_dir, "documents")
    )


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    components: int = 4,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each finite embedding's whitened coordinate on each leading component, with the whitening error.

    Vectors are rounded down to multiples of 1/256 and deduplicated before fitting, so duplicates do not bias the
    components. Duplicate input rows still appear in the output. Null vectors and those with a null or non-finite
    element are dropped, and empty input returns no rows. `whitened` is 0 for zero-variance components.
    `deviation` grows with the squared count and is null on 64-bit overflow; `wide_deviation` holds up to 38 digits.
    The model is saved to `model_dir`, if given.
    """
    finite_df = read_corpus_table(spark, data_dir, "embeddings").where(
        whitening.is_finite(F.col("embedding"))
    )
    quantized_df = finite_df.select(
        "vec_id", whitening.quantize(F.col("embedding")).alias("vector")
    )
    distinct_df = materialize_as_table(quantized_df.select("vector").distinct())
    model = whitening.fit_whitening(distinct_df, "vector", components)
    if model_dir:
        whitening.write_whitening(spark, model, model_dir)
    deviation, wide_deviation = (
        whitening.scaled_squared_distance(F.col("vector"), model, dtype)
        for dtype in ("bigint", "decimal(38,0)")
    )
    projected_df = whitening.whiten(quantized_df, "vector", model).select(
        "*", F.explode(F.array(deviation)).alias("deviation")
    )
    projected_df = projected_df.withColumn(
        "wide_deviation", F.coalesce("deviation", wide_deviation)
    )
    return projected_df.select(
        "vec_id", "deviation", "wide_deviation", F.posexplode("whitened")
    ).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.count).cast("bigint").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("pos")]
        .alias("explained"),
        F.lit(whitening.compute_whitening_error(distinct_df, "vector", model)).alias(
            "identity_error"
        ),
        "wide_deviation",
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    labels: str | None = None,
    rules: str | None = None,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using a matching rule or falling back to a classifier.

    `labels` (url, blocked) and `rules` (host, path, verdict) are Parquet paths that override the built-in tables.
    """
    model = train_url_model(
        spark.read.parquet(labels) if labels else build_example_table(spark)
    )
    rules_df = spark.read.parquet(rules) if rules else build_rule_table(spark)
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), model, rules_df)
