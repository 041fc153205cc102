"""Paragraph-level detection of the licences declared in documents.

Logistic regressions on word unigrams and bigrams predict which licence families a paragraph refers to, and whether
it belongs to the unknown class (it grants no licence, though it may mention some). The grant probability is
calibrated on held-out wordings. A prediction is confirmed only if the paragraph also matches a template: a title
or grant containing the family's name, or a known passage.

The model is sparse: its vocabulary contains only n-grams from the training notices and mentions. Corpus n-grams are
looked up in a broadcast table, so only matches are shuffled. Scoring uses only built-in Spark functions.
"""

import json
import re
from collections.abc import Sequence
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.llm.batches import text_or_empty
from matchmart.llm.license_citations import (
    NEGATED_CLAUSE_PATTERN,
    FAMILY_BY_NAME,
    TITLE,
    strip_negated_clauses,
    extract_citations,
)
from matchmart.llm.license_notices import (
    PROPRIETARY,
    UNKNOWN,
    Example,
    labelled_notices,
    names,
    passages,
)
from matchmart.llm.logistic import calibrate, fit_logistic, logits, build_sparse_blocks
from matchmart.operators.membership import split_by_membership
from matchmart.operators.reshape import with_column_evaluated_once
from matchmart.runtime import materialize_as_table

# Split paragraphs at blank lines and at line breaks that follow a sentence end. Wrapped lines stay together.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|[ \t\r]*\n)"
# Matches the phrase that a licence's legal text uses to refer to itself.
_SELF_REFERENCE_PATTERN = r"(?i)this\s+licen[sc]e\b"
# Prepended to every paragraph so that a leading licence name produces a distinct bigram.
_START_TOKEN = "paragraphstart"
# N-grams made up entirely of these words carry no licence signal and are dropped.
_STOP_WORDS = {
    _START_TOKEN,
    *"a an and are as at be by for from in is it of on or that the this to was with".split(),
}
_STOP_WORDS |= set("i we you they my our your their has have".split())
_FAMILY_PENALTY, _GRANT_PENALTY = 1e-6, 1e-4
_CALIBRATION_FOLDS = 5
_PARAGRAPH_KEYS = ["document", "paragraph_no"]


class LicenseThresholds(NamedTuple):
    """Minimum probability to predict a family, and minimum fraction of a passage's n-grams needed to confirm it."""

    min_probability: float = 0.5
    min_similarity: float = 0.75


class LicenseModel(NamedTuple):
    """Log-odds coefficients. `weights` has one column per n-gram, one row per family and a final row for grants."""

    families: list[str]
    grams: list[str]
    weights: np.ndarray
    bias: np.ndarray


def grams_of(paragraph: str) -> set[str]:
    """Return the n-grams of a training example or template, tokenized the same way as in `_match_known_ngrams`."""
    words = re.findall(
        r"[^\W_]+",
        re.sub(
            NEGATED_CLAUSE_PATTERN,
            " not ",
            f"{_START_TOKEN} {paragraph.lower()}".replace("licenc", "licens"),
        ),
    )
    ngrams = [*zip(words), *pairwise(words)]
    return {" ".join(ngram) for ngram in ngrams if not _STOP_WORDS.issuperset(ngram)}


def _with_document_key(documents: DataFrame) -> DataFrame:
    """Return `text` with a non-null `document` key that distinguishes different texts with the same id."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    return documents.select(key.alias("document"), text_or_empty("text").alias("text"))


def _split_paragraphs(keyed_docs: DataFrame) -> DataFrame:
    return keyed_docs.select(
        "document",
        F.posexplode(F.split("text", _PARAGRAPH_BREAK)).alias(
            "paragraph_no", "paragraph"
        ),
    )


def sample_background_paragraphs(
    documents: DataFrame, max_rows: int = 1000
) -> list[Example]:
    """Sample up to `max_rows` whole paragraphs that resemble no template, as examples of the unknown class."""
    fraction = min(1.0, max_rows / max(documents.count(), 1))
    candidates = _split_paragraphs(
        _with_document_key(
            documents.where(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= fraction)
        )
    )
    sample = (
        candidates.select("paragraph")
        .distinct()
        .orderBy(F.xxhash64("paragraph"))
        .limit(max_rows)
        .collect()
    )
    template_ngrams = [grams_of(text) for text, _ in [*names(), *passages()]]

    def resembles_notice(ngrams: set[str]) -> bool:
        return any(
            2 * len(ngrams & template) > len(template) for template in template_ngrams
        )

    return [
        Example(text, wording=text)
        for (text,) in sample
        if not resembles_notice(grams_of(text))
    ]


def _fit(
    features: np.ndarray, labels: np.ndarray, num_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    return fit_logistic(
        build_sparse_blocks(features, len(features)),
        labels.astype(int),
        2,
        num_features,
        penalty,
    )


def _fit_grants(
    examples: Sequence[Example], features: np.ndarray, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the grant-versus-mention classifier, calibrated by cross-validation with folds grouped by wording."""
    labels = np.array([example.grants for example in examples], int)
    scores = np.zeros((len(examples), 1))
    wordings = dict.fromkeys(example.wording for example in examples if example.wording)
    fold_by_wording = {
        wording: index % _CALIBRATION_FOLDS for index, wording in enumerate(wordings)
    }
    folds = np.array([fold_by_wording.get(example.wording, -1) for example in examples])
    for held_out in (folds == fold for fold in range(_CALIBRATION_FOLDS)):
        fold_params = _fit(
            features[~held_out], labels[~held_out], num_features, _GRANT_PENALTY
        )
        scores[held_out] = logits(build_sparse_blocks(features[held_out]), *fold_params)
    scale, shift = calibrate(scores[folds >= 0], labels[folds >= 0])
    weights, bias = _fit(features, labels, num_features, _GRANT_PENALTY)
    return weights * scale, bias * scale + shift


def train_license_model(extra_examples: Sequence[Example] = ()) -> LicenseModel:
    """Train the model on the built-in examples plus `extra_examples`."""
    built_in = labelled_notices()
    examples = [*built_in, *extra_examples]
    families = sorted({family for example in examples for family in example.families})
    vocabulary_examples = [
        *built_in,
        *(example for example in extra_examples if example.families),
    ]
    ngrams = sorted(
        set().union(*(grams_of(example.text) for example in vocabulary_examples))
    )
    ngram_ids = {ngram: index for index, ngram in enumerate(ngrams)}
    feature_indices = [
        sorted(map(ngram_ids.get, grams_of(example.text) & ngram_ids.keys()))
        for example in examples
    ]
    features = np.fromiter(
        (
            (np.array(indices, int), np.ones(len(indices)))
            for indices in feature_indices
        ),
        object,
    )
    family_labels = (
        np.array([family in example.families for example in examples])
        for family in families
    )
    family_params = [
        _fit(features, labels, len(ngrams), _FAMILY_PENALTY) for labels in family_labels
    ]
    has_family = [bool(example.families) for example in examples]
    weights, biases = zip(
        *family_params,
        _fit_grants(
            list(compress(examples, has_family)), features[has_family], len(ngrams)
        ),
    )
    return LicenseModel(families, ngrams, np.vstack(weights), np.concatenate(biases))


def _broadcast_model_table(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Build a broadcast table of model data in the JVM. Its size depends on the notices, not on the corpus."""
    literal = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return F.broadcast(spark.range(1, numPartitions=1).select(F.inline(literal)))


def _match_known_ngrams(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return one row per paragraph and distinct in-vocabulary `gram`, ignoring negated clauses."""
    text = F.concat(F.lit(_START_TOKEN), strip_negated_clauses(F.col("paragraph")))
    tokenized = paragraphs.select(
        *_PARAGRAPH_KEYS, F.split(text, r"[^\p{L}\p{N}]+").alias("words")
    )
    exploded = tokenized.select(
        *_PARAGRAPH_KEYS, "words", F.posexplode("words").alias("place", "word")
    )
    word_pairs = exploded.select(
        *_PARAGRAPH_KEYS, "word", F.get("words", F.col("place") + 1).alias("next")
    )
    ngram_ids = {ngram: index for index, ngram in enumerate(model.grams)}
    spark = paragraphs.sparkSession
    first_words = [
        {"word": word, "unigram": ngram_ids.get(word)}
        for word in {ngram.split()[0] for ngram in ngram_ids}
    ]
    bigrams = [
        dict(zip(("word", "next"), ngram.split()), bigram=ngram_ids[ngram])
        for ngram in ngram_ids
        if " " in ngram
    ]
    matched = word_pairs.join(
        _broadcast_model_table(spark, first_words, "word string, unigram int"), "word"
    )
    matched = matched.join(
        _broadcast_model_table(spark, bigrams, "word string, next string, bigram int"),
        ["word", "next"],
        "left",
    )
    ngrams = matched.withColumn("gram", F.explode(F.array("unigram", "bigram"))).where(
        F.col("gram").isNotNull()
    )
    ngram_sets = ngrams.groupBy(*_PARAGRAPH_KEYS).agg(
        F.collect_set("gram").alias("grams")
    )
    return ngram_sets.select(
        *_PARAGRAPH_KEYS, F.explode(F.sort_array("grams")).alias("gram")
    )


def _predict_families(
    ngrams: DataFrame, model: LicenseModel, thresholds: LicenseThresholds
) -> DataFrame:
    """Return one row per paragraph and `family` predicted as granted, with `probability` and the paragraph's `grams`."""
    weight_rows = [
        {"gram": index, "weights": column.tolist()}
        for index, column in enumerate(model.weights.T)
    ]
    weighted = ngrams.join(
        _broadcast_model_table(
            ngrams.sparkSession, weight_rows, "gram int, weights array<double>"
        ),
        "gram",
    )
    logit_cols = (
        F.sum(F.col("weights")[index]) + float(bias)
        for index, bias in enumerate(model.bias)
    )
    *family_probs, grant_prob = (1 / (1 + F.exp(-log_odds)) for log_odds in logit_cols)
    scored = weighted.groupBy(*_PARAGRAPH_KEYS).agg(
        F.collect_list("gram").alias("grams"),
        F.array(*family_probs).alias("about"),
        grant_prob.alias("grant"),
    )
    no_family_prob = F.aggregate(
        "about", F.lit(1.0), lambda acc, prob: acc * (1 - prob)
    )
    by_family = scored.select("*", F.posexplode("about")).select(
        *(
            *_PARAGRAPH_KEYS,
            "grams",
            F.lit(model.families)[F.col("pos")].alias("family"),
        ),
        (F.col("grant") * F.col("col")).alias("probability"),
        (1 - F.col("grant") * (1 - no_family_prob)).alias("unknown_probability"),
    )
    return by_family.where(F.col("probability") >= thresholds.min_probability)


def _extract_first_citations(paragraphs: DataFrame) -> DataFrame:
    """Return the first citation of each `family` in each paragraph, with its `order` in the paragraph.

    Between paragraphs that say "this License", only title citations are kept: that text is a licence's own terms,
    which name other licences as conditions without granting them.
    """
    parsed = with_column_evaluated_once(
        paragraphs, "cited", extract_citations(F.col("paragraph"))
    )
    terms_paragraph_no = F.when(
        F.col("paragraph").rlike(_SELF_REFERENCE_PATTERN), F.col("paragraph_no")
    ).alias("terms")
    relevant = (
        parsed.select(*_PARAGRAPH_KEYS, "cited", terms_paragraph_no)
        .where("size(cited) > 0 OR terms IS NOT NULL")
        .distinct()
    )
    doc_window = Window.partitionBy("document")
    paragraph_no = F.col("paragraph_no")
    within_terms = F.coalesce(
        (F.min("terms").over(doc_window) < paragraph_no)
        & (paragraph_no < F.max("terms").over(doc_window)),
        F.lit(False),
    )
    citations = relevant.withColumn("amid", within_terms).select(
        *_PARAGRAPH_KEYS, "amid", F.posexplode("cited").alias("order", "it")
    )
    valid_by_family = citations.where(
        ~F.col("amid") | (F.col("it.evidence") == TITLE)
    ).groupBy(*_PARAGRAPH_KEYS, "it.family")
    return valid_by_family.agg(
        F.min(F.struct("order", "it.name", "it.evidence")).alias("citation")
    )


def _find_nearest_passage(model: LicenseModel) -> Column:
    """Return the `similarity` and `text` of the `family` passage that best matches `grams`.

    Passages that name a licence are excluded: they differ in little but the name, so they must be confirmed by it.
    """
    ngram_ids = {ngram: index for index, ngram in enumerate(model.grams)}
    name_ngrams = list(map(grams_of, FAMILY_BY_NAME))
    passage_rows = [
        {
            "family": family,
            "text": text,
            "wanted": sorted(ngram_ids.get(ngram, -1) for ngram in grams_of(text)),
        }
        for text, family in passages()
        if not any(len(name) > 1 and name <= grams_of(text) for name in name_ngrams)
    ]
    known_passages = F.from_json(
        F.lit(json.dumps(passage_rows)),
        "array<struct<family string, text string, wanted array<int>>>",
    )

    def score_passage(passage: Column) -> Column:
        similarity = F.size(F.array_intersect("grams", passage["wanted"])) / F.size(
            passage["wanted"]
        )
        return F.struct(similarity.alias("similarity"), passage["text"].alias("text"))

    return F.array_max(
        F.transform(
            F.filter(
                known_passages, lambda passage: passage["family"] == F.col("family")
            ),
            score_passage,
        )
    )


def license_paragraphs(
    documents: DataFrame,
    model: LicenseModel,
    thresholds: LicenseThresholds = LicenseThresholds(),
) -> DataFrame:
    """Return each predicted `family` per paragraph, keyed by `document` (id and text hash) and `paragraph_no`.

    Each row has the family's `probability` and the `unknown_probability` that the paragraph grants no licence.
    `template` is the cited name (at position `order`) or the nearest passage (with its `similarity`). `evidence`
    records whether a `title`, `grant` or `passage` `confirmed` the prediction. Duplicate input rows are reported once.
    """
    keyed_docs = _with_document_key(documents)
    predictions = materialize_as_table(
        _predict_families(
            _match_known_ngrams(_split_paragraphs(keyed_docs), model), model, thresholds
        )
    )
    candidate_docs, _ = split_by_membership(keyed_docs, predictions, "document")
    with_evidence = predictions.join(
        _extract_first_citations(_split_paragraphs(candidate_docs)),
        [*_PARAGRAPH_KEYS, "family"],
        "left",
    )
    with_evidence = with_column_evaluated_once(
        with_evidence, "passage", _find_nearest_passage(model)
    )
    evidence = F.coalesce(
        "citation.evidence",
        F.when(F.col("passage.similarity") >= thresholds.min_similarity, "passage"),
    )
    return with_evidence.select(
        *(
            *_PARAGRAPH_KEYS,
            "family",
            "probability",
            "unknown_probability",
            "citation.order",
        ),
        F.coalesce("citation.name", "passage.text").alias("template"),
        F.coalesce(
            F.when(F.col("citation").isNotNull(), 1.0), "passage.similarity", F.lit(0.0)
        ).alias("similarity"),
        evidence.alias("evidence"),
        evidence.isNotNull().alias("confirmed"),
    )


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    thresholds: LicenseThresholds = LicenseThresholds(),
) -> DataFrame:
    """Detect the licences of each input row, including duplicates. Only `doc_id` and `text` are read.

    `families` lists all confirmed families. `family` is the primary one: the family of the first title, or else the
    one confirmed in the most paragraphs, with ties going to the earliest. Any licence takes precedence over a bare
    reservation of rights. `probability`, `template`, `similarity`, `paragraph_no` and `evidence` come from that
    family's first confirmed paragraph. If there is none, as for null or empty text, `family` is `unknown` and those
    five columns are null. `n_unconfirmed` counts predictions that matched no template and are worth reviewing.
    Texts are not truncated, null ids are treated like any other id, and empty input returns no rows.
    """
    confirmed = F.col("confirmed")
    paragraph_no = F.col("paragraph_no")
    details = F.struct(
        F.round("probability", 9).alias("probability"),
        "template",
        "similarity",
        paragraph_no,
        "evidence",
    )
    by_family = (
        license_paragraphs(documents, model, thresholds)
        .groupBy("document", "family")
        .agg(
            F.min_by(details, F.when(confirmed, paragraph_no)).alias("first"),
            F.max(F.when(F.col("evidence") == TITLE, -paragraph_no)).alias("titled"),
            F.count_if(confirmed).alias("paragraphs"),
            F.max(F.when(confirmed, F.struct(-paragraph_no, -F.col("order")))).alias(
                "early"
            ),
            F.count_if(~confirmed).alias("unconfirmed"),
        )
    )
    is_declared = F.col("paragraphs") > 0
    priority = F.struct(
        F.col("family") != PROPRIETARY, "titled", "paragraphs", "early", "family"
    )
    by_document = by_family.groupBy("document").agg(
        F.max_by(F.struct("family", "first"), F.when(is_declared, priority)).alias(
            "best"
        ),
        F.sort_array(F.collect_list(F.when(is_declared, F.col("family")))).alias(
            "families"
        ),
        F.sum("unconfirmed").alias("n_unconfirmed"),
    )
    return (
        _with_document_key(documents)
        .select("document")
        .join(by_document, "document", "left")
        .select(
            "document.doc_id",
            F.coalesce("best.family", F.lit(UNKNOWN)).alias("family"),
            "best.first.*",
            F.coalesce("families", F.array()).alias("families"),
            F.coalesce("n_unconfirmed", F.lit(0)).alias("n_unconfirmed"),
        )
    )
