"""URL-based page filtering.

Explicit allow/block rules take precedence. URLs with no matching rule are classified by a logistic regression on
hashed character n-grams of the host and path. The model is trained on a small table of labelled URLs, and its weights
are embedded as a fixed-size literal, so scoring is a single native Spark expression and needs no shuffle.
"""

import json
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.logistic import fit_logistic, build_sparse_blocks
from matchmart.llm.spans import let
from matchmart.llm.url_examples import generate_labelled_urls
from matchmart.operators.skew import (
    prepare_skew_join_lookup,
    broadcast_if_small,
    force_shuffle_join,
)

ALLOW, BLOCK = "allow", "block"

# Each rule is (verdict, host, path prefix).
DEFAULT_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_REG_PARAM = 1e-5
# Maximum number of rules per host to collect into an array and scan linearly.
_RULES_PER_HOST = 64


class UrlFeatures(NamedTuple):
    """Feature hashing config: n-gram `lengths` and number of `buckets`. Host and path n-grams are hashed separately."""

    lengths: tuple[int, ...] = (3, 4, 5)
    buckets: int = 1 << 15

    def of(self, part: str) -> Column:
        """Return the distinct n-gram hash buckets of the `host` or `path` column, padded with boundary markers."""
        padded = F.concat(F.lit("^"), F.lower(part), F.lit("$"))
        ngrams = F.concat(
            *(
                F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))."))
                for size in self.lengths
            )
        )
        return F.array_distinct(
            F.transform(
                ngrams,
                lambda ngram: F.pmod(F.hash(F.lit(part), ngram), F.lit(self.buckets)),
            )
        )


class UrlModel(NamedTuple):
    """Logistic regression model with one weight per hash bucket.

    Host and path features are L2-normalized separately, so a long path cannot dominate the host.
    """

    features: UrlFeatures
    weights: np.ndarray
    bias: float

    def block_probability(self) -> Column:
        """Return the probability that the URL in the `host` and `path` columns should be blocked."""
        weights = F.from_json(F.lit(json.dumps(self.weights.tolist())), "array<double>")

        def compute_logit(buckets: Column) -> Column:
            weight_sum = F.aggregate(
                buckets, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
            )
            return weight_sum / F.sqrt(F.greatest(F.size(buckets), F.lit(1)))

        partial_logits = F.transform(
            F.array(self.features.of("host"), self.features.of("path")), compute_logit
        )
        return let(
            partial_logits,
            lambda logits: 1 / (1 + F.exp(-self.bias - logits[0] - logits[1])),
        )


def _build_literal_table(
    spark: SparkSession, rows: Iterable[tuple], **types: str
) -> DataFrame:
    """Build a small DataFrame from literal rows, entirely in the JVM."""
    fields = ", ".join(f"{name} {data_type}" for name, data_type in types.items())
    literal = F.from_json(
        F.lit(json.dumps([dict(zip(types, row)) for row in rows])),
        f"array<struct<{fields}>>",
    )
    return spark.range(1, numPartitions=1).select(F.inline(literal))


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]] = DEFAULT_RULES
) -> DataFrame:
    """Build a rules DataFrame with the schema that `classify_urls` expects."""
    return _build_literal_table(
        spark, rules, verdict="string", host="string", path="string"
    )


def build_example_table(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of the built-in labelled URLs with the schema that `train_url_model` expects."""
    return _build_literal_table(
        spark, generate_labelled_urls(), url="string", blocked="boolean"
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _extract_host_and_path() -> list[Column]:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return [_ascii_lower(host).alias("host"), path.alias("path")]


def train_url_model(
    labelled_urls: DataFrame,
    features: UrlFeatures = UrlFeatures(),
    max_rows: int = 20_000,
) -> UrlModel:
    """Train the model on up to `max_rows` distinct (`url`, `blocked`) examples, sampled by lowest hash.

    Unlabelled rows are ignored. With no training rows, the model predicts 0.5 for every URL.
    """
    examples = (
        labelled_urls.select(*_extract_host_and_path(), F.col("blocked").cast("int"))
        .dropna()
        .distinct()
    )
    sample = examples.orderBy(F.xxhash64(*examples.columns)).limit(max_rows)
    feature_rows = sample.select(
        features.of("host"), features.of("path"), "blocked"
    ).collect()
    if not feature_rows:
        return UrlModel(features, np.zeros(features.buckets), 0.0)
    sparse_rows = [
        (
            np.array(host + path, int),
            np.array([len(part) ** -0.5 for part in (host, path) for _ in part]),
        )
        for host, path, _ in feature_rows
    ]
    labels = np.array([row.blocked for row in feature_rows])
    weights, bias = fit_logistic(
        build_sparse_blocks(sparse_rows), labels, 2, features.buckets, _REG_PARAM
    )
    return UrlModel(features, weights[0].round(6), float(bias[0]))


def _host_suffix(labels: int) -> Column:
    return F.slice(F.split("host", r"\."), -labels, labels)


def _match_longest_prefix(
    urls: DataFrame, rules: DataFrame, label_counts: Iterable[int]
) -> DataFrame:
    """Return the longest matching rule for each distinct (`host`, `path`) that has a match.

    Scales to any number of rules per host: each path is truncated to every prefix length in its host's rules,
    and the prefixes are used as join keys. Only the distinct lengths are collected per host, so the array size
    is bounded by the length of the host's longest rule.
    """
    prefix_lengths = rules.groupBy("suffix").agg(
        F.collect_set(F.length("rule.path")).alias("lengths")
    )
    rules_by_prefix = rules.groupBy("suffix", F.col("rule.path").alias("start")).agg(
        F.max("rule").alias("rule")
    )
    suffix = F.explode(F.array(*map(_host_suffix, label_counts))).alias("suffix")
    candidates = urls.select("host", "path", suffix).join(
        force_shuffle_join(prepare_skew_join_lookup(prefix_lengths)), "suffix"
    )
    exploded = candidates.withColumn(
        "length",
        F.explode(F.filter("lengths", lambda length: length <= F.length("path"))),
    )
    prefixes = exploded.select(
        "host", "path", "suffix", F.left("path", "length").alias("start")
    )
    matches = prefixes.join(
        force_shuffle_join(prepare_skew_join_lookup(rules_by_prefix)),
        ["suffix", "start"],
    )
    return matches.groupBy("host", "path").agg(F.max("rule").alias("listed"))


def _with_longest_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching rule as `listed`, using one join per distinct domain label count in the rules.

    Hosts with too many rules to scan, such as platforms with a rule per user page, use a prefix join instead.
    """
    rules = (
        rules.select(_ascii_lower(F.col("host")).alias("host"), "path", "verdict")
        .dropna()
        .distinct()
    )
    rule_text = F.concat("host", "path")
    rule = F.struct(
        F.length(rule_text),
        F.length("host"),
        "verdict",
        rule_text.alias("rule"),
        "path",
    )
    rules = rules.select(F.split("host", r"\.").alias("suffix"), rule.alias("rule"))
    result = urls.withColumn("listed", F.lit(None).cast(rules.schema["rule"].dataType))
    rule_counts = rules.groupBy("suffix").count()
    depth_stats = (
        rule_counts.groupBy(F.size("suffix"))
        .agg(F.sum("count"), F.max("count"))
        .collect()
    )
    if skewed_depths := [
        depth for depth, _, max_rules in depth_stats if max_rules > _RULES_PER_HOST
    ]:
        skewed_hosts = prepare_skew_join_lookup(
            rule_counts.where(F.col("count") > _RULES_PER_HOST).select("suffix")
        )
        prefix_matches = _match_longest_prefix(
            urls, rules.join(skewed_hosts, "suffix", "left_semi"), skewed_depths
        )
        result = urls.join(
            force_shuffle_join(prepare_skew_join_lookup(prefix_matches)),
            ["host", "path"],
            "left",
        )
        rules = rules.join(skewed_hosts, "suffix", "left_anti")
    for depth, num_rules, _ in depth_stats:
        host_rules = (
            rules.where(F.size("suffix") == depth)
            .groupBy("suffix")
            .agg(F.collect_list("rule").alias("rules"))
        )
        result = result.withColumn("suffix", _host_suffix(depth))
        result = result.join(
            broadcast_if_small(prepare_skew_join_lookup(host_rules), num_rules),
            "suffix",
            "left",
        )
        matches = F.filter(
            "rules", lambda candidate: F.col("path").startswith(candidate["path"])
        )
        result = result.withColumn(
            "listed", F.greatest("listed", F.array_max(matches))
        ).drop("suffix", "rules")
    return result


def _classify_pages(
    pages: DataFrame,
    passthrough_col: Column,
    model: UrlModel,
    rules: DataFrame,
    threshold: float,
) -> DataFrame:
    with_rules = _with_longest_rule(
        pages.select(passthrough_col.alias("row"), *_extract_host_and_path()), rules
    )
    scored = with_rules.withColumn(
        "block_probability", F.explode(F.array(model.block_probability()))
    )
    prediction = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("listed.verdict", prediction).alias("verdict")
    return scored.select(
        "row", "host", "path", "listed.rule", verdict, "block_probability"
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Classify each row's `url` as allowed or blocked.

    Returns `page_id`, `host`, `path`, the matched `rule` (if any), `verdict` and `block_probability`.

    The host follows the first `://` and is ASCII-lowercased. The path excludes the query and fragment.
    Both are empty if the URL is null or has no `://`, in which case the model falls back on its prior.

    `rules` has the columns `host`, `path` and `verdict`; rules containing nulls are ignored. A rule matches its
    host and all subdomains by path prefix. The longest rule takes precedence, with ties broken by the longer
    host and then in favour of `block`. If no rule matches, a page is blocked when its probability exceeds `threshold`.

    URLs are not truncated, duplicate rows are preserved, other columns are ignored, and empty input produces
    empty output. Rules are broadcast only if their row count is small enough.
    """
    return _classify_pages(
        pages, F.col("page_id"), model, rules, threshold
    ).withColumnRenamed("row", "page_id")


def filter_allowed_pages(
    pages: DataFrame, model: UrlModel, rules: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `classify_urls` allows, preserving duplicates and all columns regardless of name."""
    return (
        _classify_pages(pages, F.struct("*"), model, rules, threshold)
        .where(F.col("verdict") == ALLOW)
        .select("row.*")
    )
