"""Test URL rules against a reference matcher, and the classifier on held-out URLs. All URLs are synthetic."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from matchmart.llm import url_filter
from matchmart.llm.queries import read_corpus_table, url_verdicts
from matchmart.llm.url_examples import generate_labelled_urls
from matchmart.llm.url_filter import (
    DEFAULT_RULES,
    build_example_table,
    classify_urls,
    filter_allowed_pages,
    build_rule_table,
    train_url_model,
)
from matchmart.operators import skew
from matchmart.runtime import session_settings
from tests.llm.corpus import index_by_id, table, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string"
HELD_OUT = {
    "https://www.royalcasino777.test/welcome": True,
    "http://cheap-pills.example.org/de/3277.html": True,
    "https://m.free-bets.example.net/en/12/": True,
    "http://files.test/download/keygen-crack": True,
    "https://quick-payday-loans.test/": True,
    "https://www.harbour-library.test/opening-hours": False,
    "https://physics.uni.test/~ann/lectures/3": False,
    "https://blog.bakery.example.org/fr/1152": False,
    "https://free-software.test/docs/install.html": False,
    "http://essex-walks.test/": False,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(build_example_table(spark))


def run_url_filter(spark, urls, model, rules=()) -> list:
    return sorted(
        classify_urls(
            table(spark, enumerate(urls), PAGES_SCHEMA),
            model,
            build_rule_table(spark, rules),
        ).collect()
    )


def reference_url_verdict(url: str | None, rules, probability: float) -> tuple:
    host, slash, path = (
        (url or "").partition("://")[2].split("?")[0].split("#")[0].partition("/")
    )
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(
        matching_rules, default=("block" if probability > 0.5 else "allow", None)
    )
    return host, path, rule, verdict


def test_classifies_held_out_urls(spark, model):
    assert [
        row.verdict == "block" for row in run_url_filter(spark, HELD_OUT, model)
    ] == list(HELD_OUT.values())
    unseen = dict(set(generate_labelled_urls(5000)) - set(generate_labelled_urls()))
    is_correct = [
        (row.verdict == "block") == blocked
        for row, blocked in zip(run_url_filter(spark, unseen, model), unseen.values())
    ]
    assert sum(is_correct) > 0.95 * len(is_correct) > 900


def test_probabilities_match_reference(spark, model):
    for row in run_url_filter(
        spark, [*list(HELD_OUT)[:2], "x://É😀.test/A\nb/aaaaaaa", None], model
    ):
        log_odds = model.bias
        for part in ("host", "path"):
            padded = f"^{row[part].lower()}$"
            ngrams = [
                (padded[start : start + size],)
                for size in (3, 4, 5)
                for start in range(len(padded) - size + 1)
            ]
            hashes = (
                table(spark, ngrams, "gram string")
                .select(F.hash(F.lit(part), "gram"))
                .collect()
            )
            buckets = {ngram_hash % len(model.weights) for (ngram_hash,) in hashes}
            log_odds += sum(
                model.weights[bucket] / math.sqrt(len(buckets)) for bucket in buckets
            )
        assert row.block_probability == pytest.approx(1 / (1 + math.exp(-log_odds)))


@pytest.mark.parametrize(
    "broadcast_rows, rules_per_host", [(1000, 64), (0, 64), (0, 2)]
)
def test_verdicts_for_random_rules_match_reference(
    spark, model, monkeypatch, broadcast_rows, rules_per_host
):
    rng = random.Random(2)

    def random_segments(max_segments: int) -> list[str]:
        return rng.choices(["a", "b", "ab", ""], k=rng.randint(1, max_segments))

    rules = [
        (
            rng.choice(["allow", "block"]),
            ".".join(random_segments(3)),
            "/" + "/".join(random_segments(2)),
        )
        for _ in range(80)
    ]
    urls = [
        f"http://{'.'.join(random_segments(4)).upper()}/{'/'.join(random_segments(3))}"
        for _ in range(1000)
    ]
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(url_filter, "_RULES_PER_HOST", rules_per_host)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = run_url_filter(
            spark, urls, model, [*rules, ("block", None, "/"), (None, "a", "/")]
        )
    assert [row[1:5] for row in actual] == [
        reference_url_verdict(url, rules, row[5]) for url, row in zip(urls, actual)
    ]
    assert len(actual) == len(urls)


def test_supports_many_rules_for_one_host(spark, model):
    user_rules_df = spark.range(0, 100_000, 2).selectExpr(
        "'block' verdict", "'blogs.test' host", "'/u' || id || '/' path"
    )
    rules_df = user_rules_df.unionByName(
        build_rule_table(spark, [("allow", "test", "/")])
    )
    pages_df = spark.range(20_000).selectExpr(
        "id AS page_id", "'http://www.blogs.test/u' || id || '/post' AS url"
    )
    allowed_df = filter_allowed_pages(pages_df.union(pages_df), model, rules_df)
    assert allowed_df.groupBy(F.col("page_id") % 2).count().collect() == [(1, 20_000)]


def test_handles_edge_case_urls(spark, model):
    long_path = "/en/" + "é" * 300_000
    expected = {
        None: ("", "", None),
        "": ("", "", None),
        "example.com/en/": ("", "", None),
        "HTTP://WWW.Example.COM/en/A?b/c": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        "x://İÉ.example.com/EN/#y://z": ("İÉ.example.com", "/EN/", "com/"),
        "://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://a.com?x=/": ("a.com", "", None),
        "http://me@a.net:80/es/": ("me@a.net:80", "/es/", None),
        f"http://example.com{long_path}": ("example.com", long_path, "example.com/en/"),
    }
    assert [
        row[1:4] for row in run_url_filter(spark, expected, model, DEFAULT_RULES)
    ] == list(expected.values())
    rows = [(None, None), (1, "http://a.net/fr/"), *[(2, "http://casino.com/")] * 2]
    pages_df = with_conflicting_columns(table(spark, rows, PAGES_SCHEMA))
    allowed_df = filter_allowed_pages(pages_df, model, build_rule_table(spark))
    assert allowed_df.columns == pages_df.columns and sorted(
        row.page_id or 0 for row in allowed_df.collect()
    ) == [0, 2, 2]
    assert run_url_filter(spark, [], model, DEFAULT_RULES) == []


def test_trains_on_custom_labels(spark):
    labels = [
        (f"http://{name}{n}.test/", name == "news")
        for name in ("news", "casino")
        for n in range(50)
    ]
    labels_df = table(
        spark,
        [*labels, (None, False), ("http://x.test", None)],
        "url string, blocked boolean",
    )
    urls = ["http://news.test/", "http://casino.test/"]
    assert [
        row.verdict
        for row in run_url_filter(spark, urls, train_url_model(labels_df, max_rows=30))
    ] == ["block", "allow"]
    assert [
        row[4:]
        for row in run_url_filter(spark, urls, train_url_model(labels_df.limit(0)))
    ] == [("allow", 0.5)] * 2


def test_sample_is_classified_without_python_udfs(spark, sample, capsys):
    verdicts_df = url_verdicts(spark, sample)
    verdicts_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|SortMergeJoin|html", capsys.readouterr().out
    )
    actual = index_by_id(verdicts_df)
    for page in read_corpus_table(spark, sample, "pages").collect():
        assert actual[page.page_id][1:5] == reference_url_verdict(
            page.url, DEFAULT_RULES, actual[page.page_id][5]
        )
