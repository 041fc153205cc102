"""Test main text extraction on synthetic sites with known articles, and the suffix array against brute force."""

import html
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from matchmart.llm import host_counts
from matchmart.llm.host_counts import Exchange, HostCounter, HashCounts
from matchmart.llm.html_blocks import BlockReader
from matchmart.llm.main_text import _find_large_hosts, extract_main_text
from matchmart.llm.queries import page_texts, read_corpus_table
from matchmart.llm.suffix_array import count_streams_per_ngram, build_suffix_array
from tests.llm.corpus import index_by_id, random_text, table, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_texts(spark, html_pages, **options) -> list[str]:
    pages_df = table(
        spark,
        [
            (page_id, f"https://Site.example/{page_id}", page)
            for page_id, page in enumerate(html_pages)
        ],
        PAGES_SCHEMA,
    )
    return [
        row.text for row in sorted(extract_main_text(pages_df, **options).collect())
    ]


def make_non_semantic_page(paragraphs: list[str], ad_id: int = 0) -> str:
    """Build a page without semantic markup, so boilerplate can only be detected by repetition."""
    article = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div class=a>{random_text(-1, 30)}</div><div class=b>{article}<div class=c>{random_text(-10 - ad_id, 12)}</div></div>"
        f"<div class=d>{random_text(-2, 200)}</div>"
    )


@pytest.mark.parametrize("length", [2, 5, 8])
def test_suffix_array_counts_distinct_streams_per_ngram(length):
    rng = random.Random(length)
    streams = ["".join(rng.choices("01", k=rng.randrange(40))) for _ in range(30)]
    joined = "".join(streams)
    tokens = np.array(list(map(int, joined)))
    prefixes = [
        joined[start : start + length]
        for start in build_suffix_array(tokens, length)[0]
    ]
    assert prefixes == sorted(
        joined[start : start + length] for start in range(len(joined))
    )
    counts, _ = count_streams_per_ngram(
        tokens, np.repeat(np.arange(30), list(map(len, streams))), 25, length
    )
    ngrams = [
        stream[start : start + length]
        for stream in streams
        for start in range(len(stream))
    ]
    assert counts.tolist() == [
        sum(ngram in stream for stream in streams[:25]) if len(ngram) == length else 0
        for ngram in ngrams
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P>a&amp;lt;\n <b>b</b>c<br>d&#233;<p> e </p>", ["a&lt; bc dé", "e"]),
        (
            '<p title="a > <!-- b">x<!-- <p>no --> y</p><script>"</p>"</SCRIPT>z',
            ["x y", "z"],
        ),
        (
            "<title>t</title><ul><li>a<li>b<ul><li>c</ul></ul>1 < 2",
            ["a", "b", "c", "1 < 2"],
        ),
        (
            "<p hidden>a<p style='display: none'>b<p>c<button>d</button><svg/>e<span class=ad>f</span>",
            ["ce"],
        ),
        ("</div></b>a<p>b<a href='cut", ["a", "b"]),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"]),
        (
            f"&#{'0' * 5000}65; at <span class=share-price>41 dollars</span> today",
            ["A at 41 dollars today"],
        ),
    ],
    ids=range(7),
)
def test_parses_html_into_text_blocks(page, blocks):
    assert [block.text for block in BlockReader().read(page)] == blocks


def test_removes_repeated_boilerplate_but_keeps_quotes_and_duplicate_articles(spark):
    articles = [
        [random_text(seed, 40), random_text(100 + seed, 3)]
        for seed in range(1000, 1010)
    ]
    articles[1].insert(0, articles[0][0])
    articles += [articles[2], articles[2], []]
    pages = [
        make_non_semantic_page(article, i % 4) for i, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages) == ["\n\n".join(article) for article in articles]


def test_removes_site_wide_span_within_paragraph(spark):
    pages = [
        f"<article><p>own{seed} {random_text(-1, 15)} more{seed} {random_text(seed, 30)}</p></article>"
        for seed in range(50, 56)
    ]
    assert extract_texts(spark, pages) == [
        f"own{seed} more{seed} {random_text(seed, 30)}" for seed in range(50, 56)
    ]


def test_removes_non_repeating_boilerplate_by_markup(spark):
    page = """<body class="sidebar"><form><div class="has-sidebar"><header>site</header><div id="cookieNotice">ok?</div>
        <article><header><h1>Title</h1></header><p>Text with <a href=x>a long link</a>.<div class="ad-slot">buy</div>
        <form>mail</form><section class="comments"><article>first!</article></section></article>
        <div>stray</div><aside>more</aside></div></form>"""
    links_page = (
        "<div><a href=1>Home</a> <a href=2>About</a></div><div class=x>Plain text</div>"
    )
    assert extract_texts(spark, [page, links_page]) == [
        "Title\n\nText with a long link.",
        "Plain text",
    ]


def test_anchors_and_highlighted_code_are_not_treated_as_boilerplate(spark):
    page = """<article><section id=related-work><h2 id=social>Social</h2><pre>x <span class=comment># why</span></pre>
        </section><section id=comment-list>first!</section></article>"""
    assert extract_texts(spark, [page]) == ["Social\n\nx # why"]


def test_article_inside_boilerplate_is_used_only_as_fallback(spark):
    pages = [
        "<div class='sidebar-left'><nav>Home</nav><article>Story</article></div>",
        "<div class=entry-header>Title</div><div>Story</div><div class=sidebar><article>Teaser</article></div>",
        "<div class=comments><article>Reply</article></div>",
    ]
    assert extract_texts(spark, pages) == ["Story", "Title\n\nStory", ""]


def test_keeps_article_with_state_classes_or_form_wrapper(spark):
    pages = [
        "<article class='post comments-open share-enabled'>First<div id=respond>Leave a reply</div></article>",
        "<form><div class='menu menu-open'>Home</div><div class=story>Second</div></form>",
        "<form>Sign in</form>",
        "<nav><form>Search</form> Home</nav><form>Sign up</form>",
    ]
    assert extract_texts(spark, pages) == ["First", "Second", "", ""]


def test_keeps_article_inside_wrapper_with_sidebar_class(spark):
    pages = [
        "<div class=content-sidebar-wrap><h1>First</h1><p>Story<div class=sidebar-content>Blurb</div></div>",
        "<div class=right-sidebar><nav>Home</nav><div id=content>Second</div><aside>Blurb</aside></div>",
        f"<div class=brand>Our site</div><div class=content-sidebar-wrap><article>{random_text(1, 40)}</article></div>",
        "<article>Fourth</article><div class=sidebar-content><article>A longer teaser</article></div>",
        f"<p>{random_text(2, 20)}<div class=sidebar><div class=content>{random_text(3, 40)}</div></div>",
        "<div class=sidebar-content><a href=1>Archive</a></div><footer><div class=content>Imprint</div></footer>",
    ]
    assert extract_texts(spark, pages) == [
        "First\n\nStory",
        "Second",
        random_text(1, 40),
        "Fourth",
        random_text(2, 20),
        "",
    ]


def test_boilerplate_does_not_replace_wrapped_or_missing_article(spark):
    articles = [random_text(11, 60), random_text(12, 60), random_text(13, 60), ""]
    wrapped_pages = [
        f"<div>{random_text(-1, 90)}</div><div class=content-sidebar-wrap><p>{text}</div>"
        for text in articles
    ]
    sidebar_pages = [
        f"<div class=sidebar-content>{random_text(-1, 90)}</div><div><p>{text}</div>"
        for text in articles
    ]
    assert (
        extract_texts(spark, wrapped_pages)
        == extract_texts(spark, sidebar_pages)
        == articles
    )


@pytest.mark.parametrize("element", ["article", "main", "div"])
@pytest.mark.parametrize("sidebar", ["<aside>{}</aside>", "<div class=x>{}</div>"])
def test_keeps_cross_linked_headlines_and_shared_quotes(spark, element, sidebar):
    titles = [random_text(seed, 9) for seed in range(6)]
    quote = random_text(-3, 25)
    articles = [
        [title, random_text(10 + n, 60), *[quote] * (n < 2), random_text(20 + n, 40)]
        for n, title in enumerate(titles)
    ]

    def make_page(title: str, lead: str, *quotes: str, linked_titles: list[str]) -> str:
        body = f"<p class=lead>{lead}" + "".join(
            f"<blockquote class=quote>{text}</blockquote>" for text in quotes
        )
        links = sidebar.format(
            "".join(f"<li><a href=x>{link_text}</a>" for link_text in linked_titles)
        )
        return f"<{element}><h1 class=entry-title>{title}</h1>{body}</{element}>{links}"

    expected = ["\n\n".join(article) for article in articles]
    assert (
        extract_texts(
            spark,
            [
                make_page(*article, linked_titles=[titles[n - 1]])
                for n, article in enumerate(articles)
            ],
        )
        == expected
    )
    assert (
        extract_texts(
            spark, [make_page(*article, linked_titles=titles) for article in articles]
        )
        == expected
    )


LAYOUTS = [
    "<main><h1>{title}</h1>{story}</main><article>Teaser text</article>",
    "<article><h1>Teaser</h1>text</article><div id=content><h1>{title}</h1>{story}</div>",
    "<div class='page fixed-header'><nav>Home</nav><h1>{title}</h1><div>{story}</div><div class=ad>Buy</div></div>",
    "<div class='page fixed-header'><p>{title}{story}</div><footer>Imprint</footer>",
    "<header><h1>Our site</h1></header><main><h1>{title}</h1><article>{story}</article></main>",
    "<article><h1>{title}</h1><div class='text share-top'>{story}</div><article>First!</article></article>",
    "<form><h1>{title}</h1>{story}<div class=comments><p>{title} Nice</div></form>",
    "<article><h1>{title}</h1><table class=share-prices><td>{story}</table></article>",
    "<div class='page fixed-header'><p>{title}{story}</div><article>Teaser text</article>",
    "<article class=comment-piece><h1>{title}</h1>{story}<div class=related-posts><p>More of this</div></article>",
    "<article><h1>{title}</h1><div class=sponsored>{story}</div></article>",
    "<main><h2>{title}</h2><article>{story}</article></main>",
    "<nav><a href=1>Home</a><div><h1>{title}</h1>{story}</div>",
    "<ul><li><a href=1>Home</a><li><a href=2>News</a></ul><h1><a href=3>{title}</a></h1>{story}",
]


@pytest.mark.parametrize("host_pages", [1, 2, 6])
def test_unique_text_overrides_misleading_markup(spark, host_pages):
    rows, expected = [], []
    for host, layout in enumerate(LAYOUTS):
        for page_index in range(host_pages):
            title, *paragraphs = (
                random_text(10 * page_index + i, n_words)
                for i, n_words in enumerate((4, 150, 150))
            )
            rows.append(
                (
                    len(rows),
                    f"//{host}.example",
                    layout.format(title=title, story="<p>" + "<p>".join(paragraphs)),
                )
            )
            expected.append("\n\n".join([title, *paragraphs]))
    assert [
        row.text
        for row in sorted(extract_main_text(table(spark, rows, PAGES_SCHEMA)).collect())
    ] == expected


def test_keeps_sections_with_misleading_classes_and_repeated_table_headers(spark):
    articles = [
        [
            random_text(n, 5),
            random_text(10 + n, 90),
            *"Name Price Mass Size".split(),
            random_text(20 + n, 60),
        ]
        for n in range(4)
    ]
    layout = "<article><h1>{}</h1><p>{}<table><th>{}<th>{}<th>{}<th>{}</table><section class=social-history><p>{}"
    assert extract_texts(
        spark, [layout.format(*blocks) for blocks in articles]
    ) == list(map("\n\n".join, articles))


def test_removes_short_standalone_labels_only_when_site_wide(spark):
    articles = [
        [
            random_text(n, 50),
            "Update" if n < 2 else str(n),
            random_text(10 + n, 50),
            random_text(20 + n, 9),
        ]
        for n in range(6)
    ]
    layout = "<div><h1>Our site</h1></div><div class=a><p>{}<div>{}</div><p>{}<div>Advertisement</div><p>{}</div>"
    assert extract_texts(
        spark, [layout.format(*blocks) for blocks in articles]
    ) == list(map("\n\n".join, articles))


def test_tie_selects_first_article_and_ad_does_not_replace_empty_article(spark):
    tied_page = (
        "<article><h1>One</h1><p>two</article><article><h1>Three</h1><p>four</article>"
    )
    assert extract_texts(
        spark,
        [tied_page, f"<div class=ad>{random_text(1, 30)}</div><article></article>"],
    ) == ["One\n\ntwo", ""]


@pytest.mark.parametrize(
    ("promoted", "host_pages"), [(3, 3), (4, 4), (5, 5), (79, 100), (700, 1000)]
)
def test_removes_site_wide_promotion_regardless_of_host_size(
    spark, promoted, host_pages
):
    articles = [random_text(seed, 40) for seed in range(10, 10 + host_pages)]
    promotion = f"<p>{random_text(1, 14)}"
    pages = [
        f"<article><p>{text}{promotion * (i < promoted)}</article>"
        for i, text in enumerate(articles)
    ]
    assert extract_texts(spark, pages) == articles


def reference_unique_blocks(pages: list[list[str]]) -> list[str]:
    """Extract each page's text by brute force, keeping blocks where most words are outside 8-grams shared with other pages."""
    streams = [
        [token for block in page for token in ("<", *block.split(), ">")]
        for page in pages
    ]
    ngrams_by_page = [
        list(zip(*(stream[offset:] for offset in range(8)))) for stream in streams
    ]
    page_counts = Counter(ngram for ngrams in ngrams_by_page for ngram in set(ngrams))
    texts = []
    for page, ngrams in zip(pages, ngrams_by_page):
        shared_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if page_counts[ngram] > 1
            for offset in range(8)
        }
        unique_blocks, start = [], 1
        for block in page:
            positions = range(start, start + len(block.split()))
            unique_blocks += [block] * (
                2 * len(shared_positions.intersection(positions)) < len(positions)
            )
            start = positions.stop + 2
        texts.append("\n\n".join(unique_blocks))
    return texts


@pytest.mark.parametrize("part_bytes", [1 << 20, 4000])
def test_random_sites_match_reference_and_ground_truth(spark, part_bytes):
    rng = random.Random(8)
    rows = []
    ground_truth = []
    reference_texts = []
    layouts = [
        "<div>{0}</div><article><h1>{title}</h1>{story}<div class=k>{1}</div></article><div>{2}</div>",
        "<div class=a><p>{0}</div><div class=t><h2>{title}</h2></div><div class=b>{story}</div><div>{1}<p>{2}</div>",
        "<table><tr><td>{0}<td><div><b>{title}</b>{story}</div><td>{1}<tr><td>{2}</table>",
        "<header>{0}</header><main><h1>{title}</h1><section>{story}</section><div><p>{1}</div></main><p>{2}",
        "<p>{0}<h3>{title}</h3>{story}<center>{1}</center><p>{2}",
    ]

    def make_text(min_words: int, max_words: int) -> str:
        return random_text(rng.getrandbits(40), rng.randint(min_words, max_words))

    for host, layout in enumerate(layouts * 6):
        header, footer, pages = make_text(6, 300), make_text(6, 300), []
        for ad_text in [
            make_text(6, 30) for _ in range(rng.randint(1, 6))
        ] * rng.randint(2, 3):
            title = f"{len(rows)} {make_text(0, 8)}".strip()
            paragraphs = [make_text(10, 90) for _ in range(rng.randint(1, 5))]
            pages.append(
                layout.format(
                    header,
                    ad_text,
                    footer,
                    title=title,
                    story="<p>" + "<p>".join(paragraphs),
                )
            )
            rows.append((len(rows), f"//{host}.example", pages[-1]))
            ground_truth.append("\n\n".join([title, *paragraphs]))
        reference_texts += reference_unique_blocks(
            [list(filter(None, re.split("<[^>]*>", page))) for page in pages]
        )
    result_df = extract_main_text(
        table(spark, rows, PAGES_SCHEMA), part_bytes=part_bytes
    )
    assert (
        [row.text for row in sorted(result_df.collect())]
        == reference_texts
        == ground_truth
    )


@pytest.mark.parametrize("parts", [64, 256, 1024])
def test_shuffle_rows_scale_linearly_with_partition_count(monkeypatch, parts):
    monkeypatch.setattr(host_counts, "MOST_RECEIVERS", 4)
    exchange = Exchange(HostCounter(parts, 200).hops)
    rng = np.random.default_rng(parts)
    hash_pool = rng.integers(1 << 64, size=150 * parts, dtype=np.uint64)
    hashes_by_partition = [np.unique(rng.choice(hash_pool, 200)) for _ in range(parts)]
    senders = [
        pa.table({"host": ["hot"], "parts": [parts], "part": [partition_id]})
        for partition_id in range(parts)
    ]
    partial_counts = [
        HashCounts(hashes, np.ones(len(hashes))) for hashes in hashes_by_partition
    ]
    sent = [
        exchange.send(sender, np.arange(len(counts.hashes)), counts)
        for sender, counts in zip(senders, partial_counts)
    ]
    for hop in range(1, 2 * exchange.hops + 1):
        messages_by_receiver = defaultdict(list)
        for message in pa.concat_tables(sent).to_pylist():
            messages_by_receiver[message["receiver"]].append(message)
        assert (
            sum(map(len, sent)) <= 4 * parts
            and max(map(len, messages_by_receiver.values())) <= 64
        )
        if hop < 2 * exchange.hops:
            sent = [
                exchange.relay(pa.Table.from_pylist(messages), hop)
                for messages in messages_by_receiver.values()
            ]
    totals = Counter(np.concatenate(hashes_by_partition).tolist())
    for partition_id, hashes in enumerate(hashes_by_partition):
        sums, addresses, _ = host_counts._decode_messages(
            pa.Table.from_pylist(messages_by_receiver[partition_id])
        ).tolist()
        expected = {
            partition_id << 32 | index: totals[key]
            for index, key in enumerate(hashes.tolist())
            if totals[key] > 1
        }
        assert dict(zip(addresses, sums)) == expected


def test_multi_hop_count_aggregation_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(host_counts, "MOST_RECEIVERS", 2)
    articles = [random_text(1000 + i, 30) for i in range(200)]
    pages = [
        make_non_semantic_page([article], i // 2) for i, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages, part_bytes=4000) == articles


def test_partitioned_host_matches_unpartitioned_result(spark):
    rng = random.Random(1)
    ad_ids = [int(rng.expovariate(0.15)) for _ in range(600)]
    html_pages = [
        make_non_semantic_page([random_text(1000 + page_id, 30)], ad_id)
        for page_id, ad_id in enumerate(ad_ids)
    ]
    rows = [
        (page_id, f"http://hot.example/{page_id}", page)
        for page_id, page in enumerate(html_pages)
    ]
    pages_df = table(spark, [*rows, (-1, "http://hot.example/", None)], PAGES_SCHEMA)
    unpartitioned = index_by_id(extract_main_text(pages_df, part_bytes=1 << 30))
    assert (
        index_by_id(extract_main_text(pages_df))
        == index_by_id(extract_main_text(pages_df, part_bytes=100_000))
        == unpartitioned
    )
    for page_id, ad_id in enumerate(ad_ids):
        assert unpartitioned[page_id].n_repeated_blocks == 2 + (
            ad_ids.count(ad_id) >= 2
        )


@pytest.mark.parametrize("part_bytes", [1 << 30, 30_000])
def test_removes_ad_shared_by_two_pages_of_large_host(spark, part_bytes):
    articles = [random_text(1000 + i, 30) for i in range(600)]
    pages = [
        make_non_semantic_page([article], i // 2) for i, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages, part_bytes=part_bytes) == articles


def test_partitions_host_with_few_long_pages_by_byte_size(spark):
    articles = [random_text(1000 + i, 3000) for i in range(20)]
    pages = [
        make_non_semantic_page([article], i // 2) for i, article in enumerate(articles)
    ]
    part_bytes = sum(map(len, pages)) // 10 + 1
    pages_df = table(
        spark, [("site.example", page) for page in pages], "host string, html string"
    )
    assert _find_large_hosts(pages_df, part_bytes).collect() == [("site.example", 10)]
    assert extract_texts(spark, pages, part_bytes=part_bytes) == articles


def test_single_page_partitions_match_unpartitioned_result(spark):
    html_pages = [
        make_non_semantic_page([random_text(i % 7, 40)], i % 4) for i in range(10)
    ]
    html_pages += [make_non_semantic_page([]), None, "", "two words"]
    rows = [
        (page_id, f"//{host}.example", page)
        for host in "ab"
        for page_id, page in enumerate(html_pages)
    ]
    pages_df = table(
        spark, [*rows, *rows[:3], (20, "//c.example", html_pages[0])], PAGES_SCHEMA
    )
    assert sorted(extract_main_text(pages_df, part_bytes=50).collect()) == sorted(
        extract_main_text(pages_df).collect()
    )


@pytest.mark.parametrize("words", [0, 20])
def test_handles_partitioned_host_without_repeated_text(spark, words):
    articles = [random_text(seed, words) for seed in range(800)]
    assert (
        extract_texts(
            spark, [article or None for article in articles], part_bytes=10_000
        )
        == articles
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 200_000)
    duplicate_text = random_text(2, 30)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "::", "<nav>only</nav>"),
        (None, None, "bare"),
        (4, "//a.example", long_text),
    ]
    rows += [(5, "http://b.example", f"<p>{duplicate_text}")] * 2 + [
        (page_id, "http://c.example", duplicate_text) for page_id in range(10, 17)
    ]
    actual = extract_main_text(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA))
    ).collect()
    actual.sort(key=lambda row: row.page_id or 0)
    assert [row.text for row in actual] == [
        "bare",
        "",
        "",
        "",
        long_text,
        *[duplicate_text] * 9,
    ]
    assert extract_texts(spark, []) == [] and extract_texts(spark, [None]) == [""]


def test_extracts_articles_from_sample(spark, sample):
    actual = index_by_id(page_texts(spark, sample))
    for page in read_corpus_table(spark, sample, "pages").collect():
        fragments = re.split(
            "<[^>]*>",
            "".join(re.findall("<article>(.*)</article>", page.html or "", re.S)),
        )
        expected_text = "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        assert actual[page.page_id][1:4] == (
            page.url,
            expected_text,
            len(expected_text),
        )
