"""Select a page's article by unique word count and strip boilerplate from it.

This is the per-page step of `main_text`, run after repeated text has been counted for each host. Repetition cannot
identify reader comments or any boilerplate on a single-page host, so blocks that the markup clearly marks as
boilerplate are removed too.
"""

from collections import Counter, defaultdict, namedtuple
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

from matchmart.llm.html_blocks import ANYWHERE, IN_ARTICLE, IN_MAIN, Block

# A block with its word count and the number of pages that share half of its words, any word, and each word.
MeasuredBlock = namedtuple(
    "MeasuredBlock", [*Block._fields, "words", "pages", "most_pages", "pages_by_word"]
)

_MIN_TEMPLATE_PAGES = 3


class RepeatLimits(NamedTuple):
    """Thresholds for boilerplate detection.

    A repeat is a run of `min_tokens` words and block boundaries found on at least two pages of a host. Articles
    quote each other, so a repeat in the article body is removed only if it is site-wide: it must appear on
    `site_percent` of the pages and, if semantic markup identifies the article, on more than two.

    Unique words are down-weighted by a factor of `doubt` in elements with boilerplate-like names. A page with only
    site-wide text is treated as a duplicate article, unless its word count is below `bare_percent` of the host's mean.
    """

    min_tokens: int = 8
    site_percent: int = 66
    doubt: float = 5.0
    bare_percent: int = 90


class HostSize(NamedTuple):
    """The number of distinct non-empty pages on a host and their total word count."""

    pages: int
    words: int


def _select_best_region(
    candidates: list[MeasuredBlock], site_threshold: int, limits: RepeatLimits
) -> int | None:
    """Return the region with the best unique-word score. A headline and semantic markup each double the score."""
    headline_regions = {block.region for block in candidates if block.headline}
    content_scores = Counter()
    total_scores = Counter()
    for block in candidates:
        if block.mostly_links and block.scope == ANYWHERE:
            continue
        n_signals = (block.scope > ANYWHERE) + (block.region in headline_regions)
        is_page_specific = block.pages < site_threshold
        # An article with both a headline and semantic markup is not penalised for being republished.
        rarity = 1 if n_signals == 2 and is_page_specific else block.pages**-2
        weight = (
            0
            if block.mostly_links
            else block.words * rarity * 2**n_signals * limits.doubt**-block.doubts
        )
        total_scores[block.region] += weight
        content_scores[block.region] += (
            weight if is_page_specific or block.scope > ANYWHERE else 0
        )
    return max(
        total_scores,
        key=lambda region: (content_scores[region], total_scores[region]),
        default=None,
    )


def _select_article_blocks(
    blocks: list[MeasuredBlock], site_threshold: int, limits: RepeatLimits
) -> list[MeasuredBlock]:
    """Return the blocks of the best-scoring region and its related sections.

    Regions with the same `look` are included unless the best region has its own headline. Inside an article element,
    so are the element itself and any suspected boilerplate regions with enough unique words and no link-heavy blocks.
    """
    candidates = [block for block in blocks if not block.furniture]
    regions = defaultdict(list)
    for block in candidates:
        regions[block.region].append(block)
    if not (
        best := regions.get(_select_best_region(candidates, site_threshold, limits))
    ):
        return []
    first = best[0]
    has_headline = any(block.headline for block in best)
    n_words = sum(block.words for block in best)

    def is_article_section(region: list[MeasuredBlock]) -> bool:
        other = region[0]
        n_unique = sum(
            block.words for block in region if block.pages == 1 and not block.set_apart
        )
        if region is best or (other.look == first.look and not has_headline):
            return True
        is_likely_content = (
            other.doubts
            and n_unique * limits.doubt > n_words
            and not any(block.mostly_links for block in region)
        )
        return other.article == first.article != 0 and (
            other.region == other.article or is_likely_content
        )

    selected_ids = {
        region_id for region_id, region in regions.items() if is_article_section(region)
    }
    return [block for block in candidates if block.region in selected_ids]


def _find_article_body(region: list[MeasuredBlock]) -> tuple[int, int]:
    """Return the `place` with the most page-specific words and the number of pages that share its text."""
    prose = [block for block in region if not block.mostly_links] or region
    place_scores = Counter()
    for block in prose:
        place_scores[block.place] += block.words / block.pages**2
    body_place = max(place_scores, key=place_scores.get)
    body_counts = sorted(
        (block.pages, block.words) for block in prose if block.place == body_place
    )
    # Use the word-weighted 10th percentile of page counts, so that one changed line does not hide a duplicate page.
    remaining = sum(n_words for _, n_words in body_counts) / 10
    return body_place, next(
        n_copies
        for n_copies, n_words in body_counts
        if (remaining := remaining - n_words) <= 0
    )


def _find_heading_blocks(
    blocks: list[MeasuredBlock],
    first_block: MeasuredBlock,
    rare_threshold: int,
    has_other_pages: bool,
) -> list[MeasuredBlock]:
    """Find the heading blocks for an article that has no headline.

    Return the nearest preceding headline found on fewer than `rare_threshold` pages, plus the blocks of its region
    that lie between it and the article. A headline in a header could be the site name, so it is accepted only if
    there are other pages to compare against. If no headline qualifies, return the opening prose of the main element.
    """
    preceding = blocks[
        : next(index for index, block in enumerate(blocks) if block is first_block)
    ]

    def is_candidate(block: MeasuredBlock) -> bool:
        return not block.furniture and block.doubts <= first_block.doubts

    for index, block in reversed(list(enumerate(preceding))):
        if (
            block.headline
            and block.article in (0, first_block.article)
            and block.pages < rare_threshold
        ):
            if is_candidate(block) or has_other_pages:
                following = preceding[index + 1 :]
                return [
                    block,
                    *(
                        other
                        for other in following
                        if other.region == block.region and not other.furniture
                    ),
                ]
    intro_blocks = (
        block for block in preceding if block.scope == IN_MAIN and is_candidate(block)
    )
    return [
        block
        for block in intro_blocks
        if not block.set_apart and not block.mostly_links
    ]


def _remove_repeated_spans(
    block: MeasuredBlock, min_pages: int, limits: RepeatLimits
) -> bytes:
    """Return the text without long spans shared by at least `min_pages` pages, or empty if all words are shared."""
    if block.most_pages < min_pages:
        return block.text
    retained_words = []
    for is_shared, run in groupby(
        zip(block.pages_by_word >= min_pages, block.text.split(b" ")),
        key=lambda pair: pair[0],
    ):
        words = [word for _, word in run]
        if not is_shared or len(words) < min(limits.min_tokens, block.words):
            retained_words += words
    return b" ".join(retained_words)


def _strip_boilerplate(
    blocks: list[MeasuredBlock],
    article: list[MeasuredBlock],
    host: HostSize,
    site_threshold: int,
    limits: RepeatLimits,
) -> Iterator[tuple[MeasuredBlock, bytes]]:
    """Yield each non-boilerplate article block with its cleaned text."""
    scope, (body_place, n_copies) = article[0].scope, _find_article_body(article)
    is_short = (
        100 * sum(block.words for block in blocks) * host.pages
        < limits.bare_percent * host.words
    )
    if scope > ANYWHERE:
        site_threshold = max(site_threshold, _MIN_TEMPLATE_PAGES)
    elif is_short and n_copies >= site_threshold:
        n_copies = 1
    # A duplicated article's title and captions may lie outside its body, and repeat about as often as the body does.
    rare_threshold = max(n_copies + 1, min(2 * n_copies, site_threshold))
    common_threshold = max(site_threshold, 2 * n_copies)
    if not any(block.headline for block in article):
        article = (
            _find_heading_blocks(
                blocks, article[0], rare_threshold, host.pages > n_copies
            )
            + article
        )
    content_indices = [
        index
        for index, block in enumerate(article)
        if block.pages < rare_threshold and not block.mostly_links
    ] or [0]
    body_indices = [
        index for index in content_indices if article[index].place == body_place
    ] or content_indices
    for index, block in enumerate(article):
        is_interior = body_indices[0] < index < body_indices[-1] or (
            scope == IN_ARTICLE and content_indices[0] < index < content_indices[-1]
        )
        is_prose = block.place == body_place or (
            (is_interior or scope == IN_ARTICLE) and not block.set_apart
        )
        is_label = block.words + 2 < limits.min_tokens
        if is_prose and is_interior:
            # Keep short labels: headings and table cells recur across articles of the same type.
            yield block, (
                block.text
                if is_label
                else _remove_repeated_spans(
                    block, max(common_threshold, _MIN_TEMPLATE_PAGES), limits
                )
            )
        elif block.mostly_links and block.scope == ANYWHERE and not block.headline:
            continue
        elif (
            is_prose
            or (is_label and is_interior)
            or block.pages < (2 if block.set_apart else rare_threshold)
        ):
            yield block, _remove_repeated_spans(block, common_threshold, limits)


def clean_page(
    blocks: list[MeasuredBlock], host: HostSize, limits: RepeatLimits
) -> tuple[bytes, int, int, int]:
    """Return the cleaned text and the counts of all blocks, removed repeated blocks and other removed blocks."""
    site_threshold = max(2, -(-limits.site_percent * host.pages // 100))
    article = _select_article_blocks(blocks, site_threshold, limits)
    cleaned_blocks = (
        _strip_boilerplate(blocks, article, host, site_threshold, limits)
        if article
        else ()
    )
    texts = {id(block): text for block, text in cleaned_blocks if text}
    n_repeated = sum(block.pages > 1 for block in blocks if id(block) not in texts)
    return (
        b"\n\n".join(texts.values()),
        len(blocks),
        n_repeated,
        len(blocks) - len(texts) - n_repeated,
    )
