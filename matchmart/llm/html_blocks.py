"""Parse the visible text of an HTML page into blocks annotated with markup features.

This is the per-page helper of `main_text`. It parses tags from left to right, never fails on malformed
input, and closes elements whose end tags are optional in HTML.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

from matchmart.sources.markup import decode_references

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?
    |(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
    |(/?[a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z))""",
    re.I | re.S | re.A | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LIST_TAGS = {"ul", "ol", "dl"}
_PROSE_TAGS = _LIST_TAGS | set(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre hr figure figcaption".split()
)
_PROSE_TAGS |= set("table caption thead tbody tfoot tr td th".split())
_BOILERPLATE_TAGS = set("nav menu header footer aside form dialog".split())
_CONTAINER_TAGS = set(
    "html body main article section div center address details summary fieldset".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_INVISIBLE_TAGS = set(
    "template svg canvas object audio video select datalist button".split()
)
# The open elements that a start tag implicitly closes. Every block element closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}}

# ARIA roles and class/id tokens that indicate boilerplate.
_BOILERPLATE_ROLES = set(
    "navigation menu menubar banner contentinfo complementary search form dialog alertdialog".split()
)
_COMMENT_WORDS = set("comment comments reply replies respond disqus".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar topbar
    header masthead footer copyright sidebar aside widget related
    cookie cookies consent gdpr notice banner popup modal newsletter subscribe share social
    ad ads advert adverts advertisement advertising sponsor sponsored promo""".split()
)
# Boilerplate elements that can enclose the article when their end tag is missing.
_WRAPPERS = frozenset("nav menu header footer".split())
# Class name prefixes that describe a wrapper or a topic, as in `has-sidebar` and `tag-social`.
_MODIFIER_WORDS = set("has with without no layout tag category".split())
# Class name suffixes that describe page state, as in `comments-open`.
_STATE_WORDS = {"open", "closed", "enabled", "disabled"}
# Tokens that mark a header as part of the article.
_ARTICLE_WORDS = {"article", "entry", "post"}

# Content scopes, in increasing order of confidence that the text is main content.
ANYWHERE, IN_MAIN, IN_ARTICLE = range(3)


class Block(NamedTuple):
    """A paragraph, heading or other run of text.

    - `place` is a hash of the block's container path.
    - `region` is the ID of the nearest enclosing article, main or boilerplate-like element.
      `look` is that element's path hash, and `article` is the ID of the outermost article, or 0.
    - `scope` is `ANYWHERE` or one of the `IN_` values.
    - `doubts` counts the ancestors with boilerplate-like names; `furniture` marks definite boilerplate.
    - `set_apart` marks text directly inside a container, or in a paragraph whose class name suggests boilerplate.
    - `headline` marks an `h1` that is not inside any boilerplate other than a header.
    """

    text: str
    place: int
    region: int
    look: int
    article: int
    scope: int
    doubts: int
    furniture: bool
    mostly_links: bool
    set_apart: bool
    headline: bool


class _Tag(NamedTuple):
    """Features of a start tag. `bars` holds strong boilerplate signals: tags, roles and comment-section tokens.

    `named` is set if a whole class name consists of boilerplate tokens, and `hinted` if any token matches.
    """

    look: bytes = b""
    scope: int = ANYWHERE
    bars: frozenset[str] = frozenset()
    named: bool = False
    hinted: bool = False
    hidden: bool = False


@dataclass(slots=True)
class _Region:
    """An element whose markup identifies its content type.

    `holds` records whether it contains another `region`, the page's `title` (the first `h1`), or a
    `landmark` (an article or main element).
    """

    number: int = 0
    parent: "_Region | None" = None
    tag: _Tag = _Tag()
    look: int = 0
    scope: int = ANYWHERE
    holds: set[str] = field(default_factory=set)
    article: int = 0
    doubts: int = 0
    named: bool = False
    bars: frozenset[str] = frozenset()

    def note(self, content_type: str) -> None:
        """Record that this region and all its ancestors contain `content_type`."""
        region = self
        while region and content_type not in region.holds:
            region.holds.add(content_type)
            region = region.parent

    def inherit(self) -> None:
        """Resolve the properties inherited from ancestor regions. Call after the whole page is parsed."""
        parent = self.parent
        tag = self.tag
        signals = self.tag.bars
        # Boilerplate that wraps the page title, or a form that wraps other regions, is only a weak signal.
        if "title" in self.holds:
            signals &= {"header", "aside"}
        if "region" in self.holds:
            signals -= {"form"}
        self.bars = (
            signals
            | {
                ANYWHERE: parent.bars,
                IN_MAIN: frozenset(),
                IN_ARTICLE: parent.bars - _WRAPPERS,
            }[tag.scope]
        )
        if tag.scope != IN_MAIN:
            self.doubts = parent.doubts + (
                tag.hinted or self.bars != parent.bars | tag.bars
            )
        self.named = (parent.named or tag.named) and self.holds.isdisjoint(
            ("title", "landmark")
        )
        self.article = parent.article or (self.number if tag.scope == IN_ARTICLE else 0)


class _ElementContext(NamedTuple):
    """Parser state inside an open element."""

    region: _Region
    place: int = 0
    hidden: bool = False
    link: bool = False
    hinted: bool = False


def _tokenize_element_names(name: str, attributes: dict[str, str]) -> list[set[str]]:
    """Return a token set for each class name or id that describes the element's purpose.

    Heading and section ids are usually skipped because they tend to repeat the title.
    """
    *labels, id_tokens = (
        [token.lower() for token in _NAME_PART.findall(label)]
        for label in (*attributes.get("class", "").split(), attributes.get("id", ""))
    )
    if name not in _PROSE_TAGS and (
        name != "section"
        or _BOILERPLATE_WORDS.issuperset(set(id_tokens) - {"section", "list"})
    ):
        labels.append(id_tokens)
    names = (
        label for label in labels if label and _MODIFIER_WORDS.isdisjoint(label[:-1])
    )
    return [set(label) for label in names if label[-1] not in _STATE_WORDS]


def _read_tag(name: str, markup: str, outer_scope: int) -> _Tag:
    if name in ("html", "body"):
        return _Tag()
    attributes = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(markup)
    }
    token_sets = _tokenize_element_names(name, attributes)
    role = attributes.get("role", "").lower()
    tokens = set().union(*token_sets)
    allowed = {"header"} if outer_scope or tokens & _ARTICLE_WORDS else set()
    partial_match = bool(tokens & _BOILERPLATE_WORDS - allowed)
    full_match = any(
        token_set <= _BOILERPLATE_WORDS - allowed for token_set in token_sets
    )
    signals = (
        frozenset(
            ({name} & _BOILERPLATE_TAGS)
            | ({role} & _BOILERPLATE_ROLES)
            | (tokens & _COMMENT_WORDS)
        )
        - allowed
    )
    hidden = (
        name in _INVISIBLE_TAGS
        or "hidden" in attributes
        or bool(_HIDING_STYLE.search(attributes.get("style", "")))
    )
    if name not in _BLOCK_TAGS:
        # On an inline element, "comment" indicates syntax-highlighted code, so keep the text.
        return _Tag(
            hidden=hidden
            or role in _BOILERPLATE_ROLES
            or (full_match and "comment" not in tokens)
        )

    is_body = attributes.get("itemprop") == "articleBody" and outer_scope != IN_ARTICLE
    scope = (
        IN_MAIN
        if "main" in (name, role)
        else IN_ARTICLE if is_body or "article" in (name, role) else ANYWHERE
    )
    label = " ".join(
        [name, *_NAME_PART.findall(attributes.get("class") or attributes.get("id", ""))]
    )
    signature = b"" if name in _PROSE_TAGS and not partial_match else label.encode()
    return _Tag(signature, scope, signals, full_match, partial_match, hidden)


class BlockReader:
    """A reusable HTML block parser. Most tags recur across pages, so parsed tags are kept in an LRU cache."""

    def __init__(self):
        self._read_tag = lru_cache(8192)(_read_tag)

    def read(self, html: str) -> list[Block]:
        """Return non-empty blocks in document order, with character references decoded and whitespace collapsed."""
        self._found, self._texts, self._linked, self._regions = [], [], 0, [_Region()]
        self._open, self._open_blocks, self._depths = (
            [("", _ElementContext(self._regions[0]))],
            [""],
            Counter(),
        )
        segments = _MARKUP.split(html)
        self._add_text(segments[0])
        for tag, attributes, text in zip(
            segments[2::4], segments[3::4], segments[4::4]
        ):
            if tag and tag[0] == "/":
                self._end(tag[1:].lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._finish_block()
        return self._blocks()

    def _blocks(self) -> list[Block]:
        """Resolve region properties and build the final blocks.

        A class name or id alone marks text as boilerplate only if the page has an explicit article
        and such names do not cover its entire body.
        """
        for region in self._regions[1:]:
            region.inherit()
        articles = {
            region.number
            for region in self._regions
            if region.article and not region.bars
        }
        body_flags = {
            ctx.region.named
            for _, ctx, name, _ in self._found
            if ctx.region.number in articles and name != "h1"
        }
        filter_by_name = bool(articles) and body_flags != {True}
        blocks = []
        for (
            text,
            (region, path_hash, _, _, has_hint),
            name,
            mostly_links,
        ) in self._found:
            is_boilerplate = bool(region.bars) or (filter_by_name and region.named)
            region_fields = (
                region.number,
                region.look,
                region.article,
                region.scope,
                region.doubts,
                is_boilerplate,
            )
            is_non_prose = has_hint or name not in _PROSE_TAGS
            is_headline = name == "h1" and region.bars <= {"header"}
            blocks.append(
                Block(
                    text,
                    path_hash,
                    *region_fields,
                    mostly_links,
                    is_non_prose,
                    is_headline,
                )
            )
        return blocks

    def _add_text(self, text: str) -> None:
        context = self._open[-1][1]
        if not context.hidden:
            self._texts.append(decode_references(text))
            if context.link:
                self._linked += len(self._texts[-1].strip())

    def _finish_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            self._found.append(
                (
                    text,
                    self._open[-1][1],
                    self._open_blocks[-1],
                    2 * self._linked > len(text),
                )
            )
        self._texts, self._linked = [], 0

    def _inside(self, name: str, attributes: str) -> _ElementContext:
        region, path_hash, hidden, in_link, has_hint = self._open[-1][1]
        tag = self._read_tag(name, attributes, region.scope)
        path_hash = crc32(tag.look, path_hash)
        is_paragraph = name in _PROSE_TAGS and name not in _LIST_TAGS
        if tag.scope or tag.bars or (tag.named if is_paragraph else tag.hinted):
            region.note("region")
            region = _Region(
                len(self._regions), region, tag, path_hash, max(region.scope, tag.scope)
            )
            self._regions.append(region)
        if tag.scope:
            region.note("landmark")
        if name == "h1" and "title" not in self._regions[0].holds:
            region.note("title")
        has_hint = has_hint or (is_paragraph and tag.hinted)
        return _ElementContext(
            region, path_hash, hidden or tag.hidden, in_link or name == "a", has_hint
        )

    def _start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._finish_block()
            while self._open_blocks[-1] == "p" or self._open_blocks[
                -1
            ] in _IMPLIED_END_TAGS.get(name, ()):
                self._end(self._open_blocks[-1])
        if name == "br":
            self._add_text(" ")
        if name in _VOID_TAGS or (name in _INVISIBLE_TAGS and attributes.endswith("/")):
            return
        self._open.append((name, self._inside(name, attributes)))
        self._depths[name] += 1
        if name in _BLOCK_TAGS:
            self._open_blocks.append(name)

    def _end(self, name: str) -> None:
        is_block = name in _BLOCK_TAGS
        if is_block:
            self._finish_block()
        while self._depths[name]:
            current_tag = self._open[-1][0]
            if current_tag in _BLOCK_TAGS:
                if not is_block and name != "a" and name not in _INVISIBLE_TAGS:
                    return
                self._finish_block()
                self._open_blocks.pop()
            self._open.pop()
            self._depths[current_tag] -= 1
            if current_tag == name:
                return
