"""Parse the tables of a single HTML page row by row. Used by `html_tables` for each page."""

import re
from collections import defaultdict, deque
from collections.abc import Callable, Collection, Iterator
from decimal import Decimal
from functools import lru_cache
from itertools import count
from typing import NamedTuple

from matchmart.sources.markup import (
    TAG_REST,
    get_attribute,
    decode_references,
    strip_hidden_markup,
)

# Spark's row size limit, and its maximum overhead per string in an array.
MAX_VALUE_BYTES = 2**31 - 16
_BYTES_PER_TEXT = 16
_CACHE_SIZE = 4096

_TABLE_TAG = re.compile(rf"<(/?)table{TAG_REST}", re.I | re.A)
_ROW_TAG = re.compile(rf"<(t(?:r|head|body|foot)|/thead){TAG_REST}", re.I | re.A)
_GRID_TAGS = re.compile(
    rf"(?:</?(?:t[rdh]|thead|tbody|tfoot|wbr){TAG_REST})++", re.I | re.A
)
_CELL_START = re.compile(r"<[tT](?=[dhDH][\s/>])", re.A)
_CELL = re.compile(
    rf"([dh])({TAG_REST})([^<]*+(?:<(?!/t[dhr][\s>])[^<]*+)*+)", re.I | re.A
)
_ANCHOR = re.compile(rf"<[aA]({TAG_REST})")
_ANY_TAG = re.compile(rf"</?[a-zA-Z][^\s/>]*+{TAG_REST}")
_ENTITY = re.compile(r"&#?\w+;")

Texts = list[str | None]


class TooLargeError(ValueError):
    """Raised when cells exceed Spark's value size limit. Even a small page can trigger this with a large colspan."""


class Table(NamedTuple):
    """A parsed table. `rows` yields each row's texts, their hrefs, its own cells' links, and a byte size upper bound."""

    number: int
    parent: int | None
    header: Texts
    rows: Iterator[tuple[Texts, Texts | None, list[str] | None, int]]


class _CellSpan(NamedTuple):
    """Contiguous columns covered by one cell, in this row and the next `rows` - 1 rows."""

    column: int
    width: int
    cell: str
    rows: int


def _iter_table_markup(page: str) -> Iterator[tuple[int | None, str]]:
    """Iterate over each table's parent and markup in start tag order. Nested tables are flattened to their content."""
    parents, contents, open_tables = [], [], []

    def close_table() -> None:
        inner = contents[open_tables.pop()]
        if open_tables:
            # A placeholder tag prevents the adjacent text from concatenating into a new tag.
            contents[open_tables[-1]].append(
                _GRID_TAGS.sub("<wbr>", "".join(["<wbr>", *inner, "<wbr>"]))
            )

    tokens = _TABLE_TAG.split(strip_hidden_markup(page))
    for is_end_tag, markup in zip(tokens[1::2], tokens[2::2]):
        if not is_end_tag:
            parents.append(open_tables[-1] if open_tables else None)
            open_tables.append(len(contents))
            contents.append([])
        elif open_tables:
            close_table()
        if open_tables:
            contents[open_tables[-1]].append(markup)
    while open_tables:
        close_table()
    return zip(parents, map("".join, contents))


def _text(cell: str) -> str | None:
    return (
        " ".join(decode_references(_ANY_TAG.sub("", _CELL.match(cell)[3])).split())
        or None
    )


def _link(cell: str) -> str | None:
    cell_type, _, content = _CELL.match(cell).groups()
    anchor = _ANCHOR.search(content) if cell_type in "dD" else None
    href = get_attribute(anchor[1], "href") if anchor else None
    # Decode only semicolon-terminated entities in URLs: "&copy=1" is a query parameter.
    return href and _ENTITY.sub(lambda entity: decode_references(entity[0]), href)


def _parse_span(cell: str, attribute: str) -> int:
    digits = re.match(
        r"\s*([0-9]+)", get_attribute(_CELL.match(cell)[2], attribute) or ""
    )
    return max(int(Decimal(digits[1])), 1) if digits else 1


def _lay_out(
    cells: tuple[str, ...], from_above: tuple[_CellSpan, ...]
) -> tuple[list[_CellSpan], tuple[_CellSpan, ...]]:
    """Position cells around earlier rowspans. Return this row's spans and those that continue into the next row."""
    spans, pending_spans, column = [], deque(from_above), 0
    for cell in cells:
        width = _parse_span(cell, "colspan")
        while width:
            if pending_spans and pending_spans[0].column == column:
                spans.append(pending_spans.popleft())
            else:
                span_width = (
                    min(width, pending_spans[0].column - column)
                    if pending_spans
                    else width
                )
                spans.append(
                    _CellSpan(column, span_width, cell, _parse_span(cell, "rowspan"))
                )
                width -= span_width
            column += spans[-1].width
    spans += pending_spans
    return spans, tuple(
        span._replace(rows=span.rows - 1) for span in spans if span.rows > 1
    )


def _expand_spans(
    spans: list[_CellSpan], get_value: Callable[[str], str | None]
) -> tuple[Texts, int]:
    """Repeat each cell's value across its span. Return the values and their size, which is checked before allocation."""
    size = _BYTES_PER_TEXT * (spans[-1].column + spans[-1].width)
    size += sum(
        span.width * len((get_value(span.cell) or "").encode()) for span in spans
    )
    if size > MAX_VALUE_BYTES:
        raise TooLargeError
    values = []
    for span in spans:
        values += [None] * (span.column - len(values))
        values += [get_value(span.cell)] * span.width
    return values, size


def _make_names_unique(names: Texts) -> Texts:
    counters = defaultdict(count)
    return [
        f"{name}.{suffix}" if name and (suffix := next(counters[name])) else name
        for name in names
    ]


class TableReader:
    """Reusable HTML table parser. Most cells and headers repeat, so parsed values are kept in LRU caches."""

    def __init__(
        self, numbers: Collection[int] | None = None, with_links: bool = False
    ):
        self._numbers = numbers
        self._with_links = with_links
        self._text, self._link, self._lay_out = map(
            lru_cache(_CACHE_SIZE), (_text, _link, _lay_out)
        )

    def tables(self, page: str) -> Iterator[Table]:
        """Yield the selected tables of a page. Other tables are not parsed, and spans are expanded lazily per row."""
        for number, (parent, markup) in enumerate(_iter_table_markup(page)):
            if self._numbers is None or number in self._numbers:
                (cells, spans), body = self._head_and_body(markup)
                header = _make_names_unique(
                    _expand_spans(spans, self._text)[0]
                    if spans
                    else list(map(self._text, cells))
                )
                yield Table(number, parent, header, self._rows(body, len(header)))

    def whole(self, page: str) -> tuple[list[tuple], int]:
        """Return the selected tables as `(table_no, header, rows, links)` and an upper bound on their total bytes."""
        tables, size = [], 0
        for table in self.tables(page):
            rows, links = [], []
            size += _BYTES_PER_TEXT * len(table.header)
            for texts, _, row_links, row_bytes in table.rows:
                if (size := size + row_bytes) > MAX_VALUE_BYTES:
                    raise TooLargeError
                rows.append(texts)
                links.append(row_links)
            tables.append(
                (table.number, table.header, rows, links if self._with_links else [])
            )
        return tables, size

    def _head_and_body(self, table_markup: str) -> tuple[tuple, list[tuple]]:
        """Return the cells of the last header row and of all body rows, with their spans where present."""
        header = ((), None)
        body = []
        active_rowspans = ()
        in_header = False
        tokens = ["tbody", *_ROW_TAG.split(table_markup)]
        for tag, markup in zip(map(str.lower, tokens[::2]), tokens[1::2]):
            cells, spans = _CELL_START.split(markup)[1:], None
            if tag != "tr":
                in_header, active_rowspans = tag == "thead", ()
                if not cells:
                    continue
            if active_rowspans or "span" in markup.lower():
                spans, active_rowspans = self._lay_out(tuple(cells), active_rowspans)
            if in_header:
                header = cells, spans
            else:
                body.append((cells, spans, len(markup)))
        return header, body

    def _rows(self, body: list[tuple], width: int) -> Iterator[tuple]:
        for cells, spans, markup_length in body:
            texts, size = (
                _expand_spans(spans, self._text)
                if spans
                else (list(map(self._text, cells)), 4 * markup_length)
            )
            padding = [None] * (width - len(texts))
            hrefs = None
            links = None
            if self._with_links:
                cell_hrefs = list(map(self._link, cells))
                hrefs, href_bytes = (
                    _expand_spans(spans, self._link) if spans else (cell_hrefs, size)
                )
                hrefs = hrefs + padding
                links = [href for href in cell_hrefs if href is not None]
                size = size + href_bytes
            yield texts + padding, hrefs, links, size + _BYTES_PER_TEXT * len(padding)
