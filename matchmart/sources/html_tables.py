"""Extract HTML tables as grids of cell text.

Spark has no HTML reader and its XML functions reject typical web pages, so this step runs in
Python on Arrow batches. It only builds the cell grid; selection, validation and casting are left
to Spark expressions. Tables the caller does not request are skipped without being parsed.
"""

from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from matchmart.operators.batching import SizedValues, bounded_batches, expand_rows
from matchmart.sources.table_layout import TableReader, TooLargeError

# Verdict for a page whose tables exceed Spark's size limit for a single value.
TOO_LARGE = "too_large"

_STRING_LIST_TYPE = pa.list_(pa.string())
_TABLES_TYPE = pa.list_(
    pa.struct(
        {
            "table_no": pa.int32(),
            "header": _STRING_LIST_TYPE,
            "rows": pa.list_(_STRING_LIST_TYPE),
            "links": pa.list_(_STRING_LIST_TYPE),
        }
    )
)
_ROW_FIELDS = {
    **dict.fromkeys(("table_no", "row_no", "parent_table_no"), pa.int32()),
    **dict.fromkeys(("header", "cells", "hrefs"), _STRING_LIST_TYPE),
}


def extract_table_rows(
    pages: DataFrame, *passthrough_cols: str, with_hrefs: bool = False
) -> DataFrame:
    """Return one row per non-`thead` table row in each `body`, prefixed with `passthrough_cols` and `url`.

    - `table_no` is the 0-based index of the table's start tag, ignoring comments and scripts.
    - `row_no` is the 0-based index among the table's own rows.
    - `parent_table_no` identifies the nearest enclosing table, if any.
    - `header` is the last `thead` row; duplicate names are suffixed with `.1`, `.2` and so on.
    - `cells` holds the cell text, padded to the header width. Blank cells are null, spanning cells are
      repeated in every position they cover, and a cell's text includes that of its nested tables.
    - `hrefs`, if requested, holds the href of the first anchor at any depth in each `td`.

    Rows are streamed from the worker as they are parsed, so table size is unbounded. A single row over
    Spark's 2 GiB limit fails the query with an error that includes the page's URL.
    """

    def parse_batch(batch: pa.RecordBatch) -> SizedValues:
        reader = TableReader(with_links=with_hrefs)
        for page_index, body in enumerate(batch["body"]):
            try:
                for table_no, parent_table_no, header, rows in reader.tables(
                    body.as_py() or ""
                ):
                    header_bytes = len(repr(header))
                    for row_no, (cells, hrefs, _, row_bytes) in enumerate(rows):
                        yield (
                            page_index,
                            table_no,
                            row_no,
                            parent_table_no,
                            header,
                            cells,
                            hrefs,
                        ), header_bytes + row_bytes
            except TooLargeError:
                raise TooLargeError(
                    f"a table row of {batch['url'][page_index]} is larger than Spark can hold"
                ) from None

    table_rows = expand_rows(
        pages.select(*passthrough_cols, "url", "body"),
        parse_batch,
        [*passthrough_cols, "url"],
        _ROW_FIELDS,
    )
    return table_rows if with_hrefs else table_rows.drop("hrefs")


def extract_page_tables(
    page: Column, numbers: Collection[int], with_links: bool = False
) -> Column:
    """Return the tables with the given `numbers` as an array of structs, for page-level validation.

    `table_no`, `header` and the cells in `rows` match `extract_table_rows`. `links`, if requested, holds the href
    of each `td`'s first anchor, per row. The array is null if it would exceed Spark's 2 GiB limit.
    """

    def parse_batch(batch: pa.Array) -> SizedValues:
        reader = TableReader(numbers, with_links)
        for body in batch:
            try:
                yield reader.whole(body.as_py() or "")
            except TooLargeError:
                yield None, 0

    @F.arrow_udf(from_arrow_type(_TABLES_TYPE))
    def html_tables(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for pages in bounded_batches(parse_batch(batch)):
                yield pa.array(pages, _TABLES_TYPE)

    return html_tables(page)


def has_headers(table: Column, names: Sequence[str]) -> Column:
    """Check whether a table from `extract_page_tables` has all the given columns, in any order."""
    return F.size(F.array_except(F.lit(list(names)), table["header"])) == 0


def header_positions(header: Column, names: Sequence[str]) -> Column:
    """Return each named column's position in the header, 1-based as `element_at` expects."""
    return F.array(*(F.array_position(header, name).cast("int") for name in names))


def cells_by_header(names: Sequence[str]) -> dict[str, Column]:
    """Map header names to cell expressions. Requires `cells` and a `positions` column from `header_positions`."""
    return {
        name: F.element_at("cells", F.col("positions")[index])
        for index, name in enumerate(names)
    }
