"""Parse schedule pages, which contain one table of matches and report links per league."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.functions.parsing import to_day, to_integer, to_number
from matchmart.operators.reshape import with_column_evaluated_once
from matchmart.sources.html_tables import (
    TOO_LARGE,
    cells_by_header,
    has_headers,
    header_positions,
    extract_page_tables,
)
from matchmart.sources.responses import USABLE, is_usable

# Required schedule headers. The second xG column belongs to the away team.
HEADERS = ("Wk", "Date", "Home", "xG", "Score", "xG.1", "Away")


def parse_schedules(responses: DataFrame) -> DataFrame:
    """Add each page's first table as `schedule` and its validation result as `verdict`."""
    parsed_df = with_column_evaluated_once(
        responses,
        "tables",
        extract_page_tables(F.col("body"), numbers=[0], with_links=True),
    )
    verdict = (
        F.when(F.col("tables").isNull(), TOO_LARGE)
        .when(F.col("schedule").isNull(), "missing_table")
        .when(~has_headers(F.col("schedule"), HEADERS), "missing_column")
        .otherwise(USABLE)
    )
    return (
        parsed_df.withColumn("schedule", F.get("tables", 0))
        .withColumn("verdict", verdict)
        .drop("tables")
    )


def _is_report_link(href: Column) -> Column:
    return href.contains(F.col("competition"))


def extract_non_blank_rows(schedules: DataFrame) -> DataFrame:
    """Return the non-blank rows of usable schedules, indexed before (`row_no`) and after (`seq`) filtering."""

    def build_row_struct(cells: Column, row_no: Column) -> Column:
        return F.struct(
            row_no.alias("row_no"),
            cells.alias("cells"),
            F.get("schedule.links", row_no).alias("links"),
        )

    rows = F.filter(
        F.transform("schedule.rows", build_row_struct),
        lambda row: F.array_max(row["cells"]).isNotNull(),
    )
    pages = schedules.where(is_usable()).withColumns(
        {
            "positions": header_positions(F.col("schedule.header"), HEADERS),
            "report_links": F.array_distinct(
                F.filter(F.flatten("schedule.links"), _is_report_link)
            ),
        }
    )
    page_columns = ("url", "competition", "positions", "report_links")
    return pages.select(*page_columns, F.posexplode(rows).alias("seq", "row")).select(
        *page_columns, "seq", "row.*"
    )


def _extract_typed_rows(schedules: DataFrame, *extra_columns: str) -> DataFrame:
    """Return typed non-blank rows, each with its own report link and the link matched by position."""
    cells = cells_by_header(HEADERS)
    return extract_non_blank_rows(schedules).select(
        "url",
        "seq",
        to_integer(cells["Wk"]).alias("gw"),
        to_day(cells["Date"]).alias("match_date"),
        cells["Home"].alias("home_name"),
        to_number(cells["xG"]).alias("home_xg"),
        cells["Score"].alias("score"),
        to_number(cells["xG.1"]).alias("away_xg"),
        cells["Away"].alias("away_name"),
        F.get(F.filter("links", _is_report_link), 0).alias("match_link"),
        F.get("report_links", "seq").alias("paired_link"),
        *extra_columns,
    )


def schedule_rows(schedules: DataFrame) -> DataFrame:
    """Return all non-blank rows, numbered per page by `seq`. Only played matches have a `match_link`."""
    return _extract_typed_rows(schedules).drop("paired_link")


def schedule_rows_with_competition(schedules: DataFrame) -> DataFrame:
    """Return `schedule_rows` with each page's `competition` column."""
    return _extract_typed_rows(schedules, "competition").drop("paired_link")


def pair_rows_by_position(schedules: DataFrame) -> DataFrame:
    """Pair each page's n-th schedule row with its n-th distinct report link, as `paired_link`.

    Unpaired rows and links are dropped. A postponed match in the middle of the table shifts every
    later link onto the wrong row; those rows are flagged as `shifted`.
    """
    paired_df = _extract_typed_rows(schedules).where(F.col("paired_link").isNotNull())
    return paired_df.withColumn(
        "shifted", ~F.col("paired_link").eqNullSafe(F.col("match_link"))
    )


def _relink_by_position(schedules: DataFrame) -> DataFrame:
    return pair_rows_by_position(schedules).withColumn(
        "match_link", F.col("paired_link")
    )


# Use the report link in the match's own row, or pair by position for pages that list links separately.
PAIRING_STRATEGIES = {"row": schedule_rows, "position": _relink_by_position}


def extract_schedule_links(schedules: DataFrame) -> DataFrame:
    """Return all links of each schedule table in page order; `report_no` numbers the distinct reports.

    Each window partition covers at most one page, so its size does not grow with the dataset.
    """

    def build_link_structs(hrefs: Column, row_no: Column) -> Column:
        return F.transform(
            hrefs, lambda href: F.struct(row_no.alias("row_no"), href.alias("href"))
        )

    ordered_links = F.flatten(F.transform("schedule.links", build_link_structs))
    links = schedules.select(
        "url", "competition", F.posexplode(ordered_links).alias("link_no", "link")
    )
    links = links.select(
        "url",
        "link_no",
        "link.*",
        _is_report_link(F.col("link.href")).alias("is_report"),
    )
    occurrence = F.row_number().over(
        Window.partitionBy("url", "href").orderBy("link_no")
    )
    running_report_count = F.count_if("new_report").over(
        Window.partitionBy("url").orderBy("link_no")
    )
    return (
        links.withColumn("new_report", F.col("is_report") & (occurrence == 1))
        .withColumn(
            "report_no",
            F.when(F.col("new_report"), running_report_count - 1).cast("int"),
        )
        .drop("new_report")
    )
