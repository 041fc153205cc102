"""Parse match reports, which contain one player stats table per side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.parsing import to_integer, to_number
from matchmart.operators.reshape import with_column_evaluated_once
from matchmart.sources.html_tables import (
    TOO_LARGE,
    cells_by_header,
    has_headers,
    header_positions,
    extract_page_tables,
)
from matchmart.sources.responses import USABLE, is_usable

# Indices of the home and away player tables in a report, and the columns read from them.
HOME_TABLE, AWAY_TABLE = 3, 10
HEADERS = ("Player", "Pos", "Min", "Gls", "Ast", "xG", "npxG", "xA")


def parse_reports(responses: DataFrame) -> DataFrame:
    """Add each report's two player tables as `lineups`, and their validation result as `verdict`."""
    lineups = extract_page_tables(F.col("body"), numbers=[HOME_TABLE, AWAY_TABLE])
    verdict = (
        F.when(F.col("lineups").isNull(), TOO_LARGE)
        .when(F.size("lineups") < 2, "missing_table")
        .when(
            has_headers(F.get("lineups", 0), HEADERS)
            & has_headers(F.get("lineups", 1), HEADERS),
            USABLE,
        )
        .otherwise("missing_column")
    )
    return with_column_evaluated_once(responses, "lineups", lineups).withColumn(
        "verdict", verdict
    )


def extract_player_tables(reports: DataFrame, *carried: str) -> DataFrame:
    """Return the player table's `header` and `rows` for each `side` of the usable reports."""
    tables = reports.where(is_usable()).select("url", *carried, F.inline("lineups"))
    return tables.withColumn(
        "side", F.when(F.col("table_no") == HOME_TABLE, "home").otherwise("away")
    )


def extract_complete_rows(tables: DataFrame) -> DataFrame:
    """Return the `cells` of each row with no blank cell, even in unused columns. This filters out the totals row."""
    with_positions = tables.withColumn(
        "positions", header_positions(F.col("header"), HEADERS)
    )
    # Cells are never empty strings, so array_contains returns false for a complete row and null if any cell is null.
    return with_positions.select(
        "*", F.posexplode("rows").alias("row_no", "cells")
    ).where(~F.array_contains("cells", ""))


def report_lines(reports: DataFrame, *carried: str) -> DataFrame:
    """Return each complete player row as typed columns, followed by the passthrough columns in `carried`."""
    cells = cells_by_header(HEADERS)
    return extract_complete_rows(extract_player_tables(reports, *carried)).select(
        "url",
        "side",
        "row_no",
        cells["Player"].alias("player"),
        cells["Pos"].alias("pos"),
        to_integer(cells["Min"]).alias("mins"),
        to_integer(cells["Gls"]).alias("gls"),
        to_integer(cells["Ast"]).alias("ast"),
        to_number(cells["xG"]).alias("xg"),
        to_number(cells["npxG"]).alias("npxg"),
        to_number(cells["xA"]).alias("xa"),
        *carried,
    )
