"""Helpers for comparing tables regardless of row order."""

import math
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from matchmart.schemas import INPUT_SCHEMAS
from matchmart.statements import load_statement


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(str(path)).create_view(name)
    return connection


def to_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted by value."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(
        zip(
            *(
                arrow_table[name].to_pylist()
                for name in columns or arrow_table.column_names
            )
        )
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so that floating-point error cannot misalign the rows being compared."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (
                value is None,
                0 if value is None or isinstance(value, float) else _to_sortable(value),
            )
            for value in row
        ]
        return exact_key, [round(value, 5) for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _to_sortable(value):
    return repr(value) if isinstance(value, list | dict) else value


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 2e-9,
) -> None:
    """Assert that the rows match in any order, including duplicates, with floats compared within a tolerance."""
    actual_rows = (
        to_sorted_rows(actual) if isinstance(actual, DataFrame) else sort_rows(actual)
    )
    expected_rows = sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL statement in DuckDB and return its result."""
    with connect(data_dir) as connection:
        return connection.sql(load_statement(name)).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that `result_df` has the same schema and rows as the named reference statement's result."""
    expected = run_reference_sql(name, data_dir)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_rows_equal(result_df, to_sorted_rows(expected))


def get_executed_plan_nodes(df: DataFrame) -> list:
    """Execute the query and return the nodes of its final physical plan."""
    df.collect()
    return flatten_plan(df._jdf.queryExecution().executedPlan())


def flatten_plan(node) -> list:
    """Return a physical plan node and all its descendants, unwrapping adaptive query stages."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return flatten_plan(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return flatten_plan(node.plan())
    children = map(node.children().apply, range(node.children().size()))
    return [
        node,
        *(descendant for child in children for descendant in flatten_plan(child)),
    ]


def get_scan_metrics(nodes: list, table: str, metric: str) -> list[int]:
    """Return the value of `metric`, such as `numPartitions`, for each file scan of `table`."""
    scans = (
        node
        for node in nodes
        if node.getClass().getSimpleName() == "FileSourceScanExec"
    )
    table_scans = (
        scan
        for scan in scans
        if re.search(rf"/{table}\b", scan.metadata().apply("Location"))
    )
    return [scan.metrics().apply(metric).value() for scan in table_scans]
