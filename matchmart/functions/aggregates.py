"""Small aggregate expressions with the null handling that dashboards expect."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(column: Column | str) -> Column:
    """Replace null values with 0."""
    return F.coalesce(column, F.lit(0))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return zero_if_null(F.sum(column))
