"""Last-row and top-N selection per group. Both reduce each group map-side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key in ascending `order`."""
    value_cols = [name for name in rows.columns if name not in keys]
    last_row = F.max_by(F.struct(*value_cols), F.struct(*order))
    return rows.groupBy(*keys).agg(last_row.alias("_last")).select(*keys, "_last.*")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `rank_col`.

    Spark optimizes a literal bound on `row_number` into a map-side group limit, so a
    hot key shuffles at most `n` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)
