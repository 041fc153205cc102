"""Exact window calculations over groups of any size.

A standard window sends each key to one task. Here, oversized groups are range-partitioned
into consecutive slices, and each slice receives the context it needs from neighbouring slices:
their boundary rows or their running aggregate. All other groups use a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchmart.operators.selection import top_n_per_group
from matchmart.operators.skew import max_group_rows, split_oversized_groups
from matchmart.runtime import materialize

MAX_SLICES = 50_000

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys`, in ascending `order` within each group. Create instances with `of`."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
        dealt: bool = False,
    ) -> Self:
        """Detect oversized groups (see `split_oversized_groups`) and range-partition them into slices."""
        normal, oversized, oversized_row_count = split_oversized_groups(
            df, keys, sized_by, dealt
        )
        if oversized is None:
            return cls(keys, order, normal, None)
        num_slices = min(
            oversized_row_count // max_group_rows(df.sparkSession) + 1, MAX_SLICES
        )
        partitioned = oversized.repartitionByRange(num_slices, *keys, *order)
        return cls(
            keys,
            order,
            normal,
            partitioned.withColumn("_slice", F.spark_partition_id()),
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop("_slice"))

    def where(self, condition: Column) -> Self:
        """Filter rows by `condition`; subsequent operations see only the matching rows."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def look_back(self, max_offset: int, columns_fn: WindowColumns) -> Self:
        """Add window columns that read at most `max_offset` rows before the current row."""
        return self._windowed(
            {}, columns_fn, lambda df: self._edge_rows(df, max_offset, F.desc, F.lead)
        )

    def look_ahead(self, max_offset: int, columns_fn: WindowColumns) -> Self:
        """Add window columns that read at most `max_offset` rows after the current row."""
        return self._windowed(
            {}, columns_fn, lambda df: self._edge_rows(df, max_offset, F.asc, F.lag)
        )

    def running(self, agg_fn: Callable[[str], Column], **values: Column) -> Self:
        """Add a cumulative `F.sum`, `F.min` or `F.max` of each value, up to and including the current row."""

        def build_cumulative_cols(window: WindowSpec) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            return {name: agg_fn(name).over(frame) for name in values}

        def compute_slice_totals(sliced: DataFrame) -> DataFrame:
            totals = sliced.groupBy(*self.keys, "_slice").agg(
                *(agg_fn(name).alias(name) for name in values)
            )
            window = self._slices_in_order()
            return totals.withColumns(
                {
                    **build_cumulative_cols(window),
                    "_borrower": F.lead("_slice").over(window),
                }
            )

        return self._windowed(values, build_cumulative_cols, compute_slice_totals)

    def numbered(self, name: str) -> Self:
        """Add a 1-based row number within each group, as a bigint."""
        return self.running(F.sum, **{name: F.lit(1)})

    def _slices_in_order(self) -> WindowSpec:
        """Return a window for DataFrames with one row per key and slice, so at most `MAX_SLICES` rows per key."""
        return Window.partitionBy(*self.keys).orderBy("_slice")

    def _edge_rows(
        self, df: DataFrame, max_offset: int, sort_fn: Callable, offset_fn: Callable
    ) -> DataFrame:
        """Copy each slice's `max_offset` boundary rows to that many neighbouring slices, as a slice may be one row."""
        slice_key = [*self.keys, "_slice"]
        boundary_rows = top_n_per_group(
            df,
            slice_key,
            [sort_fn(name) for name in self.order],
            max_offset,
            "_from_edge",
        )
        boundaries = boundary_rows.groupBy(*slice_key).agg(
            F.collect_list(F.struct(*df.columns)).alias("_rows")
        )
        target_slices = F.array(
            *(
                offset_fn("_slice", i + 1).over(self._slices_in_order())
                for i in range(max_offset)
            )
        )
        replicated = boundaries.withColumn("_borrower", target_slices).withColumn(
            "_borrower", F.explode("_borrower")
        )
        return replicated.select(F.inline("_rows"), "_borrower")

    def _windowed(
        self,
        input_cols: Mapping[str, Column],
        columns_fn: WindowColumns,
        context_fn: Callable[[DataFrame], DataFrame],
    ) -> Self:
        """Add `input_cols`, then the window columns. `context_fn` returns rows needed by the slice in `_borrower`."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        whole = self.whole.withColumns(input_cols).withColumns(columns_fn(window))
        if self.sliced is None:
            return replace(self, whole=whole)
        # Materialize so that both sides of the union see the same slice boundaries, even if a task is retried.
        base_rows = materialize(self.sliced.withColumns(input_cols))
        context_rows = context_fn(base_rows).where(F.col("_borrower").isNotNull())
        combined = base_rows.withColumn("_borrower", F.col("_slice")).unionByName(
            context_rows, allowMissingColumns=True
        )
        window = Window.partitionBy(*self.keys, "_borrower").orderBy(
            "_slice", *self.order
        )
        sliced = combined.withColumns(columns_fn(window)).where(
            F.col("_borrower") == F.col("_slice")
        )
        return replace(self, whole=whole, sliced=sliced.drop("_borrower"))


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    since: str,
    sequence: str,
    name: str,
) -> DataFrame:
    """Join each event to the version of its key in effect at the event time, as the struct column `name`.

    The match is the version with the highest `sequence` among those whose `since` is not after the
    event's `at`, or null. Both inputs are unioned into one timeline per key, so no event is paired
    with more than one version. Each input is read twice; materialize it if it is expensive to compute.
    """
    attributes = [
        column for column in versions.columns if column not in (key, sequence)
    ]
    version_rows = versions.dropna(subset=[key, since]).select(
        key,
        F.col(since).alias("_time"),
        F.lit(False).alias("_event"),
        F.struct(sequence, *attributes).alias(name),
    )
    event_rows = events.withColumns({"_time": F.col(at), "_event": F.lit(True)})
    combined = event_rows.unionByName(version_rows, allowMissingColumns=True)
    timeline = OrderedGroups.of(combined, [key], ["_time", "_event"], dealt=True)
    return (
        timeline.running(F.max, **{name: F.col(name)})
        .rows.where("_event")
        .drop("_time", "_event")
    )
