"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

The space is split at quantiles, one axis at a time, until every cell is small enough. A point's
nearest neighbours within its own cell give an upper bound on its search radius, so only cells
within that radius are searched. The splits are DataFrames that the points are joined to;
nothing is collected to the driver.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.operators.selection import top_n_per_group
from matchmart.operators.skew import broadcast_if_small, spread
from matchmart.runtime import materialize

MAX_POINTS_PER_CELL = 2048
_SLABS = 8
_QUERIES_PER_BLOCK = 64

# Distances are rounded so that floating-point noise does not break ties. The slack pads the radius to compensate.
_DECIMALS, _SLACK = 12, 1e-9


def _compute_cell_splits(
    assigned_points: DataFrame, dimensions: int, max_cell_size: int
) -> DataFrame:
    """Return each oversized cell's highest-variance `axis` and the ascending split points (`cuts`) along it."""
    percentiles = [i / _SLABS for i in range(1, _SLABS)]

    def compute_axis_stats(axis: int) -> Column:
        value = F.col("vector")[axis]
        return F.struct(
            (F.max(value) > F.min(value)).alias("varies"),
            F.var_pop(value).alias("spread"),
            F.lit(axis).alias("axis"),
            F.percentile_approx(value, percentiles, 200).alias("quantiles"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )

    widest_axis = F.array_max(F.array(*map(compute_axis_stats, range(dimensions))))
    cell_stats = assigned_points.groupBy("cell").agg(
        F.count("*").alias("points"), widest_axis.alias("widest")
    )
    oversized = cell_stats.where(F.col("points") > max_cell_size).select(
        "cell", "points", "widest.*"
    )
    # Split slightly oversized cells into two or four buckets instead of eight.
    size_ratio = F.col("points") / max_cell_size
    stride = F.when(size_ratio < 1.9, 4).when(size_ratio < 3.8, 2).otherwise(1)
    quantiles = F.filter(
        "quantiles", lambda q, index: ((index + 1) % stride == 0) & (q < F.col("high"))
    )
    splits = F.when(F.size(quantiles) > 0, F.array_distinct(quantiles)).otherwise(
        F.array("low")
    )
    return oversized.select("cell", "axis", splits.alias("cuts"))


def _assign_to_cells(
    points: DataFrame, levels: Sequence[DataFrame], radius: Column
) -> DataFrame:
    """Return one row for each point and each `cell` within `radius` of it along every axis."""

    def get_bucket(position: Column) -> Column:
        return F.size(F.filter("cuts", lambda split: split < position))

    value = F.get("vector", "axis")
    buckets = F.when(
        F.col("cuts").isNotNull(),
        F.sequence(get_bucket(value - radius), get_bucket(value + radius)),
    )
    assignments = points.withColumn("cell", F.lit(""))
    for splits in levels:
        exploded = assignments.join(splits, "cell", "left").withColumn(
            "slab", F.explode_outer(buckets)
        )
        assignments = exploded.select(
            *points.columns, F.concat_ws("", "cell", "slab").alias("cell")
        )
    return assignments


def _partition_space(
    points: DataFrame, dimensions: int, max_cell_size: int
) -> list[DataFrame]:
    """Split cells until none is oversized, and return the splits for each level."""
    levels = []
    while True:
        splits = materialize(
            _compute_cell_splits(
                _assign_to_cells(points, levels, F.lit(0.0)), dimensions, max_cell_size
            )
        )
        num_oversized = splits.count()
        if not num_oversized:
            return levels
        levels.append(broadcast_if_small(splits, num_oversized))


def _as_arrays(points: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return points["id"].to_numpy(), points[
        "vector"
    ].combine_chunks().flatten().to_numpy().reshape(len(points), -1)


def _search_cell(
    queries: pa.Table, candidates: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and distances of each query's `k` nearest candidates, excluding itself; pad distances with inf."""
    query_ids, query_vectors = _as_arrays(queries)
    ids, vectors = _as_arrays(candidates.sort_by("id"))
    coords_by_axis = np.ascontiguousarray(vectors.T)
    neighbour_ids = np.empty((len(queries), k), dtype=np.int64)
    distances = np.empty((len(queries), k))
    for start in range(0, len(queries), _QUERIES_PER_BLOCK):
        block = slice(start, start + _QUERIES_PER_BLOCK)
        squared_distances = sum(
            (q[:, None] - c) ** 2
            for q, c in zip(query_vectors[block].T, coords_by_axis)
        )
        distance_matrix = np.sqrt(squared_distances).round(_DECIMALS)
        distance_matrix[query_ids[block, None] == ids] = np.inf
        row_idx = np.arange(len(distance_matrix))
        for rank in range(k):
            nearest = distance_matrix.argmin(axis=1)
            neighbour_ids[block, rank], distances[block, rank] = (
                ids[nearest],
                distance_matrix[row_idx, nearest],
            )
            distance_matrix[row_idx, nearest] = np.inf
    return neighbour_ids, distances


def find_nearest_neighbours(
    points: DataFrame, dimensions: int, k: int, max_cell_size: int = MAX_POINTS_PER_CELL
) -> DataFrame:
    """Find each point's `k` nearest other points by Euclidean distance, breaking ties by lowest id.

    `points` must have a unique bigint `id` and a `vector` of finite doubles, and is read twice. The
    result has `id`, `place` (1-based rank), `neighbour_id` and `distance`.
    """

    def add_search_radius(cell: pa.Table) -> pa.Table:
        _, distances = _search_cell(cell, cell, k)
        return cell.select(["id", "vector"]).append_column(
            "reach", pa.array(distances[:, -1] * (1 + _SLACK) + _SLACK)
        )

    def search_within_radius(queries: pa.Table, cell: pa.Table) -> pa.Table:
        neighbour_ids = np.empty((len(queries), 0), dtype=np.int64)
        distances = np.empty((len(queries), 0))
        if len(queries) and len(cell):
            neighbour_ids, distances = _search_cell(queries, cell, k)
        in_radius = np.isfinite(distances) & (
            distances <= queries["reach"].to_numpy()[:, None]
        )
        ids = np.repeat(queries["id"].to_numpy(), in_radius.sum(axis=1))
        return pa.table(
            {
                "id": ids,
                "neighbour_id": neighbour_ids[in_radius],
                "distance": distances[in_radius],
            }
        )

    # No split can separate duplicate vectors. Ties go to the lowest ids, so only the first k + 1
    # can be neighbours of any point, and the first k are also the neighbours of the remaining duplicates.
    representatives = materialize(
        top_n_per_group(
            points.select("id", "vector"), ["vector"], ["id"], k + 1, "twin_no"
        )
    )
    duplicate_neighbours = representatives.where(F.col("twin_no") <= k).select(
        "vector", F.col("id").alias("neighbour_id")
    )
    duplicate_pairs = points.join(representatives, "id", "left_anti").join(
        duplicate_neighbours, "vector"
    )
    search_points = representatives.drop("twin_no")

    levels = _partition_space(search_points, dimensions, max(max_cell_size, k + 1))
    cells = spread(_assign_to_cells(search_points, levels, F.lit(0.0)), "cell").groupBy(
        "cell"
    )
    with_radius = cells.applyInArrow(
        add_search_radius, "id bigint, vector array<double>, reach double"
    )
    queries_by_cell = spread(
        _assign_to_cells(with_radius, levels, F.col("reach")), "cell"
    ).groupBy("cell")
    pairs = queries_by_cell.cogroup(cells).applyInArrow(
        search_within_radius, "id bigint, neighbour_id bigint, distance double"
    )
    pairs = pairs.unionByName(
        duplicate_pairs.select("id", "neighbour_id", F.lit(0.0).alias("distance"))
    )
    nearest = top_n_per_group(pairs, ["id"], ["distance", "neighbour_id"], k)
    return nearest.select("id", "place", "neighbour_id", "distance")
