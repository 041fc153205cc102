"""Connected components, in a number of iterations logarithmic in the length of the longest path.

Each iteration first merges components within each partition, then applies the large-star and small-star
steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a
grouped minimum and a join, so no task has to hold a whole component or all edges of one node.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.operators.skew import prepare_skew_join_lookup, max_group_rows
from matchmart.runtime import materialize, materialize_as_table


def _union_find_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition, connecting each node directly to the lowest id in its local component."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    for batch in batches:
        for edge in zip(batch["high"].to_pylist(), batch["low"].to_pylist()):
            low, high = sorted(map(find_root, edge))
            if low != high:
                parent[high] = low
    nodes = list(parent)
    yield pa.record_batch(
        {
            "high": pa.array(nodes, pa.int64()),
            "low": pa.array(map(find_root, nodes), pa.int64()),
        }
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the lowest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    joined = edges.join(
        prepare_skew_join_lookup(min_neighbours), F.col("low") == F.col("node"), "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    child = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(prepare_skew_join_lookup(min_neighbours), "high")
    return joined.select(child.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to its `component`, the lowest id connected to it. That lowest node itself is omitted."""
    high = F.greatest(src_col, dst_col).cast("bigint")
    low = F.least(src_col, dst_col).cast("bigint")
    current_edges = materialize(
        edges.where(high != low).select(high.alias("high"), low.alias("low")).distinct()
    )
    while True:
        num_partitions = current_edges.count() // max_group_rows(edges.sparkSession) + 1
        partitioned = current_edges.repartitionByRange(num_partitions, "low", "high")
        current_edges = materialize(
            partitioned.mapInArrow(_union_find_partition, "high bigint, low bigint")
        )
        if num_partitions == 1 or _is_star_forest(current_edges):
            return current_edges.toDF("node", "component")
        current_edges = materialize_as_table(_small_star(_large_star(current_edges)))
