"""Split rows into contiguous shards of nearly equal size using global prefix sums.

Rows are range-partitioned and sorted. Only per-partition totals are collected to the driver, where
they are accumulated into starting offsets. Each task then adds its local running sum and splits at
the same evenly spaced boundaries, so no task reads more than its own partition.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from matchmart.runtime import materialize


def _sort_into_partitions(
    df: DataFrame, size: Column, order_by: Sequence[str]
) -> DataFrame:
    """Return sorted `row`, `size` and `part`, materialized so later passes see the same rows in the same order.

    Ties are broken by content hash and then by input partition, which also spreads out a hot key.
    """
    content_hash = F.xxhash64(
        *(df[f"`{name}`"] for name, dtype in df.dtypes if "map<" not in dtype)
    )
    sort_keys = [*map(F.col, order_by), content_hash, F.spark_partition_id()]
    key_names = [f"key{i}" for i in range(len(sort_keys))]
    clamped_size = F.greatest(size.cast("bigint"), F.lit(0))
    keyed_df = df.select(F.struct("*"), clamped_size, *sort_keys).toDF(
        "row", "size", *key_names
    )
    sorted_df = keyed_df.repartitionByRange(*key_names).sortWithinPartitions(*key_names)
    return materialize(
        sorted_df.select("row", "size", F.spark_partition_id().alias("part"))
    )


def _with_shard_positions(
    sorted_df: DataFrame,
    partition_offsets: dict[int, tuple[int, int]],
    doubled_boundaries: list[int],
) -> DataFrame:
    """Add `shard` and global `position`. `partition_offsets` holds the bytes and rows preceding each partition."""

    def assign_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_offsets = dict(partition_offsets)
        for batch in batches:
            partition_id = batch["part"][0].as_py()
            sizes = batch["size"].to_numpy()
            byte_offset, row_offset = running_offsets[partition_id]
            end_offsets = byte_offset + np.cumsum(sizes)
            shard_ids = np.searchsorted(
                doubled_boundaries, 2 * end_offsets - sizes, "right"
            ).astype(np.int32)
            running_offsets[partition_id] = end_offsets[-1], row_offset + len(sizes)
            positions = pa.array(row_offset + np.arange(len(sizes)))
            yield batch.append_column("shard", pa.array(shard_ids)).append_column(
                "position", positions
            )

    new_fields = [
        StructField("shard", IntegerType()),
        StructField("position", LongType()),
    ]
    return sorted_df.mapInArrow(
        assign_positions, StructType([*sorted_df.schema, *new_fields])
    )


def assign_shards(
    df: DataFrame, size: Column, order_by: Sequence[str], n_shards: int
) -> DataFrame:
    """Add zero-based `shard` and `slot` (row index within the shard) columns, replacing any existing ones.

    Ordering by shard and slot follows `order_by` with nulls first. Each row is assigned to the shard
    containing its middle byte, so no shard deviates from the target size by more than the largest row;
    a very large row can leave a shard empty. Tied and duplicate rows get distinct slots, a null or
    negative size counts as 0, and empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    sorted_df = _sort_into_partitions(df, size, order_by)
    totals = sorted(
        sorted_df.groupBy("part")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .collect()
    )
    byte_offsets = list(accumulate((total["bytes"] for total in totals), initial=0))
    row_offsets = accumulate((total["rows"] for total in totals), initial=0)
    partition_offsets = {
        total["part"]: start
        for total, start in zip(totals, zip(byte_offsets, row_offsets))
    }
    doubled_boundaries = [
        -(-2 * byte_offsets[-1] * shard // n_shards) for shard in range(1, n_shards)
    ]

    # One row per shard, so the broadcast size is bounded.
    shard_starts = (
        _with_shard_positions(
            sorted_df.drop("row"), partition_offsets, doubled_boundaries
        )
        .groupBy("shard")
        .agg(F.min("position").alias("first"))
    )
    sharded_df = _with_shard_positions(
        sorted_df, partition_offsets, doubled_boundaries
    ).join(F.broadcast(shard_starts), "shard")
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return sharded_df.select(
        *passthrough_cols, "shard", (F.col("position") - F.col("first")).alias("slot")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` as Parquet under `<output_dir>/shard=<n>`, which must not exist yet.

    No additional shuffle is needed. Reading a shard's files in filename order yields its rows in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
