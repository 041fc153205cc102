"""Link 64-bit fingerprints within a Hamming distance using the general pigeonhole principle.

Split the bits into m partitions and assign them thresholds of at least -1 that sum to distance - m + 1.
Any two fingerprints within the distance are then within the threshold of at least one partition (Qin et
al., "GPH: Similarity Search in Hamming Space", 2018). Every such choice is exact, so we optimize for speed:

1. Group correlated bits in the same partition, which keeps the other partitions selective.
2. Estimate the candidate count for each threshold from histograms over all fingerprints.
3. Choose the lowest-cost thresholds for each fingerprint with dynamic programming.
4. Probe the keys within those thresholds and verify the candidates on all 64 bits.

A key's leading bits determine its cell, which is the shuffle key; the remaining bits are enumerated inside
the task. Skewed cells are split into tiles, and each task returns only a spanning forest of its edges.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.batches import bounded_ranges, matrix_sum, lengths_to_offsets
from matchmart.operators.skew import broadcast_if_small
from matchmart.runtime import materialize_as_table

TILE_ROWS = 65_536

_HISTOGRAM_BITS = 11
_MIN_CELL_BITS = 4
# Cost of one key lookup, relative to verifying one candidate.
_PROBE_COST = 4
_CANDIDATE_BATCH_SIZE = 1 << 20
# Sentinel `flips` value that marks a row as an index entry rather than a probe.
_ENTRY = -1


class _SearchPlan(NamedTuple):
    """Search parameters and the statistics used to estimate costs.

    `near[partition][segment, value, d]` is the fraction of fingerprints whose key segment is at
    Hamming distance d from `value`.
    """

    max_distance: int
    partitions: list[list[int]]
    near: list[np.ndarray]
    total: int
    cell_bits: int


def _bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def _extract_keys(fingerprints: np.ndarray, partition: list[int]) -> np.ndarray:
    return sum(
        ((fingerprints >> bit) & 1) << position
        for position, bit in enumerate(partition)
    )


def _split_keys(keys: np.ndarray, width: int) -> list[np.ndarray]:
    """Split keys into segments short enough for a dense histogram."""
    return [
        (keys >> shift) & ((1 << _HISTOGRAM_BITS) - 1)
        for shift in range(0, width, _HISTOGRAM_BITS)
    ]


def _flip_masks(width: int, num_flips: int) -> list[int]:
    return [
        sum(1 << bit for bit in bits) for bits in combinations(range(width), num_flips)
    ]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, num_flips) for num_flips in range(radius + 1))


def _partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Choose three bit partitions, or two wider ones if three would cause too many key collisions."""

    def estimate_cost(num_partitions: int) -> float:
        thresholds = [
            (max_distance + 1 + i) // num_partitions - 1 for i in range(num_partitions)
        ]
        num_probes = sum(
            _hamming_ball_size(64 // num_partitions, threshold)
            for threshold in thresholds
        )
        return num_probes * (
            _PROBE_COST + num_fingerprints / 2 ** (64 / num_partitions)
        )

    return min((3, 2), key=estimate_cost)


def group_correlated_bits(
    correlation: np.ndarray, num_partitions: int
) -> list[list[int]]:
    """Greedily group the bits into near-equal partitions, each seeded with the most correlated remaining pair."""
    squared_corr = np.square(correlation - np.diag(correlation.diagonal()))
    remaining, partitions = list(range(64)), []
    for start, stop in pairwise(
        64 * i // num_partitions for i in range(num_partitions + 1)
    ):
        group = [
            remaining.pop(
                squared_corr[np.ix_(remaining, remaining)].max(axis=1).argmax()
            )
        ]
        while len(group) < stop - start:
            group.append(
                remaining.pop(
                    squared_corr[np.ix_(remaining, group)].sum(axis=1).argmax()
                )
            )
        partitions.append(group)
    return partitions


def _bit_correlation(fingerprints: DataFrame, num_fingerprints: int) -> np.ndarray:
    def count_cooccurrences(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        bits = _bits(batch[0].to_numpy()).astype(float)
        yield bits.T @ bits

    joint_probs = (
        matrix_sum(fingerprints, count_cooccurrences, 64, 64) / num_fingerprints
    )
    means = joint_probs.diagonal()
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    return (joint_probs - np.outer(means, means)) / np.outer(stddevs, stddevs)


def _distance_histograms(
    fingerprints: DataFrame,
    num_fingerprints: int,
    partitions: list[list[int]],
    max_distance: int,
) -> list[np.ndarray]:
    values = np.arange(1 << _HISTOGRAM_BITS)
    offsets = lengths_to_offsets(
        [len(_split_keys(values, len(partition))) for partition in partitions]
    )

    def build_histograms(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        segments = [
            segment
            for bits in partitions
            for segment in _split_keys(
                _extract_keys(batch[0].to_numpy(), bits), len(bits)
            )
        ]
        yield np.column_stack(
            [np.bincount(segment, minlength=len(values)) for segment in segments]
        )

    histograms = np.zeros((offsets[-1], len(values), max_distance + 1))
    histograms[:, :, 0] = (
        matrix_sum(fingerprints, build_histograms, len(values), offsets[-1]).T
        / num_fingerprints
    )
    for bit in range(_HISTOGRAM_BITS):
        histograms[:, :, 1:] += histograms[:, values ^ (1 << bit), :-1]
    return np.split(histograms, offsets[1:-1])


def _threshold_costs(
    keys: np.ndarray, partition_idx: int, plan: _SearchPlan
) -> np.ndarray:
    """Estimate each key's probe and verification cost at thresholds -1, 0, 1, ..., assuming independent segments."""
    width = len(plan.partitions[partition_idx])
    radii = range(plan.max_distance + 1)
    pmf, *other_pmfs = (
        hist[segment]
        for hist, segment in zip(plan.near[partition_idx], _split_keys(keys, width))
    )
    for other_pmf in other_pmfs:
        pmf = np.column_stack(
            [
                (pmf[:, : radius + 1] * other_pmf[:, radius::-1]).sum(axis=1)
                for radius in radii
            ]
        )
    costs = plan.total * pmf.cumsum(axis=1) + _PROBE_COST * np.array(
        [_hamming_ball_size(width, radius) for radius in radii]
    )
    return np.column_stack([np.zeros(len(keys)), costs])


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Return the lowest-cost thresholds that satisfy the pigeonhole principle, shaped (partitions, fingerprints).

    `costs[partition][fingerprint, threshold + 1]` covers thresholds up to the full distance. Starting from -1,
    the thresholds share a budget of distance + 1; `min_costs[:, budget]` is the minimum cost of allocating
    `budget` across the partitions processed so far.
    """
    num_rows, num_levels = costs[0].shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[:, : budget + 1] + min_costs[:, budget::-1]
            for budget in range(num_levels)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    remaining = np.full(num_rows, num_levels - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(num_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _build_entries_and_probes(fingerprints: DataFrame, plan: _SearchPlan) -> DataFrame:
    """For each fingerprint and bit partition, emit an index entry and a probe for every cell within its threshold."""

    def make_batch(
        cells: np.ndarray, values: np.ndarray, flips: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"cell": cells, "fingerprint": values, "flips": flips.astype(np.int8)}
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch[0].to_numpy()
            keys = [_extract_keys(values, partition) for partition in plan.partitions]
            allocation = allocate_thresholds(
                [
                    _threshold_costs(part_keys, i, plan)
                    for i, part_keys in enumerate(keys)
                ]
            )
            for i, (partition, thresholds) in enumerate(
                zip(plan.partitions, allocation)
            ):
                cells = (i << plan.cell_bits) | (
                    keys[i] >> (len(partition) - plan.cell_bits)
                )
                yield make_batch(cells, values, np.full(len(values), _ENTRY))
                for num_flips in range(thresholds.max() + 1):
                    in_range = thresholds >= num_flips
                    for mask in _flip_masks(plan.cell_bits, num_flips):
                        yield make_batch(
                            cells[in_range] ^ mask,
                            values[in_range],
                            thresholds[in_range] - num_flips,
                        )

    return fingerprints.mapInArrow(
        expand_batches, "cell bigint, fingerprint bigint, flips tinyint"
    )


def _assign_tiles(df: DataFrame, tile_rows: int) -> DataFrame:
    """Add a `tile` column that salts skewed cells.

    A skewed cell's entries and probes are hashed into blocks and replicated so that each
    (entry block, probe block) pair shares exactly one tile.
    """
    is_entry = F.col("flips") == _ENTRY
    block_counts = df.groupBy("cell").agg(
        *(
            F.greatest(F.ceil(F.count_if(condition) / tile_rows), F.lit(1))
            for condition in (is_entry, ~is_entry)
        )
    )
    block_counts = block_counts.toDF("cell", "entry_blocks", "probe_blocks")
    skewed_cells = materialize_as_table(
        block_counts.where(F.col("entry_blocks") * F.col("probe_blocks") > 1)
    )
    df = df.join(broadcast_if_small(skewed_cells, skewed_cells.count()), "cell", "left")
    df = df.fillna(1, ["entry_blocks", "probe_blocks"])
    height = F.col("entry_blocks")
    width = F.col("probe_blocks")
    salt = F.xxhash64("fingerprint")
    entry_tiles = F.sequence(
        F.pmod(salt, height) * width, (F.pmod(salt, height) + 1) * width - 1
    )
    probe_tiles = F.sequence(F.pmod(salt, width), height * width - 1, width)
    return df.select(
        "cell",
        F.explode(F.when(is_entry, entry_tiles).otherwise(probe_tiles)).alias("tile"),
        "fingerprint",
        "flips",
    )


def _iter_candidates(
    sorted_keys: np.ndarray, probe_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching keys in `probe_keys` and `sorted_keys`, in bounded batches."""
    starts = np.searchsorted(sorted_keys, probe_keys)
    counts = np.searchsorted(sorted_keys, probe_keys, "right") - starts
    for chunk in bounded_ranges(counts, _CANDIDATE_BATCH_SIZE):
        offsets = lengths_to_offsets(counts[chunk])
        match_idx = np.repeat(starts[chunk] - offsets[:-1], counts[chunk]) + np.arange(
            offsets[-1]
        )
        yield np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk]), match_idx


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each node pair in place, pointing every node at the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _verify_tile(tile: pa.Table, plan: _SearchPlan) -> pa.Table:
    partition = plan.partitions[tile["cell"][0].as_py() >> plan.cell_bits]
    inner_bits = partition[: len(partition) - plan.cell_bits]
    values, nodes = np.unique(tile["fingerprint"].to_numpy(), return_inverse=True)
    flips = tile["flips"].to_numpy()
    keys = _extract_keys(values, inner_bits)
    roots = np.arange(len(values))
    entries = nodes[flips == _ENTRY]
    entries = entries[np.argsort(keys[entries])]
    entry_keys = keys[entries]
    entry_values = values[entries]
    for num_flips in range(flips.max() + 1):
        probes = nodes[flips >= num_flips]
        probe_keys = keys[probes]
        probe_values = values[probes]
        for mask in _flip_masks(len(inner_bits), num_flips):
            for probe_idx, entry_idx in _iter_candidates(entry_keys, probe_keys ^ mask):
                differing_bits = (
                    probe_values[probe_idx] ^ entry_values[entry_idx]
                ).view(np.uint64)
                is_match = np.bitwise_count(differing_bits) <= plan.max_distance
                _union_sets(
                    roots, probes[probe_idx[is_match]], entries[entry_idx[is_match]]
                )
    has_parent = roots != np.arange(len(values))
    return pa.table({"one": values[has_parent], "other": values[roots[has_parent]]})


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must be a materialized table with one bigint column of distinct values. A task holds at
    most about `tile_rows` entries and as many probes; this setting does not affect the components.
    """
    total = max(fingerprints.count(), 1)
    partitions = group_correlated_bits(
        _bit_correlation(fingerprints, total), _partition_count(total, max_distance)
    )
    histograms = _distance_histograms(fingerprints, total, partitions, max_distance)
    # A cell receives far more probes than entries, so target about `tile_rows` / 16 entries per typical cell.
    cell_bits = min(
        max((16 * total // tile_rows).bit_length(), _MIN_CELL_BITS),
        min(map(len, partitions)) - 1,
    )
    plan = _SearchPlan(max_distance, partitions, histograms, total, cell_bits)
    tiles = _assign_tiles(
        _build_entries_and_probes(fingerprints, plan), tile_rows
    ).groupBy("cell", "tile")

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, plan)

    return tiles.applyInArrow(verify, "one bigint, other bigint")
