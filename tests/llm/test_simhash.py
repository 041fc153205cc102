"""Test SimHash fingerprints against a reference implementation, and the pigeonhole search against brute force."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from matchmart.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_spanning_edges,
)
from matchmart.llm.queries import read_corpus_table, simhash_groups
from matchmart.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups[src] |= groups[dst]
            groups.update(dict.fromkeys(groups[dst], groups[src]))
    return {node: min(group) for node, group in groups.items()}


def components(fingerprints: dict[int, int], max_distance: int = 4) -> dict:
    pairs = itertools.combinations(fingerprints, 2)
    return reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in pairs
            if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
        ],
    )


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(4, 65_536), (4, 200), (0, 65_536), (6, 65_536)]
)
def test_spanning_edges_give_same_components_as_brute_force(spark, distance, tile_rows):
    rng = random.Random(distance)

    def flip_random_bits(value: int, bits: range, max_flips: int) -> int:
        return value ^ sum(
            1 << bit for bit in rng.sample(bits, rng.randint(1, max_flips))
        )

    values = [rng.getrandbits(64) for _ in range(100)]
    for _ in range(900):
        values.append(flip_random_bits(rng.choice(values), range(64), 7))
    dense_cluster = [flip_random_bits(values[0], range(30), 9) for _ in range(500)]
    signed_values = {value - 2**63 for value in values + dense_cluster}
    edges = find_spanning_edges(
        table(spark, zip(signed_values), "fingerprint bigint"), distance, tile_rows
    ).collect()
    assert reference_connected_components(signed_values, edges) == components(
        dict(zip(signed_values, signed_values)), distance
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = list(np.random.default_rng(0).exponential(size=(3, 50, 6)).cumsum(axis=2))
    feasible = [
        allocation
        for allocation in itertools.product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for row, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds) == min(
            feasible,
            key=lambda allocation: sum(
                c[row, t + 1] for c, t in zip(costs, allocation)
            ),
        )


def test_correlated_bits_share_a_partition():
    correlation = np.eye(64)
    correlation[np.ix_([3, 30, 60], [3, 30, 60])] = -0.9
    partitions = group_correlated_bits(correlation, 3)
    assert sorted(sum(partitions, [])) == list(range(64)) and {3, 30, 60} <= set(
        partitions[0]
    )


def test_handles_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b c",
        "a  B\nc",
        "a b c d",
        "a b c d e",
        random_text(1, 100_000),
    ]
    actual = index_by_id(
        find_near_duplicate_groups(with_conflicting_columns(documents(spark, texts)))
    )
    fingerprints = dict(enumerate(map(simhash, texts)))
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == components(
        fingerprints
    )
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    a, b, c, d, e = (random_text(seed, 2000) for seed in range(5))
    rows = [
        (5, a),
        (3, f"{a} more"),
        (None, a),
        (7, b),
        (7, b),
        (7, c),
        (None, d),
        (None, d),
        (5, e),
        (9, e),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(
        (row.doc_id or 0, row.text) for row in deduplicated_df.collect()
    ) == sorted([(3, f"{a} more"), (7, b), (7, c), (0, d), (5, e)])


def test_sample_matches_reference(spark, sample):
    fingerprints = {
        row.doc_id: simhash(row.text)
        for row in read_corpus_table(spark, sample, "documents").collect()
    }
    expected = {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in components(fingerprints).items()
    }
    assert index_by_id(simhash_groups(spark, sample)) == expected
