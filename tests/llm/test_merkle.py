"""Test Merkle manifests against reference trees built level by level in pure Python."""

import random
from hashlib import sha256

import pytest
from pyspark.errors import AnalysisException

from matchmart.llm.merkle import LEAF_FIELDS, Manifest, TreeShape, write_manifest
from matchmart.llm.queries import (
    manifest_differences,
    manifest_proofs,
    read_corpus_table,
    summarize_proofs,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    random_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*values: str) -> str:
    return sha256("".join(values).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list]]:
    """Return the root hash and each leaf's proof path of (left, right) siblings per level."""
    paths, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, (group_index, offset) in enumerate(
            divmod(position, fan_out) for position in positions
        ):
            paths[leaf_index].append(
                (groups[group_index][:offset], groups[group_index][offset + 1 :])
            )
        nodes, positions = [digest(*group) for group in groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], paths


def reference_proofs(
    rows: list[tuple], fan_out: int = 2, transform_row=lambda row: row
) -> list[tuple]:
    languages = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in languages]
    trees = [reference_tree(list(map(leaf_of, group)), fan_out) for group in groups]
    root, top_paths = reference_tree([subroot for subroot, _ in trees], fan_out)
    proofs_by_row = {}
    for group, (subroot, paths), top_path in zip(groups, trees, top_paths):
        for row, path in zip(group, paths):
            node, siblings = leaf_of(transform_row(row)), []
            for left, right in path + top_path:
                node = digest(*left, node, *right)
                siblings = siblings + left + right
            proofs_by_row.setdefault(
                row,
                (
                    row[0],
                    leaf_of(row),
                    subroot,
                    root,
                    digest(*siblings),
                    node,
                    node == root,
                ),
            )
    return [proofs_by_row[row] for row in rows]


def make_boundary_size_groups() -> list[tuple]:
    """Build rows in language groups sized just below, at and above the points where tree depth increases."""
    sizes = {None: 3, "": 1, "Z": 2, "a": 16, "é": 17, "\uffff": 9, "😀": 65, "en": 150}
    languages = [lang for lang, size in sizes.items() for _ in range(size)]
    doc_ids = random.Random(0).sample(range(-500, 500), len(languages))
    return [
        (doc_id, "web", lang, 5, random_text(doc_id, 2))
        for doc_id, lang in zip(doc_ids, languages)
    ]


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(2, 2), TreeShape(3, 2)], ids=str
)
def test_proofs_match_reference_including_split_groups(
    spark, tmp_path, limit_groups, shape
):
    limit_groups(40)
    docs_df = table(spark, make_boundary_size_groups(), SCHEMA)
    proofs_df = write_manifest(docs_df, str(tmp_path), shape=shape).verify(docs_df)
    assert_rows_equal(
        summarize_proofs(proofs_df),
        reference_proofs(make_boundary_size_groups(), shape.fan_out),
    )


def test_stored_manifest_distinguishes_original_changed_and_unknown_rows(
    spark, tmp_path
):
    rows = [(doc_id, "web", "en", 1, "x") for doc_id in range(5)]
    write_manifest(table(spark, rows, SCHEMA), str(tmp_path))
    rows_to_verify = [
        rows[4],
        (1, "web", "de", 1, "x"),
        (2, "web", "en", 1, "x "),
        (9, "web", "en", 1, "x"),
    ]
    actual = index_by_id(
        Manifest(spark, str(tmp_path)).verify(table(spark, rows_to_verify, SCHEMA))
    )
    assert {doc_id: row.verified for doc_id, row in actual.items()} == {
        4: True,
        1: False,
        2: False,
        9: False,
    }
    assert (actual[1].leaf, actual[9].leaf, actual[9].proof) == (
        leaf_of(rows[1]),
        None,
        None,
    )
    assert actual[4].proof == [
        ([], []),
        ([], []),
        ([reference_tree(list(map(leaf_of, rows[:4])), 2)[0]], []),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_manifest(table(spark, rows, SCHEMA), str(tmp_path))


def test_differences_reports_missing_changed_duplicate_and_added_rows(spark, tmp_path):
    def make_row(doc_id: int | None, text: str | None = "x") -> tuple:
        return doc_id, "web", "en", 1, text

    original_df = table(spark, list(map(make_row, (None, 1, 2, 3, 4, 5, 5, 6))), SCHEMA)
    manifest = write_manifest(original_df, f"{tmp_path}/manifest")
    modified_rows = [
        make_row(None, ""),
        make_row(1),
        make_row(3, None),
        *[make_row(4)] * 3,
        make_row(5),
        make_row(6),
        make_row(6, "y"),
        make_row(7),
    ]
    with_conflicting_columns(table(spark, modified_rows, SCHEMA)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (None, "changed", 1, 1),
        (2, "missing", 1, 0),
        (3, "changed", 1, 1),
        (4, "repeated", 0, 2),
    ]
    expected += [(5, "missing", 1, 0), (6, "added", 0, 1), (7, "added", 0, 1)]
    assert_rows_equal(
        manifest_differences(spark, str(tmp_path), manifest.folder), expected
    )
    assert (
        manifest.differences(original_df).isEmpty()
        and manifest.differences(original_df.limit(0)).count() == 7
    )


def test_handles_edge_case_rows(spark, tmp_path, limit_groups):
    limit_groups(100)
    rows = [(1, None, None, None, text) for text in EDGE_CASE_TEXTS] + [
        (None,) * 5,
        (None, "-", "", -1, "1:-"),
    ]
    rows += [(2, "web", "en", 0, random_text(1, 200_000))] + [
        (3, "web", "en", 4, "copy")
    ] * 300
    docs_df = with_conflicting_columns(table(spark, rows, SCHEMA))
    assert_rows_equal(
        summarize_proofs(write_manifest(docs_df, str(tmp_path)).verify(docs_df)),
        reference_proofs(rows),
    )


def test_single_row_root_equals_leaf_and_empty_table_has_no_root(spark, tmp_path):
    single_row_df, empty_df = (
        table(spark, rows, SCHEMA) for rows in ([(1, "web", "en", 1, "x")], [])
    )
    (proof_row,) = (
        write_manifest(single_row_df, f"{tmp_path}/one").verify(single_row_df).collect()
    )
    assert proof_row[1:] == (
        *[digest("1:13:web2:en1:11:x")] * 3,
        [],
        proof_row.leaf,
        True,
    )
    empty_manifest = write_manifest(empty_df, f"{tmp_path}/none")
    assert empty_manifest.verify(empty_df).isEmpty() and empty_manifest.verify(
        single_row_df
    ).collect() == [(1, *[None] * 5, False)]


def test_sample_proofs_match_reference(spark, sample):
    rows = list(
        map(
            tuple,
            read_corpus_table(spark, sample, "documents")
            .select(*LEAF_FIELDS)
            .collect(),
        )
    )
    assert_rows_equal(manifest_proofs(spark, sample), reference_proofs(rows))
