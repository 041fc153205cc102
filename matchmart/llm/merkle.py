"""Merkle manifests: a root digest that commits to a dataset, with a short inclusion proof for each row.

Rows are the leaves of one tree per group, and the group roots (subroots) are the leaves of a top-level tree. The
manifest stores the trees as a content-addressed graph of records mapping each digest to its children. Proofs are
built by descending from the root: each digit of the leaf's rank selects a child, and its siblings are recorded as
a path segment. Reversing the segments gives the path from leaf to root.

Records for several levels are stored together in a pack, keyed by the digest of its top node. Each tier of packs
takes one shuffle to build and one join to descend, and requests with a common rank prefix share one traversal.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.llm.spans import let
from matchmart.operators.skew import (
    prepare_skew_join_lookup,
    broadcast_if_small,
    force_shuffle_join,
)
from matchmart.runtime import run_with_row_count, materialize_as_table

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_RECORDS_TYPE = "array<struct<digest binary, children array<binary>>>"
_PROOF_PATH_TYPE = "array<struct<left array<string>, right array<string>>>"


class TreeShape(NamedTuple):
    """Tree layout: up to `fan_out` children per node and `pack_levels` levels per pack. Packing does not affect digests."""

    fan_out: int = 2
    pack_levels: int = 6

    @property
    def pack_width(self) -> int:
        return self.fan_out**self.pack_levels

    def strides(self) -> Column:
        """Return the number of ranks covered by one node at each level of a pack, from the bottom up."""
        return F.lit([self.fan_out**level for level in range(self.pack_levels)])


def _hash(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row, encoding each field as `<byte length>:<text>`, or `-` if null."""
    values = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return _hash(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed))
    )


def _rank_nodes(nodes: DataFrame, *sort_cols: str) -> DataFrame:
    """Add a zero-based `rank` per `tree`: the position in a sorted range partition plus the sizes of earlier partitions.

    Nodes are materialized first so that range sampling does not rehash the text. A unique id spreads tied nodes
    across partitions.
    """
    materialized = materialize_as_table(
        nodes.withColumn("serial", F.monotonically_increasing_id())
    )
    sorted_nodes = materialized.repartitionByRange(
        "tree", *sort_cols, "serial"
    ).sortWithinPartitions("tree", *sort_cols)
    position_cols = {
        "range": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    indexed = materialize_as_table(sorted_nodes.withColumns(position_cols))
    partition_stats = indexed.groupBy("tree", "range").agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )
    offset = (
        F.sum("size").over(Window.partitionBy("tree").orderBy("range"))
        - 1
        - F.col("last")
    )
    offsets_and_count = run_with_row_count(
        partition_stats.select("tree", "range", offset.alias("shift")),
        materialize_as_table,
    )
    with_offsets = indexed.join(
        broadcast_if_small(*offsets_and_count), ["tree", "range"]
    )
    return with_offsets.select(
        *nodes.columns, (F.col("serial") + F.col("shift")).alias("rank")
    )


def _pack_nodes(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Build the tier of packs above `nodes`. A tree's sole pack stops at the root; packs above it have no records."""

    def build_level(acc: Column, _: Column) -> Column:
        def build_record(start: Column) -> Column:
            children = F.slice(acc["nodes"], start, shape.fan_out)
            digest = _hash(F.array_join(F.transform(children, _hex), ""))
            return F.struct(digest.alias("digest"), children.alias("children"))

        level = F.transform(
            F.sequence(F.lit(1), F.size(acc["nodes"]), F.lit(shape.fan_out)),
            build_record,
        )
        return let(
            level,
            lambda records: make_state(
                records["digest"], F.concat(records, acc["records"])
            ),
        )

    def make_state(top_nodes: Column, records: Column) -> Column:
        return F.struct(top_nodes.alias("nodes"), records.alias("records"))

    nodes_by_pack = nodes.groupBy(
        "tree", F.expr(f"rank div {shape.pack_width}").alias("pack")
    ).agg(
        F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias(
            "nodes"
        )
    )
    strides = F.filter(
        shape.strides(), lambda stride: (F.col("pack") > 0) | (stride < F.size("nodes"))
    )
    subtree = F.aggregate(
        strides, make_state(F.col("nodes"), F.array().cast(_RECORDS_TYPE)), build_level
    )
    return nodes_by_pack.select(
        "tree", "pack", F.reverse(strides).alias("strides"), F.inline(F.array(subtree))
    ).select(
        "tree",
        F.col("pack").alias("rank"),
        F.col("nodes")[0].alias("digest"),
        "strides",
        F.map_from_entries(F.array_distinct("records")).alias("records"),
    )


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_trees(
    leaves: DataFrame, folder: str, shape: TreeShape
) -> tuple[DataFrame, int]:
    """Write the ranked leaves and all tiers above them. Return each tree's root and the number of tiers."""
    nodes = _materialize(leaves, f"{folder}/leaves")
    num_tiers = 0
    max_rank = nodes.agg(F.max("rank")).first()[0] or 0
    while not num_tiers or shape.pack_width**num_tiers <= max_rank:
        nodes = _materialize(_pack_nodes(nodes, shape), f"{folder}/tier{num_tiers}")
        num_tiers += 1
    return nodes.select("tree", "digest"), num_tiers


def _walk_pack(shape: TreeShape) -> Column:
    """Traverse a pack's `records` from `digest` by the low-order digits of `rank`, adding a `path` segment per level."""

    def make_state(digest: Column, path: Column) -> Column:
        return F.struct(digest.alias("digest"), path.alias("path"))

    def descend_level(acc: Column, stride: Column) -> Column:
        child_index = (
            F.call_function("div", F.col("rank"), stride) % shape.fan_out
        ).cast("int")

        def select_child(children: Column) -> Column:
            siblings = {
                "left": F.slice(children, 1, child_index),
                "right": F.slice(children, child_index + 2, shape.fan_out),
            }
            segment = F.struct(
                *(
                    F.transform(digests, _hex).alias(side)
                    for side, digests in siblings.items()
                )
            )
            return make_state(
                children[child_index], F.array_append(acc["path"], segment)
            )

        return let(F.col("records")[acc["digest"]], select_child)

    return F.aggregate(
        "strides", make_state(F.col("digest"), F.col("path")), descend_level
    )


@dataclass(frozen=True)
class Manifest:
    """A Merkle manifest written to `folder` by `write_manifest`."""

    spark: SparkSession
    folder: str

    @cached_property
    def head(self) -> Row:
        """Manifest metadata: the `root` digest (null for an empty dataset) and the tree build parameters."""
        return self._read("head").first()

    def _read(self, subpath: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{subpath}")

    def _descend(self, requests: DataFrame, roots: DataFrame, forest: str) -> DataFrame:
        """Resolve each (`tree`, `rank`) request to its leaf `digest`, proof `path` and tree root (`top`)."""
        shape = TreeShape(self.head.fan_out, self.head.pack_levels)
        frontier = roots.withColumns(
            {"rank": F.lit(0).cast("bigint"), "top": F.col("digest")}
        )
        for tier in reversed(range(self.head[f"{forest}_tiers"])):
            packs = self._read(f"{forest}/tier{tier}").select(
                "digest", "strides", "records"
            )
            frontier_packs = frontier.join(
                force_shuffle_join(packs.dropDuplicates(["digest"])), "digest"
            )
            prefixes = requests.select(
                "tree", F.expr(f"rank div {shape.pack_width**tier}").alias("rank")
            ).distinct()
            targets = prefixes if tier else requests
            targets_with_packs = targets.withColumn(
                "pack", F.expr(f"rank div {shape.pack_width}")
            ).join(
                force_shuffle_join(frontier_packs.withColumnRenamed("rank", "pack")),
                ["tree", "pack"],
                "left",
            )
            frontier = targets_with_packs.select(
                *targets.columns, "top", F.inline(F.array(_walk_pack(shape)))
            )
        return frontier

    def _requests(self, documents: DataFrame) -> DataFrame:
        """Hash each row as `presented` and locate the first leaf with that digest, falling back to a match on id."""
        leaves = self._read("groups/leaves")
        first_position = F.min(F.struct("tree", "rank"))
        by_digest = leaves.groupBy(F.col("digest").alias("presented")).agg(
            first_position.alias("exact")
        )
        by_id = leaves.groupBy(F.struct("doc_id").alias("id")).agg(
            first_position.alias("named")
        )
        row_digests = documents.select(
            F.struct("doc_id").alias("id"),
            _leaf_digest(self.head.fields).alias("presented"),
        )
        with_positions = row_digests.join(
            prepare_skew_join_lookup(by_digest), "presented", "left"
        ).join(prepare_skew_join_lookup(by_id), "id", "left")
        return with_positions.select(
            "id.doc_id", "presented", F.coalesce("exact", "named").alias("place")
        ).select("doc_id", "presented", "place.*")

    def verify(self, documents: DataFrame) -> DataFrame:
        """Verify the inclusion of each row of `documents`, which may be the full dataset, a subset or an untrusted copy.

        Returns `doc_id`, the manifest's `leaf`, `subroot`, `root` and `proof`, the `folded_root` recomputed from the
        input row and proof, and `verified`, which is true if the two roots match. Duplicate rows share the proof of
        the first copy. A modified row gets the first proof for its id, and a row whose id is not in the manifest
        gets nulls; both fail verification. Null ids are treated like any other id, extra columns are ignored, and
        empty input returns no rows.
        """
        requests = materialize_as_table(self._requests(documents))
        root = F.lit(self.head.root).cast("string")
        root_node = self._read("head").select(
            "tree",
            F.unhex("root").alias("digest"),
            F.array().cast(_PROOF_PATH_TYPE).alias("path"),
        )
        groups = self._read("top/leaves").drop("digest")
        requested_groups = groups.join(
            requests.select(F.col("tree").alias("group")).distinct(),
            "group",
            "left_semi",
        )
        subroots = self._descend(requested_groups, root_node, "top").select(
            F.col("group").alias("tree"), "digest", "path"
        )
        with_proofs = self._descend(requests, subroots, "groups").withColumn(
            "proof", F.reverse("path")
        )
        recomputed = with_proofs.select(
            "doc_id",
            _hex(F.col("digest")).alias("leaf"),
            _hex(F.col("top")).alias("subroot"),
            root.alias("root"),
            "proof",
            F.explode(
                F.array(fold_proof(_hex(F.col("presented")), F.col("proof")))
            ).alias("folded_root"),
        )
        return recomputed.withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )

    def differences(self, documents: DataFrame) -> DataFrame:
        """Reconcile a full copy of the dataset against the manifest, returning one row per `doc_id` that differs.

        Inclusion proofs only show that the rows present belong to the dataset; this also detects missing and
        duplicated rows. `lacking` counts the id's leaves with no matching row, and `surplus` its rows with no
        matching leaf. `status` is `changed` if both are nonzero, and otherwise `missing`, `repeated`, or `added`
        for rows not in the manifest. Null ids are treated like any other id, extra columns are ignored, and empty
        input reports every id as missing.
        """
        expected = self._read("groups/leaves").select(
            "doc_id", "digest", F.lit(-1).alias("excess")
        )
        actual = documents.select("doc_id", _leaf_digest(self.head.fields), F.lit(1))
        grouped = expected.union(actual).groupBy("doc_id", "digest")
        count_diffs = grouped.agg(
            F.sum("excess").alias("excess"), (F.min("excess") < 0).alias("is_listed")
        )
        excess, zero = F.col("excess"), F.lit(0)
        num_missing = F.sum(F.greatest(-excess, zero))
        num_extra = F.sum(F.greatest(excess, zero))
        status = (
            F.when(num_extra == 0, "missing")
            .when(num_missing > 0, "changed")
            .when(F.every("is_listed"), "repeated")
        )
        return (
            count_diffs.where(excess != 0)
            .groupBy("doc_id")
            .agg(
                status.otherwise("added").alias("status"),
                num_missing.alias("lacking"),
                num_extra.alias("surplus"),
            )
        )


def write_manifest(
    documents: DataFrame,
    folder: str,
    fields: Sequence[str] = LEAF_FIELDS,
    group_col: str = "lang",
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Write the manifest of `documents` to a new `folder`. `head` is written last, so an interrupted run has none.

    A leaf is the SHA-256 of a row's untruncated `fields`, with null distinct from the empty string. An internal node
    is the SHA-256 of its children's hex digests, even if it has only one child; a single-leaf tree's root is the leaf.
    Leaves are sorted by `doc_id` and groups by byte order, nulls first, with ties going to the lower digest. Duplicate
    rows each get a leaf. Other columns are ignored, and empty input gives a null root. Only digests are shuffled.
    """
    if shape.fan_out < 2 or shape.pack_levels < 1:
        raise ValueError(f"no tree can be built in {shape}")
    # Wrap the group in a struct to make the join key null-safe.
    tree = F.struct(F.col(group_col).alias("name")).alias("tree")
    top_tree = F.lit(0).alias("tree")
    leaves = documents.select(tree, "doc_id", _leaf_digest(fields).alias("digest"))
    subroots, groups_tiers = _write_trees(
        _rank_nodes(leaves, "doc_id", "digest"), f"{folder}/groups", shape
    )
    top_leaves = subroots.select(top_tree, F.col("tree").alias("group"), "digest")
    roots, top_tiers = _write_trees(
        _rank_nodes(top_leaves, "group"), f"{folder}/top", shape
    )
    metadata = {
        **shape._asdict(),
        "fields": list(fields),
        "groups_tiers": groups_tiers,
        "top_tiers": top_tiers,
    }
    head = roots.agg(
        _hex(F.max("digest")).alias("root"),
        *(F.lit(value).alias(name) for name, value in metadata.items()),
    )
    head.withColumn("tree", top_tree).write.parquet(f"{folder}/head")
    return Manifest(documents.sparkSession, folder)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf's hex digest and its proof. No manifest is required."""

    def hash_parent(node: Column, segment: Column) -> Column:
        return F.sha2(F.concat_ws("", segment["left"], node, segment["right"]), 256)

    return F.aggregate(proof, leaf, hash_parent)


def proof_siblings(proof: Column) -> Column:
    """Flatten a proof into its sibling digests, ordered from leaf to root and left to right within each level."""
    return F.flatten(
        F.transform(proof, lambda segment: F.concat(segment["left"], segment["right"]))
    )
