"""Test shard assignment from per-partition totals against a global cumulative sum."""

import random
from collections import Counter
from fractions import Fraction
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchmart.cli import main
from matchmart.llm import queries
from matchmart.llm.queries import balanced_shards
from matchmart.llm.sharding import assign_shards, write_shards
from matchmart.llm.statements import BALANCED_SHARDS_SQL
from matchmart.runtime import session_settings
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, bytes bigint"


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_shards_are_contiguous_balanced_and_gapless_despite_ties_and_nulls(
    spark, tmp_path
):
    rng = random.Random(4)
    rows = (
        [(doc_id, rng.randint(1, 400)) for doc_id in range(2000)]
        + [(700, 50)] * 1000
        + [(None, 9), (5, None)]
    )
    rng.shuffle(rows)
    sharded_df = assign_shards(
        with_conflicting_columns(table(spark, rows, SCHEMA)),
        F.col("bytes"),
        ["doc_id"],
        5,
    )
    actual = sharded_df.orderBy("shard", "slot").collect()
    assert (
        Counter((row.doc_id, row.bytes) for row in actual) == Counter(rows)
        and actual[0]["a.b"] == "a.b"
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    write_shards(sharded_df, f"{tmp_path}/shards")
    for shard in range(5):
        shard_rows = [row for row in actual if row.shard == shard]
        assert (
            abs(
                sum(row.bytes or 0 for row in shard_rows)
                - sum(size or 0 for _, size in rows) / 5
            )
            <= 400
        )
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(len(shard_rows)))


def test_assigns_shard_by_row_midpoint_offset(spark):
    sharded_df = assign_shards(
        table(spark, [(1, 1), (2, 10**12), (3, 1)], SCHEMA),
        F.col("bytes"),
        ["doc_id"],
        4,
    )
    assert_rows_equal(sharded_df.drop("bytes"), [(1, 0, 0), (2, 2, 0), (3, 3, 0)])


def test_handles_empty_input(spark):
    assert assign_shards(
        table(spark, [], SCHEMA), F.col("bytes"), ["doc_id"], 4
    ).isEmpty()


def test_size_is_byte_length_plus_separator(spark, tmp_path):
    documents(spark, [None, "", "é"]).write.parquet(f"{tmp_path}/documents.parquet")
    actual_df = balanced_shards(spark, str(tmp_path)).select(
        "doc_id", "size", "text_crc32", "law", "grown_shard"
    )
    assert_rows_equal(
        actual_df,
        [
            (0, 1, 0, "bytes", None),
            (1, 1, 0, "bytes", None),
            (2, 3, 235179326, "bytes", None),
        ],
    )


def test_shards_with_very_long_text_match_global_cumulative_sum(spark, tmp_path):
    texts = [*(random_text(seed, seed) for seed in range(900)), *EDGE_CASE_TEXTS]
    texts.insert(500, random_text(1, 200_000))
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    payloads = [(text or "").encode() for text in texts]
    offset = 0
    rows_per_shard = Counter()
    expected = []
    total_bytes = sum(map(len, payloads)) + len(payloads)
    for doc_id, payload in enumerate(payloads):
        size = len(payload) + 1
        shard = int(8 * (offset + Fraction(size, 2)) / total_bytes)
        expected.append(
            (doc_id, size, crc32(payload), "bytes", shard, rows_per_shard[shard], None)
        )
        offset, rows_per_shard[shard] = offset + size, rows_per_shard[shard] + 1
    assert_rows_equal(balanced_shards(spark, str(tmp_path)), expected)


def test_sample_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(BALANCED_SHARDS_SQL).fetchall()
    assert_rows_equal(
        balanced_shards(spark, sample).select("doc_id", "size", "shard", "slot"),
        expected,
    )


def test_cli_accepts_shard_count(spark, sample, tmp_path):
    main(
        ["balanced_shards", sample, "--shards", "3", "--save", f"{tmp_path}/out"],
        [queries],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").select("shard").distinct(),
        [(0,), (1,), (2,)],
    )
