"""Tests for CSV directory output and the Parquet and database warehouses."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matchmart.operators.upsert import UpsertSpec
from matchmart.sinks.warehouse import ParquetWarehouse
from tests.comparing import to_sorted_rows

SCHEMA = "key string, name string, figure double"
RULE = UpsertSpec(["key", "name", "figure"], "key", kept=["name"])

CSV_FIELDS = {
    " padded ": " padded ",
    "Zoë Йона": "Zoë Йона",
    "#1": "#1",
    "back\\slash": "back\\slash",
    "RW,AM": '"RW,AM"',
    '"Kid" Lee': '"""Kid"" Lee"',
    "two\nlines": '"two\nlines"',
    "two\r\nlines": '"two\r\nlines"',
    "long " * 20_000: "long " * 20_000,
    "": "",
    None: "",
}


@pytest.fixture
def parquet(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path))


@pytest.fixture(params=["parquet", "database"])
def warehouse(request):
    return request.getfixturevalue(request.param)


def test_append_does_not_commit_files_staged_by_killed_append(spark, parquet):
    parquet.replace("log", spark.range(2))
    staging_dir = Path(
        parquet.location("log"),
        "_temporary/0/task_202208050000000000000000000_0001_m_000000",
    )
    spark.range(2, 4).write.parquet(str(staging_dir))
    parquet.append("log", spark.range(2, 4))
    assert to_sorted_rows(parquet.read("log")) == [(0,), (1,), (2,), (3,)]


def test_each_upsert_writes_complete_version_as_plain_parquet(spark, parquet):
    parquet.replace(
        "target",
        spark.createDataFrame([(f"k{n}", "old", 0.0) for n in (1, 2, 1002)], SCHEMA),
        RULE,
    )
    for key in ("k2", "k3"):
        parquet.upsert(
            "target", spark.createDataFrame([(key, "new", 1.0)], SCHEMA), RULE
        )
    expected = [
        ("k1", "old", 0.0),
        ("k1002", "old", 0.0),
        ("k2", "old", 1.0),
        ("k3", "new", 1.0),
    ]
    assert (
        to_sorted_rows(parquet.read("target"))
        == to_sorted_rows(pq.read_table(parquet.location("target")))
        == expected
    )

    version_dir = Path(parquet.root, "target/v000003")
    shutil.copytree(
        version_dir.with_name("v000002"),
        version_dir.with_name("v000004"),
        ignore=lambda *_: ["_SUCCESS"],
    )
    assert to_sorted_rows(parquet.read("target")) == expected


def test_read_rejects_version_with_unexpected_partitions(spark, parquet):
    spark.range(3).selectExpr("id", "1 AS part").write.partitionBy("part").parquet(
        f"{parquet.root}/target/v000001"
    )
    with pytest.raises(ValueError, match="only part of the table"):
        parquet.read("target")


def test_read_ignores_version_without_success_marker(spark, parquet):
    parquet.replace("target", spark.range(3))
    uncommitted_dir = Path(parquet.root, "target", "v000002")
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_bytes(
        b"half a file, made up for the test"
    )
    assert parquet.read("target").count() == 3
