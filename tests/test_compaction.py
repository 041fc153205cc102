"""Tests for request log compaction: retained rows, unchanged job results, and partition and bucket pruning."""

import random
import shutil
from datetime import date
from itertools import groupby
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchmart.cli import discover_commands
from matchmart.jobs import compaction
from matchmart.jobs.compaction import compact_request_logs, url_history
from matchmart.jobs.intake import append_new_responses
from matchmart.plans.marts import build_appearance_batch
from matchmart.schemas import INPUT_SCHEMAS
from matchmart.sinks.warehouse import ParquetWarehouse
from matchmart.sources import responses
from matchmart.sources.documents import Documents
from matchmart.sources.responses import (
    LOGS,
    get_latest_responses,
    filter_fetched_before,
)
from matchmart.sources.tables import InputFolder, read_table
from matchmart.sources.versions import with_responses
from matchmart.steps.joining import filter_date_window, join_payloads
from tests.building import (
    REPORTS_URL,
    make_report_line,
    player_url,
    make_report_page,
    make_response,
    table,
    write_input_folder,
)
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan_nodes,
    to_sorted_rows,
    get_scan_metrics,
)
from tests.season import RETURN_MATCH, make_season_tables

MATCH_DAY = date(2022, 8, 13)
DAY_AFTER = date(2022, 8, 14)


@pytest.fixture(scope="module")
def season(tmp_path_factory):
    """Write season data with each document fetched four times and one report also listed on a wrong, earlier date."""
    tables = make_season_tables()
    for log_name in LOGS:
        tables[log_name] += [
            {**row, "fetch_id": row["fetch_id"] + offset}
            for row in tables[log_name]
            for offset in (500, 700, 900)
        ]
    tables["fixture_list"].append(
        {**tables["fixture_list"][1], "match_date": date(2022, 8, 9)}
    )
    return write_input_folder(tmp_path_factory.mktemp("season"), **tables)


@pytest.fixture(scope="module")
def compacted(spark, season, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("it's compacted"))
    compact_request_logs(spark, season, output_dir, buckets=16)
    return output_dir


def build_daily_batch(spark, data_dir: str):
    return build_appearance_batch(
        Documents(InputFolder(spark, data_dir)), MATCH_DAY, DAY_AFTER, F.lit(DAY_AFTER)
    )


def test_compaction_matches_reference_with_skewed_urls_and_is_idempotent(
    spark, tmp_path, limit_groups
):
    rng = random.Random(5)
    bodies = ["a"] * 12 + ["a ", "A", "", None]
    log = [
        make_response(
            fetch_id,
            rng.choice(["hot", "hot", *"uU"]),
            rng.choice(bodies),
            rng.randrange(9),
            status,
        )
        for fetch_id, status in enumerate(
            rng.choices([200, 500, None], [8, 1, 1], k=400)
        )
    ]
    successful = [
        row for row in log if row["status"] == 200 and row["body"] is not None
    ]
    expected_rows, expected_versions = [row for row in log if row not in successful], []
    for url, url_rows in groupby(
        sorted(successful, key=itemgetter("url", "fetched_at", "fetch_id")),
        itemgetter("url"),
    ):
        for version, (body, (first, *refetches)) in enumerate(
            groupby(url_rows, itemgetter("body")), 1
        ):
            expected_rows += [first, *refetches[-1:]]
            bounds = (
                row[name]
                for row in (first, expected_rows[-1])
                for name in ("fetch_id", "fetched_at")
            )
            expected_versions.append(("report_pages", url, version, *bounds, len(body)))
    limit_groups(110)
    output_dir = f"{tmp_path}/out"
    columns = INPUT_SCHEMAS["report_pages"]
    for input_dir in (
        write_input_folder(tmp_path / "in", report_pages=log + log[:90]),
        output_dir,
    ):
        assert_rows_equal(
            compact_request_logs(spark, input_dir, output_dir), expected_versions
        )
        assert_rows_equal(
            read_table(spark, output_dir, "report_pages").select(*columns),
            map(itemgetter(*columns), expected_rows),
        )


@pytest.mark.parametrize(
    "query", ["scan_payloads", "join_payloads", "document_validation"]
)
def test_compaction_preserves_job_results(spark, season, compacted, query):
    assert_matches_sql(discover_commands()[query](spark, compacted), query, season)


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_url_join_on_compacted_logs_does_not_exchange_bodies(
    spark, season, compacted, monkeypatch, broadcast_rows
):
    def exchanges_bodies(data_dir: str) -> bool:
        exchanges = (
            node
            for node in get_executed_plan_nodes(join_payloads(spark, data_dir))
            if "Exchange" in node.nodeName()
        )
        return any("body" in node.schema().catalogString() for node in exchanges)

    monkeypatch.setattr(responses, "BROADCAST_ROWS", broadcast_rows)
    assert exchanges_bodies(season) and not exchanges_bodies(compacted)


def test_daily_load_prunes_fixtures_and_reports_to_one_partition(
    spark, season, compacted
):
    fixture_nodes = get_executed_plan_nodes(
        filter_date_window(spark, compacted, MATCH_DAY, DAY_AFTER)
    )
    assert get_scan_metrics(fixture_nodes, "fixture_list", "numPartitions") == [1]
    batch_nodes = get_executed_plan_nodes(build_daily_batch(spark, compacted))
    assert [
        get_scan_metrics(batch_nodes, "report_pages", metric)
        for metric in ("numPartitions", "numFiles")
    ] == [[1], [1]]
    assert "dynamicpruningexpression(match_day" in batch_nodes[0].toString()
    assert (
        to_sorted_rows(build_daily_batch(spark, compacted))
        == to_sorted_rows(build_daily_batch(spark, season))
        != []
    )


def test_uncompacted_input_supports_date_partition_pruning(spark, season, tmp_path):
    fixtures_df = read_table(spark, season, "fixture_list")
    fixtures_df.write.partitionBy("match_date").parquet(
        f"{tmp_path}/fixture_list.parquet"
    )
    pruned_df, unpartitioned_df = (
        filter_date_window(spark, data_dir, MATCH_DAY, DAY_AFTER)
        for data_dir in (str(tmp_path), season)
    )
    assert get_scan_metrics(
        get_executed_plan_nodes(pruned_df), "fixture_list.parquet", "numPartitions"
    ) == [1]
    assert to_sorted_rows(pruned_df) == to_sorted_rows(unpartitioned_df)


def test_url_history_prunes_buckets_without_catalog_entry(spark, compacted, tmp_path):
    copy_dir = shutil.copytree(compacted, tmp_path / "copy")
    url = player_url(159)
    files = list(copy_dir.glob("player_docs/**/*.parquet"))
    other_files = [
        file
        for file in files
        if url not in pq.ParquetFile(file).read()["url"].to_pylist()
    ]
    for file in other_files:
        file.write_bytes(b"unreadable, made up for the test")
    assert (
        to_sorted_rows(url_history(spark, str(copy_dir), url), "fetch_id")
        == [(159,), (1059,)]
        and len(other_files) > 4
    )


def test_compacted_log_accepts_appends_and_survives_failed_compaction(
    spark, season, tmp_path, monkeypatch
):
    data_dir = str(tmp_path)
    url = REPORTS_URL + RETURN_MATCH
    compact_request_logs(spark, season, data_dir)
    revised_df = table(
        spark,
        "report_pages",
        [
            make_response(
                7, url, make_report_page([make_report_line("Winger", mins=12)]), day=30
            )
        ],
    )
    assert [
        append_new_responses(
            ParquetWarehouse(spark, data_dir), "report_pages", revised_df
        )
        for _ in range(2)
    ] == [1, 0]
    assert to_sorted_rows(build_daily_batch(spark, data_dir), "mins") == [(12,)]

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stop"):
        failing_body = F.when(F.col("fetch_id") == 7, F.raise_error("stop")).otherwise(
            F.col("body")
        )
        patch.setattr(
            compaction,
            "with_responses",
            lambda *args: with_responses(*args).withColumn("body", failing_body),
        )
        compact_request_logs(spark, data_dir, data_dir)
    assert to_sorted_rows(build_daily_batch(spark, data_dir), "mins") == [(12,)]

    compact_request_logs(spark, data_dir, data_dir)
    log_df = read_table(spark, data_dir, "report_pages").where(F.col("url") == url)
    assert [
        get_latest_responses(df).first().fetch_id
        for df in (log_df, filter_fetched_before(log_df, MATCH_DAY))
    ] == [7, 902]
