"""Tests for streaming jobs across micro-batches with late, duplicate and corrected rows."""

import random
import uuid
from datetime import date, datetime
from functools import partial
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matchmart.sinks.warehouse import ParquetWarehouse
from matchmart.streaming.actual_vs_expected import ActualVersusExpected
from matchmart.streaming.appearances import AppearanceUpsert
from matchmart.streaming.documents import HistoryIngest, ReportIngest
from matchmart.streaming.job import replay
from matchmart.streaming.prices import PriceChanges
from matchmart.streaming.service import follow_inbox
from matchmart.streaming.tables import ResultTable
from matchmart.streaming.weekly_totals import WeeklyTeamTotals
from tests.building import (
    make_arrow_table,
    make_element,
    make_history_entry,
    make_player_fact,
    history,
    make_report_line,
    make_report_page,
    make_response,
    snapshot,
    make_staged_row,
    table,
)
from tests.comparing import to_sorted_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to the inbox and processes them with a new job instance.

    With `crash`, an initial run fails after writing the batch but before Spark commits it to the checkpoint.
    """

    def run(make_job, crash: bool = False, **tables):
        job = make_job(spark, str(tmp_path / "job"))
        for name in job.inputs:
            (tmp_path / f"inbox/{name}.parquet").mkdir(parents=True, exist_ok=True)
        for name, rows in tables.items():
            pq.write_table(
                make_arrow_table(name, rows),
                tmp_path / f"inbox/{name}.parquet/{uuid.uuid4()}.parquet",
            )
        if crash:
            failing_job = make_job(spark, str(tmp_path / "job"))

            def apply_and_fail(batch, batch_id):
                type(failing_job).apply(failing_job, batch, batch_id)
                raise RuntimeError("stopped on purpose")

            failing_job.apply = apply_and_fail
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                failing_job.start(str(tmp_path / "inbox")).awaitTermination()
        job.start(str(tmp_path / "inbox")).awaitTermination()
        return job

    return run


def test_result_table_is_idempotent_and_ignores_uncommitted_versions(spark, tmp_path):
    target = ResultTable(ParquetWarehouse(spark, str(tmp_path)), "result")
    (tmp_path / "result/v000002").mkdir(parents=True)
    (tmp_path / "result/v000002/part-0.parquet").write_bytes(
        b"half a file, made up for the test"
    )
    for batch_id in (0, 1, 1, 2):
        batch = spark.createDataFrame(
            [("a", batch_id), (str(batch_id), 0)], "key string, turn int"
        )
        target.replace(batch.select("key"), batch)
        assert to_sorted_rows(target.read()) == [
            *((str(n), 0) for n in range(batch_id + 1)),
            ("a", batch_id),
        ]
    versions = target.warehouse.versions("result")
    target.replace(batch.select("key").limit(0), batch.limit(0))
    assert target.warehouse.versions("result") == versions


def test_late_row_can_set_insert_only_columns_but_not_metrics(spark, deliver):
    initial_rows = [
        dict(appearance_key="stored", xg=0.1),
        dict(appearance_key="quiet", player="Old", xg=0.2),
    ]
    make_job = partial(
        AppearanceUpsert, initial=table(spark, "appearance_store", initial_rows)
    )
    newer_rows = [
        make_staged_row(8, "stored", player="New", xg=None),
        make_staged_row(9, "new", player="Last", xg=0.9),
        make_staged_row(5, None),
    ]
    deliver(make_job, appearance_batches=newer_rows)
    late_rows = [
        make_staged_row(1, "stored", player="Early", xg=0.5),
        make_staged_row(2, "new", player="First", xg=0.5),
        *newer_rows[1:],
    ]
    job = deliver(make_job, crash=True, appearance_batches=late_rows)
    assert to_sorted_rows(
        job.result(), "appearance_key", "player", "xg", "last_row_id"
    ) == [
        ("new", "First", 0.9, 9),
        ("quiet", "Old", 0.2, None),
        ("stored", None, None, 8),
    ]
    assert to_sorted_rows(job.rejected.read(), "row_id") == [(5,)]


def test_only_newer_successful_response_replaces_report(deliver):
    def make_page(*players: str) -> str:
        return make_report_page([make_report_line(player) for player in players])

    first_batch = [
        make_response(n, url, make_page("Ann", "Bo"), day=5)
        for n, url in enumerate(["kept", "shorter", "broken"])
    ]
    deliver(ReportIngest, report_pages=first_batch)
    second_batch = [
        first_batch[0],
        make_response(4, "shorter", make_page("Cy"), day=5),
        make_response(5, "broken", "<p>Back soon", day=6),
    ]
    deliver(ReportIngest, crash=True, report_pages=second_batch)
    third_batch = [
        make_response(6, "kept", make_page("Failed"), day=9, status=500),
        make_response(7, "broken", make_page("Older"), day=1),
    ]
    job = deliver(ReportIngest, report_pages=third_batch)
    rows = to_sorted_rows(job.result(), "url", "player", "fetch_id")
    assert rows == [("kept", "Ann", 0), ("kept", "Bo", 0), ("shorter", "Cy", 4)]
    assert to_sorted_rows(job.quarantine.read(), "url", "verdict") == [
        ("broken", "missing_table")
    ]


def test_deletes_history_entries_missing_from_latest_document(deliver):
    deliver(
        HistoryIngest,
        player_docs=[
            make_response(
                n, f"p{n}", history(make_history_entry(n), make_history_entry(n, gw=2))
            )
            for n in (1, 2)
        ],
    )
    job = deliver(
        HistoryIngest,
        player_docs=[
            make_response(3, "p1", history(make_history_entry(1, gw=2))),
            make_response(4, "p2", history()),
        ],
    )
    assert to_sorted_rows(
        job.result(), "url", "entry_no", "fetch_id", "player_fixture_id"
    ) == [("p1", 0, 3, "1_2_7")]


def test_late_snapshot_corrects_adjacent_price_changes(deliver):
    def make_price_snapshot(day: int, price: int) -> dict:
        return make_response(
            day,
            "s",
            snapshot(*(make_element(1, now_cost=cost) for cost in (99, price, None))),
            day,
        )

    def run_batch(prices: dict[int, int], crash: bool = False) -> list[tuple]:
        job = deliver(
            PriceChanges,
            crash,
            snapshot_docs=[
                make_price_snapshot(day, price) for day, price in prices.items()
            ],
        )
        return to_sorted_rows(job.result(), "fetch_id", "old_price", "new_price")

    assert run_batch({2: 50, 6: 51, 9: 51}) == [(6, 50, 51)]
    assert run_batch({4: 51, 6: 51}, crash=True) == [(4, 50, 51)]
    assert run_batch({1: 49, 8: 52}) == [
        (2, 49, 50),
        (4, 50, 51),
        (8, 51, 52),
        (9, 52, 51),
    ]


def test_weekly_totals_start_on_friday_and_deduplicate_facts(deliver):
    thursday = make_player_fact(
        1, 1, kickoff_time=datetime(2021, 8, 12, 23, 59), minutes=90, points=2
    )
    friday = make_player_fact(
        1, 2, kickoff_time=datetime(2021, 8, 13), minutes=0, points=None
    )
    teammate = {**thursday, "player_id": 2, "points": 5}
    deliver(WeeklyTeamTotals, player_archive=[friday, thursday, thursday])
    job = deliver(WeeklyTeamTotals, crash=True, player_archive=[thursday, teammate])
    weekly_totals = to_sorted_rows(
        job.result(), "week_start", "appearances", "points", "xg"
    )
    assert weekly_totals == [
        (date(2021, 8, 6), 2, 7, 0.0),
        (date(2021, 8, 13), 0, 0, 0.0),
    ]
    job = deliver(
        WeeklyTeamTotals, player_archive=[teammate, {**thursday, "player_id": 3}]
    )
    assert to_sorted_rows(job.result(), "appearances", "points") == [(0, 0), (3, 9)]


def test_stream_join_handles_out_of_order_rows_updates_and_deletes(deliver):
    def run_batch(crash: bool = False, **tables) -> list[tuple]:
        return to_sorted_rows(
            deliver(ActualVersusExpected, crash, **tables).result(),
            "appearance_key",
            "points",
            "xg",
        )

    def make_document(fetch_id: int, url: str, *scores: tuple[int, int]) -> dict:
        return make_response(
            fetch_id,
            url,
            history(
                *(
                    make_history_entry(1, gw, total_points=points)
                    for gw, points in scores
                )
            ),
        )

    documents = [
        make_document(1, "a", (1, 2)),
        make_document(2, "b", (1, 3), (1, 4), (2, 6)),
    ]
    assert run_batch(
        appearance_batches=[make_staged_row(5, "1_1_7", xg=0.5)], player_docs=documents
    ) == [("1_1_7", 4, 0.5)]
    late_rows = [
        make_staged_row(4, "1_1_7", xg=0.4),
        make_staged_row(6, "1_2_7", xg=None),
    ]
    assert run_batch(appearance_batches=late_rows) == [
        ("1_1_7", 4, 0.5),
        ("1_2_7", 6, None),
    ]
    assert run_batch(crash=True, player_docs=[make_document(3, "b")]) == [
        ("1_1_7", 2, 0.5)
    ]


def test_replay_with_restart_is_independent_of_input_file_count(spark, tmp_path):
    tables = {
        "player_docs": [
            make_response(
                n, f"p{n % 4}", history(make_history_entry(n % 4, total_points=n))
            )
            for n in range(8)
        ],
        "appearance_batches": [
            make_staged_row(n, f"{n % 5}_1_7", xg=float(n)) for n in range(40)
        ],
    }

    def run_replay(folder: str, *file_counts: int) -> tuple:
        for (name, rows), count in zip(tables.items(), file_counts):
            (tmp_path / f"{folder}/{name}.parquet").mkdir(parents=True)
            for part in range(count):
                pq.write_table(
                    make_arrow_table(name, rows[part::count]),
                    tmp_path / f"{folder}/{name}.parquet/{part}",
                )
        job = ActualVersusExpected(spark, f"{tmp_path}/{folder}-job")
        queries = []
        start_on = job.start_on
        job.start_on = (
            lambda *args, **kwargs: queries.append(start_on(*args, **kwargs))
            or queries[-1]
        )
        result = to_sorted_rows(
            replay(job, f"{tmp_path}/{folder}"), "appearance_key", "points", "xg"
        )
        return result, [
            [progress.batchId for progress in query.recentProgress] for query in queries
        ]

    expected = [(f"{n}_1_7", n + 4, n + 35.0) for n in range(4)], [[0], [1, 2]]
    assert run_replay("many", 4, 40) == run_replay("single", 1, 1) == expected
    assert not (tmp_path / "many-job/inbox").exists()


def test_streaming_appearance_table_is_seeded_from_store(spark, tmp_path):
    for name, rows in (
        ("appearance_store", [dict(appearance_key="old")]),
        ("appearance_batches", [make_staged_row(1, "new")]),
    ):
        table(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    result = follow_inbox(spark, str(tmp_path), "appearances", f"{tmp_path}/job")
    assert to_sorted_rows(result, "appearance_key", "last_row_id") == [
        ("new", 1),
        ("old", None),
    ]


def test_state_is_updated_only_for_keys_in_batch(spark, deliver, tmp_path):
    job = deliver(
        AppearanceUpsert,
        appearance_batches=[make_staged_row(n, f"{n}_1_7") for n in range(5000)],
    )
    updates = make_arrow_table(
        "appearance_batches",
        [make_staged_row(n, f"{n % 2}_1_7") for n in range(5000, 9000)],
    )
    pq.write_table(
        updates, tmp_path / "inbox/appearance_batches.parquet/resent.parquet"
    )
    query = job.start(str(tmp_path / "inbox"))
    query.awaitTermination()
    assert [state.numRowsUpdated for state in query.lastProgress.stateOperators] == [2]
    assert to_sorted_rows(job.result(), "last_row_id") == [
        (n,) for n in (*range(2, 5000), 8998, 8999)
    ]


def test_price_changes_match_reference_with_out_of_order_snapshots(deliver):
    rng = random.Random(3)
    prices = {
        day: [rng.choice([50, 50, 51, None]) for _ in range(5)] for day in range(40)
    }
    arrival_order = rng.sample(list(prices), len(prices))
    for days in (arrival_order[:15], arrival_order[10:30], arrival_order[25:]):
        elements = {
            day: [
                make_element(player, now_cost=cost)
                for player, cost in enumerate(prices[day])
            ]
            for day in days
        }
        documents = [
            make_response(day, "s", snapshot(*elements[day]), day // 2) for day in days
        ]
        job = deliver(PriceChanges, snapshot_docs=documents)
    timelines = [
        [(day, costs[player]) for day, costs in prices.items() if costs[player]]
        for player in range(5)
    ]
    transitions = [
        (player, day, old, new)
        for player, timeline in enumerate(timelines)
        for (_, old), (day, new) in pairwise(timeline)
    ]
    assert to_sorted_rows(job.result().drop("changed_at")) == [
        row for row in transitions if row[2] != row[3]
    ]
