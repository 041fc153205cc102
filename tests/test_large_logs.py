"""Large request logs filter response bodies during the scan without changing results. All bodies are synthetic."""

import re

import pytest

from matchmart.analytics.queries import player_dashboard_extract
from matchmart.operators import membership
from matchmart.operators.skew import BROADCAST_ROWS
from matchmart.plans import queries as plans
from matchmart.quality.queries import source_reconciliation
from matchmart.runtime import session_settings
from matchmart.sources import responses
from matchmart.steps.joining import join_facts_right
from tests.building import make_response, table
from tests.comparing import to_sorted_rows
from tests.season import make_season_tables

LARGE_LOG_CONF = {responses.SHUFFLED_LOG_SETTING: "0"}


@pytest.fixture(params=[membership.BITMAP_WORDS, 2], ids=["sparse", "crowded"])
def log(spark, monkeypatch, request):
    """Build a log with refetches, tied timestamps, failures and duplicates, at low and high bitmap collision rates."""
    monkeypatch.setattr(membership, "BITMAP_WORDS", request.param)
    rows = [
        make_response(n, f"u{n % 50}", f"b{n}" if n % 7 else None, day=n % 2)
        for n in range(140)
    ]
    rows = [{**row, "status": 200 if row["fetch_id"] % 9 else 500} for row in rows]
    return table(spark, "player_docs", rows + rows[::4])


def test_new_responses_are_deduplicated(log):
    with session_settings(log.sparkSession, LARGE_LOG_CONF):
        assert to_sorted_rows(responses.deduplicate_fetches(log)) == to_sorted_rows(
            log.distinct()
        )
        new_df = responses.get_new_responses(log, log.where("fetch_id % 3 = 0"))
    assert to_sorted_rows(new_df) == to_sorted_rows(
        log.where("fetch_id % 3 > 0").distinct()
    )


def test_latest_responses_are_selected_without_aggregating_bodies(log, capsys):
    urls_df = log.sparkSession.range(30, 80).selectExpr("concat('u', id) AS url")
    with session_settings(log.sparkSession, LARGE_LOG_CONF):
        latest_df = responses.get_latest_responses(log)
        filtered_df = responses.get_latest_responses_for_urls(
            log, urls_df.union(urls_df), BROADCAST_ROWS + 1
        )
    latest_df.union(filtered_df).explain()
    assert not re.search(r"max_by\(.*body", capsys.readouterr().out)
    assert to_sorted_rows(latest_df) == to_sorted_rows(
        responses.get_latest_responses(log)
    )
    assert to_sorted_rows(filtered_df) == to_sorted_rows(
        responses.get_latest_responses(log).join(urls_df, "url", "left_semi")
    )


def assert_bodies_not_shuffled(spark, run_on, monkeypatch, query) -> None:
    captured_columns = set()
    original_last_rows = responses.last_rows

    def spy_last_rows(df, *args):
        captured_columns.update(df.columns)
        return original_last_rows(df, *args)

    monkeypatch.setattr(responses, "last_rows", spy_last_rows)
    with session_settings(spark, LARGE_LOG_CONF):
        result_df = run_on(query, **make_season_tables())
    assert captured_columns == {"url", *responses.FETCH_ORDER}
    assert (
        to_sorted_rows(result_df)
        == to_sorted_rows(run_on(query, **make_season_tables()))
        != []
    )


def test_join_facts_right(spark, run_on, monkeypatch):
    assert_bodies_not_shuffled(spark, run_on, monkeypatch, join_facts_right)


def test_player_history(spark, run_on, monkeypatch):
    assert_bodies_not_shuffled(spark, run_on, monkeypatch, plans.player_history)


def test_player_statistics(spark, run_on, monkeypatch):
    assert_bodies_not_shuffled(spark, run_on, monkeypatch, plans.player_statistics)


def test_player_statistics_as_of(spark, run_on, monkeypatch):
    assert_bodies_not_shuffled(
        spark, run_on, monkeypatch, plans.player_statistics_as_of
    )


def test_source_reconciliation(spark, run_on, monkeypatch):
    assert_bodies_not_shuffled(spark, run_on, monkeypatch, source_reconciliation)


def test_player_dashboard_extract(spark, run_on, monkeypatch):
    assert_bodies_not_shuffled(spark, run_on, monkeypatch, player_dashboard_extract)
