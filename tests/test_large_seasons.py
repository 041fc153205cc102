"""Joins and aggregations on large seasons scale their partition count with the row count without changing results."""

import re

import pytest

from matchmart.analytics.queries import player_dashboard_extract
from matchmart.operators.skew import TASK_ROWS_SETTING, get_join_task_count
from matchmart.plans import appearances
from matchmart.plans import queries as plans
from matchmart.plans.player_versions import build_player_versions
from matchmart.quality.queries import source_reconciliation
from matchmart.runtime import session_settings
from matchmart.sources.tables import read_table
from matchmart.steps.joining import join_facts_right
from tests.comparing import to_sorted_rows
from tests.season import make_season_tables

LARGE_SEASON_CONF = {
    TASK_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
FACT_KEY = "player_id, gw, team_id, opponent_id"


def get_repartition_keys(df, capsys) -> list[str]:
    """Return the partition keys of each shuffle with an explicit partition count."""
    df.explain()
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    return re.findall(
        r"Exchange hashpartitioning\((.*), \d+\), REPARTITION_BY_NUM", plan
    )


@pytest.fixture
def dealt_by(spark, run_on, monkeypatch, capsys):
    """Provide a function that checks repartitioning preserves a query's results and returns its repartition keys."""

    def run(query) -> list[str]:
        expected = to_sorted_rows(run_on(query, **make_season_tables()))
        monkeypatch.setattr(appearances, "BROADCAST_ROWS", 0)
        with session_settings(spark, LARGE_SEASON_CONF):
            repartitioned_df = run_on(query, **make_season_tables())
            keys = get_repartition_keys(repartitioned_df, capsys)
            assert to_sorted_rows(repartitioned_df) == expected != []
        return keys

    return run


def test_join_task_count_scales_with_rows_unless_a_key_is_skewed(spark, limit_groups):
    limit_groups(100)
    matches_df = spark.range(1000).selectExpr(
        "id AS url", "greatest(id, 500) AS home_id"
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "10"}):
        assert [
            get_join_task_count(matches_df, ["url"], 1000, fanout)
            for fanout in (10, 30)
        ] == [1000, 3000]
        assert get_join_task_count(matches_df, ["url", "home_id"], 1000, 10) == 1


def test_player_history_repartitions_for_listing_join(dealt_by):
    assert dealt_by(plans.player_history).count("url") == 2


def test_player_match_xg_repartitions_for_match_and_name_joins(dealt_by):
    keys = dealt_by(plans.player_match_xg)
    assert keys.count("url, side") == keys.count("name_key") == 2


def test_join_facts_right_repartitions_by_fact_key(dealt_by):
    assert dealt_by(join_facts_right).count(FACT_KEY) == 2


def test_player_statistics_repartitions_by_fact_key(dealt_by):
    assert dealt_by(plans.player_statistics).count(FACT_KEY) == 2


def test_player_versions_and_as_of_join_repartition_by_player(dealt_by):
    assert dealt_by(
        lambda spark, data_dir: build_player_versions(
            read_table(spark, data_dir, "snapshot_docs")
        )
    ) == ["player_id"]
    assert dealt_by(plans.history_team_as_of) == ["player_id"]


def test_player_statistics_as_of_repartitions_by_fact_key_and_player(dealt_by):
    assert dealt_by(plans.player_statistics_as_of) == [FACT_KEY, "player_id", FACT_KEY]


def test_source_reconciliation_repartitions_both_sources(dealt_by):
    assert set(dealt_by(source_reconciliation)) == {
        "appearance_key",
        "name_key",
        "url, side",
        "url",
    }


def test_dashboard_extract_repartitions_by_player_and_fact_key(dealt_by):
    keys = dealt_by(player_dashboard_extract)
    assert keys.count("player_id") == keys.count(FACT_KEY) == 2
