"""Tests for checkpoint storage, concurrent actions and the physical plans of the main queries."""

import re
from types import SimpleNamespace

import pytest

from matchmart.cli import discover_commands
from matchmart.runtime import get_checkpoint_folder, run_concurrently


def explain_query(spark, sample, query: str, capsys, mode: str = "simple") -> str:
    discover_commands()[query](spark, sample).explain(mode=mode)
    return capsys.readouterr().out


def test_cluster_without_checkpoint_dir_raises():
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


@pytest.mark.parametrize(
    "query",
    ["schedule_rows", "html_link_extract", "report_player_rows", "appearance_log"],
)
def test_html_parsing_udf_is_evaluated_once(spark, sample, capsys, query):
    assert explain_query(spark, sample, query, capsys).count("html_tables(") == 1


@pytest.mark.parametrize("query", ["json_history_rows", "player_info"])
def test_json_is_parsed_in_jvm_after_single_pre_aggregated_shuffle(
    spark, sample, capsys, query
):
    plan = explain_query(spark, sample, query, capsys)
    assert (
        "Python" not in plan
        and "partial_max_by" in plan
        and plan.count("Exchange") == 1
    )
    assert not re.search(r"Filter .*from_json", plan)


@pytest.mark.parametrize(
    "query",
    [
        "best_value_players",
        "ownership_movers",
        "team_of_the_week",
        "best_squad_in_budget",
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample, capsys, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", explain_query(spark, sample, query, capsys)
    )


def test_incremental_load_filters_reports_before_shuffle(spark, sample, capsys):
    plan = explain_query(spark, sample, "appearance_log", capsys)
    assert plan.index("partial_max_by") < plan.index("LeftSemi")


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample, capsys):
    assert "LessThan(match_date,2022-09-25)" in explain_query(
        spark, sample, "appearance_log", capsys, "formatted"
    )
    schemas = re.findall(
        r"ReadSchema: (.*)",
        explain_query(spark, sample, "approx_distinct_players", capsys, "formatted"),
    )
    assert set(schemas) == {
        "struct<player_id:bigint,competition:string,kickoff_time:timestamp_ntz,minutes:int>"
    }
