"""Tests that large player archives are repartitioned across more tasks without changing the results."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from matchmart.analytics import players, scoring, squads
from matchmart.analytics.archive import distinct_facts
from matchmart.operators.skew import TASK_ROWS_SETTING
from matchmart.runtime import session_settings
from matchmart.settings import SQUAD_POSITION_QUOTAS
from tests.building import BASE_TIME, table
from tests.comparing import to_sorted_rows


@pytest.mark.parametrize("player", ["id DIV 4", "greatest(id DIV 4, 1000)"])
def test_deduplicate_facts_limits_partition_size(spark, limit_groups, player):
    limit_groups(100)
    unique_df = spark.range(12_000).selectExpr(
        f"{player} AS player_id", "id AS fixture_id"
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "600"}):
        facts_df = distinct_facts(unique_df.union(unique_df))
    partition_sizes = [
        size for _, size in facts_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        to_sorted_rows(facts_df) == to_sorted_rows(unique_df)
        and max(partition_sizes) <= 600
    )


def assert_single_shuffle_by_player(spark, capsys, build_report) -> None:
    def make_fact(player_id: int, week: int) -> dict:
        player = dict(
            player_id=player_id,
            position_code=list(SQUAD_POSITION_QUOTAS)[player_id % 4],
            price=40 + player_id + week,
        )
        fixture = dict(
            fixture_id=week,
            gw=week // 2,
            competition="c",
            kickoff_time=BASE_TIME + timedelta(weeks=week),
        )
        return {**player, **fixture, "minutes": 90, "points": player_id * week % 11}

    facts = [make_fact(player_id, week) for player_id in range(60) for week in range(6)]
    archive_df = table(spark, "player_archive", facts + facts[::3])
    with session_settings(spark, {TASK_ROWS_SETTING: "40"}):
        repartitioned_df = build_report(archive_df)
    repartitioned_df.explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange" in line and "player_id" in line
    ]
    assert len(shuffles) == 1 and "REPARTITION_BY_NUM" in shuffles[0]
    assert (
        to_sorted_rows(repartitioned_df)
        == to_sorted_rows(build_report(archive_df))
        != []
    )


def test_best_value_players_shuffles_by_player_once(spark, capsys):
    assert_single_shuffle_by_player(spark, capsys, players.best_value_players)


def test_team_of_the_week_shuffles_by_player_once(spark, capsys):
    assert_single_shuffle_by_player(spark, capsys, squads.team_of_the_week)


def test_scoring_breakdown_shuffles_by_player_once(spark, capsys):
    assert_single_shuffle_by_player(spark, capsys, scoring.scoring_breakdown)


@pytest.mark.parametrize(
    "competition", ["player_id DIV 12", "greatest(player_id DIV 12, 20)"]
)
def test_team_of_the_week_limits_partition_size(spark, limit_groups, competition):
    base_df = spark.range(12_000).selectExpr(
        "id DIV 2 AS player_id", "id AS fixture_id", "id % 2 AS gw"
    )
    position = F.lit(list(SQUAD_POSITION_QUOTAS))[F.col("player_id") % 4]
    derived_columns = {
        "competition": F.expr(competition),
        "points": F.col("fixture_id") % 13,
    }
    archive_df = base_df.withColumns(
        {**derived_columns, "position_code": position, "kickoff_time": F.lit(BASE_TIME)}
    )
    expected = to_sorted_rows(squads.team_of_the_week(archive_df))
    limit_groups(100)
    with session_settings(spark, {TASK_ROWS_SETTING: "500"}):
        lineups_df = squads.team_of_the_week(archive_df)
    partition_sizes = [
        size for _, size in lineups_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert to_sorted_rows(lineups_df) == expected and max(partition_sizes) <= 750
