"""Tests for dashboard tables on small, skewed archives with many nulls, ties and duplicates."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, product

import pytest

from matchmart.analytics import fixtures, queries, squads
from matchmart.settings import SQUAD_POSITION_QUOTAS
from tests.building import (
    make_player_fact,
    random_facts,
    random_matches,
    read_rows,
    table,
    write_input_folder,
)
from tests.comparing import assert_matches_sql, to_sorted_rows


@pytest.fixture(scope="module")
def archives(tmp_path_factory):
    matches = random_matches(120)
    data_dir = tmp_path_factory.mktemp("archives")
    return write_input_folder(
        data_dir,
        match_archive=matches,
        fixture_list=matches,
        player_archive=random_facts(),
    )


def test_teammate_correlation_counts_oversized_lineup_toward_min_matches(
    spark, tmp_path
):
    def make_appearances(player_ids, fixture_ids) -> list[dict]:
        keys = product(player_ids, fixture_ids)
        return [
            make_player_fact(player, fixture, minutes=90, points=player * fixture % 7)
            for player, fixture in keys
        ]

    # Players 1 and 2 reach five shared matches only if the oversized lineup counts; 3 and 4 stay one short.
    rows = (
        make_appearances([1, 2], range(4))
        + make_appearances([3, 4], range(4, 7))
        + make_appearances(range(1, 60), [50])
    )
    data_dir = write_input_folder(tmp_path, player_archive=rows)
    pairs_df = queries.teammate_correlation(spark, data_dir)
    assert to_sorted_rows(pairs_df, "player_a", "player_b", "matches") == [(1, 2, 5)]
    assert_matches_sql(pairs_df, "teammate_correlation", data_dir)


def test_matches_per_day_excludes_end_date_and_handles_empty_range(spark):
    first, second, third = (date(2022, 8, day) for day in (5, 6, 7))
    fixtures_df = table(
        spark,
        "fixture_list",
        [dict(league_id=1, match_date=day) for day in (first, first, third, None)],
    )
    assert to_sorted_rows(fixtures.matches_per_day(fixtures_df, first, third)) == [
        (1, first, 2),
        (1, second, 0),
    ]
    assert fixtures.matches_per_day(fixtures_df, first, first).isEmpty()
    assert fixtures.matches_per_day(fixtures_df, third, first).isEmpty()


def test_best_squad_matches_brute_force(spark):
    rng, rows, best_points = random.Random(2), [], {}
    prices_by_league = {
        1: [40, 55, 70, 95],
        2: [60, 66, 67, 72],
        3: [50],
        4: [67],
        5: [0, 1, 45, 60, 900, 2000],
    }
    prices_by_league |= dict.fromkeys(range(6, 10), [40, 45, 55, 70, 110])
    for league, prices in prices_by_league.items():
        position_combos = []
        for position, quota in SQUAD_POSITION_QUOTAS.items():
            for _ in range(quota + 2):
                fields = dict(
                    position_code=position,
                    price=rng.choice(prices),
                    points=rng.randint(-20, 99),
                )
                rows.append(make_player_fact(len(rows), 1, league_id=league, **fields))
            position_combos.append(
                combinations([row for row in rows[-quota - 2 :] if row["price"]], quota)
            )
        for candidate in product(*position_combos):
            price, points = (
                sum(row[name] for combo in candidate for row in combo)
                for name in ("price", "points")
            )
            if price <= 1000:
                best_points[league] = max(points, best_points.get(league, points))

    repriced = [
        {
            **make_player_fact(row["player_id"], 2, league_id=row["league_id"]),
            "price": 1,
        }
        for row in rows
    ]
    actual = to_sorted_rows(
        squads.best_squad_in_budget(
            table(spark, "player_archive", rows + rows[:9] + repriced)
        )
    )
    assert {league: points for league, points, *_ in actual} == best_points and len(
        best_points
    ) >= 3
    for _, points, price, player_ids in actual:
        squad = [rows[player_id] for player_id in player_ids]
        assert player_ids == sorted(set(player_ids))
        assert Counter(row["position_code"] for row in squad) == SQUAD_POSITION_QUOTAS
        assert sum(row["points"] for row in squad) == points
        assert sum(row["price"] for row in squad) == price <= 1000


def read_appearances(data_dir: str) -> list[dict]:
    deduplicated = {
        (row["player_id"], row["fixture_id"]): row
        for row in read_rows(data_dir, "player_archive")
    }
    return [row for row in deduplicated.values() if (row["minutes"] or 0) > 0]


@pytest.mark.parametrize("folder", ["sample", "archives"])
def test_approximate_quantiles_are_within_one_percent_rank_error(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for row in read_appearances(data_dir):
        if row["ict_index"] is not None:
            groups[row["competition"], row["position_code"]].append(row["ict_index"])
    actual = to_sorted_rows(queries.approx_position_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        group: len(values) for group, values in groups.items()
    }
    for competition, position, count, *quantiles in actual:
        ranked = list(enumerate(sorted(groups[competition, position]), 1))
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in [
                value
                for rank, value in ranked
                if abs(rank - probability * count) <= 0.01 * count + 1
            ]


@pytest.mark.parametrize("folder", ["sample", "archives"])
def test_approximate_player_counts_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    players_by_group = defaultdict(set)
    for row in read_appearances(data_dir):
        for group in product(
            [row["competition"], None],
            [row["kickoff_time"].date().replace(day=1), None],
        ):
            players_by_group[group].add(row["player_id"])
    actual = to_sorted_rows(queries.approx_distinct_players(spark, data_dir))
    assert Counter(row[:2] for row in actual) == Counter(list(players_by_group))
    for competition, month, estimate in actual:
        assert estimate == pytest.approx(
            len(players_by_group[competition, month]), rel=0.05, abs=2
        )
