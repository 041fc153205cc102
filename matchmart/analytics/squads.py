"""Lineup and squad selection under the fantasy game's rules."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from matchmart.analytics.archive import KICKOFF_ORDER, distinct_facts
from matchmart.functions.aggregates import total
from matchmart.functions.football import lookup_by_position
from matchmart.operators.selection import top_n_per_group
from matchmart.operators.skew import split_oversized_groups, spread
from matchmart.settings import (
    BUDGET,
    MIN_STARTERS,
    MAX_STARTERS,
    SQUAD_POSITION_QUOTAS,
    NUM_STARTERS,
)

_SQUAD_SCHEMA = pa.schema(
    {
        "league_id": pa.int64(),
        "total_points": pa.int64(),
        "total_price": pa.int64(),
        "player_ids": pa.list_(pa.int64()),
    }
)


def select_best_eleven(
    players: DataFrame, keys: Sequence[str], score_column: str
) -> DataFrame:
    """Select the valid starting eleven with the highest total `score_column` per key; its top player is `captain`.

    Each position's minimum is filled first, then the remaining slots go to the best remaining players. Slots
    that cannot be filled stay empty. After the per-position limit, each group has at most fourteen rows.
    """
    order_by = [F.desc(score_column), "player_id"]
    eligible = players.where(F.col("position_code").isin(*MAX_STARTERS))
    ranked = top_n_per_group(
        eligible,
        [*keys, "position_code"],
        order_by,
        max(MAX_STARTERS.values()),
        "_depth",
    )
    candidates = ranked.where(F.col("_depth") <= lookup_by_position(MAX_STARTERS))

    window = Window.partitionBy(*keys).orderBy(*order_by)
    is_optional = F.col("_depth") > lookup_by_position(MIN_STARTERS)
    is_selected = ~is_optional | (
        F.count_if(is_optional).over(window)
        <= NUM_STARTERS - sum(MIN_STARTERS.values())
    )
    lineup = candidates.withColumn("_picked", is_selected).where("_picked")
    return lineup.select(
        *players.columns, (F.row_number().over(window) == 1).alias("captain")
    )


def team_of_the_week(player_archive: DataFrame) -> DataFrame:
    """Select the highest-scoring valid starting eleven per competition and gameweek.

    Non-skewed gameweeks have too few players per task for map-side pruning, so they are repartitioned with
    the partition count scaled to the row count. Skewed gameweeks are first pruned to the top players per task.
    """
    facts = distinct_facts(
        player_archive, "competition", "gw", "kickoff_time", "position_code", "points"
    )
    gameweek_totals = facts.groupBy("competition", "gw", "player_id").agg(
        F.max_by("position_code", F.struct(*KICKOFF_ORDER)).alias("position_code"),
        total("points").alias("points"),
    )
    keys = ["competition", "gw"]
    non_skewed, skewed, _ = split_oversized_groups(
        gameweek_totals, keys, sized_by=player_archive, dealt=True
    )
    lineups = select_best_eleven(non_skewed, keys, "points")
    return (
        lineups
        if skewed is None
        else lineups.unionByName(select_best_eleven(skewed, keys, "points"))
    )


def select_squad_candidates(
    players: DataFrame,
    keys: Sequence[str],
    score_column: str,
    budget: int,
    club_limit: int | None = None,
) -> DataFrame:
    """Prune players to a bounded candidate set per key that still contains an optimal squad.

    For each position and price, only the top players up to the position's quota are needed, which leaves at
    most fifteen rows per price within the budget. With a `club_limit`, each `team_id` contributes at most that
    many per position and price, and fourteen extra are kept because clubs at the limit can exclude up to fourteen.
    """
    eligible = players.where(
        F.col("position_code").isin(*SQUAD_POSITION_QUOTAS)
        & F.col("price").between(1, budget)
    )
    group_keys = [*keys, "position_code", "price"]
    order_by = [F.desc(score_column), "player_id"]
    max_excluded = 0
    if club_limit:
        eligible = top_n_per_group(
            eligible, [*group_keys, "team_id"], order_by, club_limit, "_depth"
        )
        max_excluded = sum(SQUAD_POSITION_QUOTAS.values()) - 1
    ranked = top_n_per_group(
        eligible,
        group_keys,
        order_by,
        max(SQUAD_POSITION_QUOTAS.values()) + max_excluded,
        "_depth",
    )
    return ranked.where(
        F.col("_depth") <= lookup_by_position(SQUAD_POSITION_QUOTAS) + max_excluded
    ).drop("_depth")


def solve_squad(
    positions: np.ndarray, prices: np.ndarray, scores: np.ndarray, budget: int
) -> list[int]:
    """Return the player indices of the highest-scoring full squad within `budget`, or an empty list if infeasible.

    Solves a knapsack problem with exact position quotas by dynamic programming, one position at a time.
    `best_scores[n, b]` is the maximum score for the first `n` squad slots at a cost of at most `b`.
    """
    squad_size = sum(SQUAD_POSITION_QUOTAS.values())
    best_scores = np.full((squad_size + 1, budget + 1), -np.inf)
    best_scores[0] = 0
    decisions, first_slot = [], 0
    for position, quota in SQUAD_POSITION_QUOTAS.items():
        for player_index in np.flatnonzero(
            (positions == position) & (prices <= budget)
        ):
            price = prices[player_index]
            with_player = (
                best_scores[first_slot : first_slot + quota, : budget + 1 - price]
                + scores[player_index]
            )
            without_player = best_scores[
                first_slot + 1 : first_slot + quota + 1, price:
            ]
            decisions.append((player_index, first_slot, with_player > without_player))
            np.maximum(without_player, with_player, out=without_player)
        first_slot += quota
    if best_scores[squad_size, budget] == -np.inf:
        return []

    squad, remaining_budget = [], budget
    for player_index, first_slot, improved in reversed(decisions):
        slot = squad_size - len(squad) - 1 - first_slot
        budget_after_pick = remaining_budget - prices[player_index]
        if (
            0 <= slot < len(improved)
            and budget_after_pick >= 0
            and improved[slot, budget_after_pick]
        ):
            squad.append(player_index)
            remaining_budget = budget_after_pick
    return squad


def best_squad_in_budget(player_archive: DataFrame, budget: int = BUDGET) -> DataFrame:
    """Select a squad per league that maximizes season points within `budget` at opening prices."""
    facts = distinct_facts(
        player_archive, "league_id", "kickoff_time", "position_code", "price", "points"
    )
    opening_attributes = F.min_by(
        F.struct("position_code", "price"), F.struct(*KICKOFF_ORDER)
    )
    season_totals = facts.groupBy("league_id", "player_id").agg(
        total("points").alias("points"), opening_attributes.alias("opening")
    )
    players = season_totals.select("league_id", "player_id", "points", "opening.*")

    def solve_league(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("player_id")
        player_ids, prices, points = (
            candidates[name].to_numpy() for name in ("player_id", "price", "points")
        )
        squad = solve_squad(
            candidates["position_code"].to_numpy(), prices, points, budget
        )
        if not squad:
            return _SQUAD_SCHEMA.empty_table()
        row = (
            candidates["league_id"][0].as_py(),
            points[squad].sum(),
            prices[squad].sum(),
            np.sort(player_ids[squad]),
        )
        return pa.table([[value] for value in row], schema=_SQUAD_SCHEMA)

    by_league = spread(
        select_squad_candidates(players, ["league_id"], "points", budget), "league_id"
    ).groupBy("league_id")
    return by_league.applyInArrow(solve_league, from_arrow_schema(_SQUAD_SCHEMA))
