"""Squad selection and transfer planning over the upcoming gameweeks, for every league.

The initial squad is the exact optimum over the planning horizon, with later gameweeks discounted.
Before each subsequent gameweek the plan uses its one free transfer on the affordable swap with
the largest gain, or skips it if no gain is positive. Prices are assumed to stay constant, and
every squad respects the game's per-club player limit.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from matchmart.analytics.squads import select_best_eleven, select_squad_candidates
from matchmart.models.club_squads import solve_squad_by_clubs
from matchmart.operators.skew import spread
from matchmart.runtime import materialize
from matchmart.settings import BUDGET, CLUB_LIMIT

# Per-gameweek discount on points: later forecasts are less reliable, and another transfer will be available.
DISCOUNT_FACTOR = 0.8

_PLAN_SCHEMA = pa.schema(
    {
        "league_id": pa.int64(),
        "gw": pa.int32(),
        "player_id": pa.int64(),
        "action": pa.string(),
        "bank": pa.int32(),
    }
)
_PLAN_KEY = ["league_id", "gw", "player_id"]


def _with_discounted_points(forecasts: DataFrame) -> DataFrame:
    """Add `outlook` (discounted points from each gameweek onward) and per-player `outlooks` and `gameweeks` arrays."""
    player_window = Window.partitionBy("league_id", "player_id").orderBy("gw")
    forward_window = player_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    full_window = player_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weighted = forecasts.withColumn(
        "weight", F.pow(F.lit(DISCOUNT_FACTOR), F.row_number().over(player_window))
    )
    discounted_points = F.sum(F.col("forecast_points") * F.col("weight")).over(
        forward_window
    ) / F.col("weight")
    return weighted.withColumn("outlook", discounted_points).withColumns(
        {
            "outlooks": F.collect_list("outlook").over(full_window),
            "gameweeks": F.collect_list("gw").over(full_window),
        }
    )


class PlayerPool(NamedTuple):
    """A league's players, as parallel arrays."""

    positions: np.ndarray
    clubs: np.ndarray
    prices: np.ndarray


def find_best_transfer(
    squad: list[int],
    pool: PlayerPool,
    discounted_points: np.ndarray,
    bank: int,
    club_limit: int,
) -> tuple[int, int] | None:
    """Return the (sell, buy) player indices of the feasible transfer with the largest positive gain, or None."""
    positions, clubs, prices = pool
    same_club = clubs[squad, None] == clubs
    feasible = (positions[squad, None] == positions) & (
        prices <= prices[squad, None] + bank
    )
    feasible &= same_club | (same_club.sum(axis=0) < club_limit)
    feasible[:, squad] = False
    gains = np.where(feasible, discounted_points - discounted_points[squad, None], 0)
    squad_idx, buy_idx = np.unravel_index(gains.argmax(), gains.shape)
    return (squad[squad_idx], buy_idx) if gains[squad_idx, buy_idx] > 0 else None


def _plan_league(league: pa.Table, budget: int, club_limit: int) -> pa.Table:
    league = league.sort_by("player_id")
    pool = PlayerPool(
        *(league[name].to_numpy() for name in ("position_code", "team_id", "price"))
    )
    player_ids = league["player_id"].to_numpy()
    prices = pool.prices
    discounted_points = np.array(league["outlooks"].to_pylist())
    squad = solve_squad_by_clubs(*pool, discounted_points[:, 0], budget, club_limit)
    if not squad:
        return _PLAN_SCHEMA.empty_table()
    league_id = league["league_id"][0].as_py()
    rows = []
    for gw_idx, gw in enumerate(league["gameweeks"][0].as_py()):
        actions = dict.fromkeys(squad, "keep" if gw_idx else "pick")
        transfer = (
            find_best_transfer(
                squad,
                pool,
                discounted_points[:, gw_idx],
                budget - prices[squad].sum(),
                club_limit,
            )
            if gw_idx
            else None
        )
        if transfer:
            actions.update(zip(transfer, ("sell", "buy")))
            squad = [idx for idx, action in actions.items() if action != "sell"]
        common_fields = {
            "league_id": league_id,
            "gw": gw,
            "bank": budget - prices[squad].sum(),
        }
        rows += [
            {**common_fields, "player_id": player_ids[idx], "action": action}
            for idx, action in actions.items()
        ]
    return pa.Table.from_pylist(rows, _PLAN_SCHEMA)


def plan_transfers(
    forecasts: DataFrame, budget: int = BUDGET, club_limit: int = CLUB_LIMIT
) -> DataFrame:
    """Plan transfers from `outlook.forecast_gameweeks` output: one row per league, gameweek and player held or sold.

    `action` is `pick` for the initial squad and then `keep`, `buy` or `sell`. `starter` and
    `captain` define the starting lineup, and `bank` is the remaining budget. A league with no
    affordable squad within `club_limit` produces no rows.
    """
    discounted = materialize(_with_discounted_points(forecasts))
    # Pruning is safe: any player worth buying in a gameweek is among that gameweek's candidates.
    candidates = select_squad_candidates(
        discounted, ["league_id", "gw"], "outlook", budget, club_limit
    )
    player_cols = ("league_id", "player_id", "position_code", "team_id", "price")
    pool = candidates.select(*player_cols, "outlooks", "gameweeks").distinct()

    def plan_league(league: pa.Table) -> pa.Table:
        return _plan_league(league, budget, club_limit)

    actions = (
        spread(pool, "league_id")
        .groupBy("league_id")
        .applyInArrow(plan_league, from_arrow_schema(_PLAN_SCHEMA))
    )
    plan = materialize(discounted.select(*forecasts.columns).join(actions, _PLAN_KEY))
    lineups = select_best_eleven(
        plan.where(F.col("action") != "sell"), ["league_id", "gw"], "forecast_points"
    )
    roles = lineups.select(*_PLAN_KEY, F.lit(True).alias("starter"), "captain")
    return plan.join(roles, _PLAN_KEY, "left").fillna(False, ["starter", "captain"])
