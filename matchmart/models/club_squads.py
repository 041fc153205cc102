"""Exact squad optimization subject to a budget and a limit on players per club."""

from heapq import heappop, heappush

import numpy as np

from matchmart.settings import SQUAD_POSITION_QUOTAS

_POSITION_QUOTAS = np.array(list(SQUAD_POSITION_QUOTAS.values()))
_SQUAD_SIZE = sum(SQUAD_POSITION_QUOTAS.values())

# Multiples of the estimated shadow price. Each gives a valid upper bound, and the tightest is used.
_RATE_FACTORS = np.array([0, 0.35, 0.6, 0.8, 1, 1.25, 1.7, 3])
# Fall back to the knapsack solver after this many steps, when the search has cost about as much as running it.
_SEARCH_STEPS = 20_000


def _prune_dominated_players(
    position_ids: np.ndarray,
    clubs: np.ndarray,
    prices: np.ndarray,
    scores: np.ndarray,
    club_limit: int,
) -> np.ndarray:
    """Return a mask excluding players who can be replaced in any squad without raising cost or lowering score."""
    max_full_clubs = (_POSITION_QUOTAS.sum() - 1) // club_limit
    keep_mask = np.zeros(len(position_ids), bool)
    for player in np.lexsort((-scores, prices)):
        dominator_clubs = clubs[
            keep_mask
            & (position_ids == position_ids[player])
            & (scores >= scores[player])
        ]
        quota = _POSITION_QUOTAS[position_ids[player]]
        keep_mask[player] = len(set(dominator_clubs)) < quota + max_full_clubs and (
            dominator_clubs == clubs[player]
        ).sum() < min(quota, club_limit)
    return keep_mask


def _estimate_shadow_price(
    position_ids: np.ndarray, costs: np.ndarray, scores: np.ndarray, spare_budget: int
) -> float:
    """Estimate the lowest penalty per unit of cost at which the top players of all positions fit the budget."""
    shadow_prices = np.ptp(scores) * np.geomspace(1e-4, 1, 64)
    total_costs = np.zeros(len(shadow_prices))
    for position_id, quota in enumerate(_POSITION_QUOTAS):
        in_position = position_ids == position_id
        total_costs += costs[in_position][
            np.argsort(
                shadow_prices[:, None] * costs[in_position] - scores[in_position]
            )[:, :quota]
        ].sum(axis=1)
    return shadow_prices[
        min((total_costs > spare_budget).sum(), len(shadow_prices) - 1)
    ]


def _compute_completion_bounds(
    position_ids: np.ndarray,
    is_last_in_club: np.ndarray,
    gains: np.ndarray,
    club_limit: int,
) -> np.ndarray:
    """Compute the maximum `gains` available from the players after each player, ignoring the budget.

    The axes are the player, the count selected from that player's club, the count per position, and the `gains` column.
    """
    bounds = np.empty(
        (len(position_ids), club_limit + 1, *(_POSITION_QUOTAS + 1), gains.shape[1])
    )
    bounds[-1] = -np.inf
    bounds[(-1, slice(None), *_POSITION_QUOTAS)] = 0
    for player in range(len(position_ids) - 1, 0, -1):
        current_bounds = bounds[player - 1]
        leading_slices = [slice(None)] * position_ids[player]
        current_bounds[:] = bounds[player]
        with_capacity = current_bounds[(slice(-1), *leading_slices, slice(-1))]
        np.maximum(
            with_capacity,
            bounds[(player, slice(1, None), *leading_slices, slice(1, None))]
            + gains[player],
            out=with_capacity,
        )
        if is_last_in_club[player - 1]:
            current_bounds[1:] = current_bounds[0]
    return bounds


def _find_optimal_squad_members(
    position_ids: np.ndarray,
    clubs: np.ndarray,
    costs: np.ndarray,
    scores: np.ndarray,
    spare_budget: int,
    club_limit: int,
) -> list[int] | None:
    """Return the indices of players in any optimal squad, or None if inconclusive. Input must be grouped by club.

    Uses best-first branch and bound, with upper bounds from a Lagrangian relaxation of the budget. Partial
    squads are expanded in order of their bound until none can match a complete squad.
    """
    if not len(position_ids) or not np.isfinite(scores).all():
        return None
    shadow_prices = (
        _estimate_shadow_price(position_ids, costs, scores, spare_budget)
        * _RATE_FACTORS
    )
    is_last_in_club = np.append(clubs[1:] != clubs[:-1], True)
    completion_bounds = _compute_completion_bounds(
        position_ids,
        is_last_in_club,
        scores[:, None] - costs[:, None] * shadow_prices,
        club_limit,
    )
    candidates = list(
        zip(
            position_ids.tolist(),
            costs.tolist(),
            scores.tolist(),
            is_last_in_club.tolist(),
        )
    )
    tolerance = 1e-9 * (1 + np.abs(scores).max())
    lower_bound = -np.inf
    optimal_members = set()
    frontier = [
        (-np.inf, 0, (), 0, (0,) * len(_POSITION_QUOTAS), int(spare_budget), 0.0)
    ]
    for _ in range(_SEARCH_STEPS):
        if not frontier or -frontier[0][0] <= lower_bound:
            return sorted(optimal_members)
        _, player, squad, club_count, position_counts, remaining_budget, score = (
            heappop(frontier)
        )
        if len(squad) == _SQUAD_SIZE:
            lower_bound = max(lower_bound, score - tolerance)
            optimal_members.update(squad)
            continue
        position_id, cost, points, is_last = candidates[player]
        branches = [(squad, club_count, position_counts, remaining_budget, score)]
        if (
            club_count < club_limit
            and position_counts[position_id] < _POSITION_QUOTAS[position_id]
            and cost <= remaining_budget
        ):
            next_counts = (
                *position_counts[:position_id],
                position_counts[position_id] + 1,
                *position_counts[position_id + 1 :],
            )
            branches.append(
                (
                    (*squad, player),
                    club_count + 1,
                    next_counts,
                    remaining_budget - cost,
                    score + points,
                )
            )
        for squad, club_count, position_counts, remaining_budget, score in branches:
            upper_bound = score + min(
                (
                    completion_bounds[(player, club_count, *position_counts)]
                    + shadow_prices * remaining_budget
                ).tolist()
            )
            if upper_bound > lower_bound:
                heappush(
                    frontier,
                    (
                        -upper_bound,
                        player + 1,
                        squad,
                        0 if is_last else club_count,
                        position_counts,
                        remaining_budget,
                        score,
                    ),
                )
    return None


def solve_squad_by_clubs(
    positions: np.ndarray,
    clubs: np.ndarray,
    prices: np.ndarray,
    scores: np.ndarray,
    budget: int,
    club_limit: int,
) -> list[int]:
    """Return the indices of the highest-scoring full squad within the budget and club limit; empty if infeasible.

    Branch and bound usually finds a unique optimum. The knapsack solver breaks ties between optimal squads,
    and runs on all candidates if the search is inconclusive.
    """
    position_ids = np.array(
        [list(SQUAD_POSITION_QUOTAS).index(position) for position in positions]
    )
    if len(set(position_ids)) < len(_POSITION_QUOTAS):
        return []
    min_prices = np.array(
        [
            prices[position_ids == position_id].min()
            for position_id in range(len(_POSITION_QUOTAS))
        ]
    )
    spare_budget = budget - min_prices @ _POSITION_QUOTAS
    extra = prices - min_prices[position_ids]
    if spare_budget < 0:
        return []
    candidate_mask = _prune_dominated_players(
        position_ids, clubs, prices, scores, club_limit
    ) & (extra <= spare_budget)
    order = np.flatnonzero(candidate_mask)[
        np.argsort(clubs[candidate_mask], kind="stable")
    ]
    optimal_members = _find_optimal_squad_members(
        position_ids[order],
        clubs[order],
        extra[order],
        scores[order],
        spare_budget,
        club_limit,
    )
    if optimal_members is not None:
        if len(optimal_members) <= _SQUAD_SIZE:
            return list(order[optimal_members[::-1]])
        candidate_mask = np.isin(np.arange(len(position_ids)), order[optimal_members])
    return _knapsack(
        candidate_mask, position_ids, clubs, extra, scores, spare_budget, club_limit
    )


def _knapsack(
    candidate_mask: np.ndarray,
    position_ids: np.ndarray,
    clubs: np.ndarray,
    extra: np.ndarray,
    scores: np.ndarray,
    spare_budget: int,
    club_limit: int,
) -> list[int]:
    """Select the optimal squad from `candidate_mask` by dynamic programming, one club at a time.

    The state is the count selected from the current club, the count per position, and the total cost
    above each position's minimum price.
    """
    best_scores = np.full(
        (club_limit + 1, *(_POSITION_QUOTAS + 1), spare_budget + 1), -np.inf
    )
    best_scores[(0,) * (best_scores.ndim - 1)] = 0
    backpointers = []
    for club in np.unique(clubs[candidate_mask]):
        decisions = []
        for player in np.flatnonzero(candidate_mask & (clubs == club)):
            state_delta = np.array(
                [
                    1,
                    *(np.arange(len(_POSITION_QUOTAS)) == position_ids[player]),
                    extra[player],
                ]
            )
            with_player = (
                best_scores[tuple(map(slice, best_scores.shape - state_delta))]
                + scores[player]
            )
            without_player = best_scores[
                tuple(slice(start, None) for start in state_delta)
            ]
            decisions.append(
                (
                    player,
                    state_delta,
                    np.packbits(with_player > without_player, axis=-1),
                )
            )
            np.maximum(without_player, with_player, out=without_player)
        backpointers.append((decisions, best_scores.argmax(axis=0).astype(np.int8)))
        best_scores[0], best_scores[1:] = best_scores.max(axis=0), -np.inf

    squad = []
    state = np.array([0, *_POSITION_QUOTAS, spare_budget])
    if best_scores[tuple(state)] == -np.inf:
        return []
    for decisions, club_counts in reversed(backpointers):
        state[0] = club_counts[tuple(state[1:])]
        for player, state_delta, improved in reversed(decisions):
            previous_state = state - state_delta
            if (
                previous_state.min() >= 0
                and np.unpackbits(improved[tuple(previous_state[:-1])])[
                    previous_state[-1]
                ]
            ):
                squad.append(player)
                state = previous_state
    return squad
