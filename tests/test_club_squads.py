"""Tests comparing the optimal squad search with the knapsack solver over all players."""

import numpy as np

from matchmart.models import club_squads


def random_player_pool(seed: int, decimals: int) -> tuple:
    rng = np.random.default_rng(seed)
    size = rng.integers(30, 120)
    positions = rng.choice(["GKP", "DEF", "DEF", "MID", "MID", "FWD"], size)
    prices = rng.integers(40, 110, size)
    return (
        positions,
        rng.integers(0, 7, size),
        prices,
        np.round(rng.normal(prices / 10, 2), decimals),
    )


def test_search_matches_knapsack_including_ties(monkeypatch):
    cases = [
        (
            *random_player_pool(seed, seed % 3),
            (700, 900, 1000, 1200)[seed % 4],
            3 if seed % 5 else 2,
        )
        for seed in range(24)
    ]
    search_results = [club_squads.solve_squad_by_clubs(*case) for case in cases]
    monkeypatch.setattr(club_squads, "_SEARCH_STEPS", 0)
    assert search_results == [club_squads.solve_squad_by_clubs(*case) for case in cases]
    assert set(map(len, search_results)) == {0, 15}


def test_unique_optimum_skips_knapsack(monkeypatch):
    monkeypatch.delattr(club_squads, "_knapsack")
    assert [
        len(club_squads.solve_squad_by_clubs(*random_player_pool(seed, 6), 1000, 3))
        for seed in range(5)
    ] == [15] * 5
