"""Attack and defence ratings from expected goals, adjusted for opponents and home advantage.

A team's attack rating is its xG divided by the xG of an average team against the same defences;
the defence rating is analogous. Each depends on the other, so they are updated alternately until
convergence. Normal-sized leagues are solved in one task each, oversized ones with distributed joins.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.analytics.archive import unpivot_team_matches, filter_valid_xg
from matchmart.operators.skew import broadcast_if_small, split_oversized_groups, spread
from matchmart.runtime import materialize_as_table, materialize_concurrently

# Prior: every team starts with this many expected goals at exactly average strength.
PRIOR_GOALS = 5.0
TOLERANCE = 1e-10
MAX_IN_TASK_ITERATIONS = 1_000_000
MAX_JOIN_ITERATIONS = 2_000

# Over-relaxation exponent and the cap on the resulting factor. Cuts the iteration count by two thirds.
_OVERSHOOT, _MAX_OVERSHOOT = 0.4, 1.5

_TEAM_KEY = ["league_id", "team_id"]
_MATCH_COLUMNS = ("home_id", "away_id", "home_xg", "away_xg")
_RATINGS_SCHEMA = (
    "league_id bigint, team_id bigint, matches bigint, attack double, defence double"
)


def _rate_league(league: pa.Table) -> pa.Table:
    league, league_id = league.sort_by("fixture_id"), league["league_id"][0].as_py()
    home_id, away_id, home_xg, away_xg = (
        league[name].to_numpy() for name in _MATCH_COLUMNS
    )
    team_ids, attacker_idx = np.unique(
        np.concatenate([home_id, away_id]), return_inverse=True
    )
    defender_idx = np.roll(attacker_idx, len(league))
    xg = np.concatenate([home_xg, away_xg])
    baseline = np.repeat([home_xg.mean(), away_xg.mean()], len(league))
    xg_for = PRIOR_GOALS + np.bincount(attacker_idx, xg)
    xg_against = PRIOR_GOALS + np.bincount(defender_idx, xg)

    defence = np.ones(len(team_ids))
    for _ in range(MAX_IN_TASK_ITERATIONS):
        attack = xg_for / (
            PRIOR_GOALS + np.bincount(attacker_idx, baseline * defence[defender_idx])
        )
        new_defence = xg_against / (
            PRIOR_GOALS + np.bincount(defender_idx, baseline * attack[attacker_idx])
        )
        # Attack and defence ratings have equal sums at the solution; rescaling towards that prevents slow drift.
        new_defence *= np.sqrt(attack.sum() / new_defence.sum())
        defence, max_change = new_defence, np.abs(new_defence / defence - 1).max()
        if not max_change > TOLERANCE:
            columns = [
                np.full(len(team_ids), league_id),
                team_ids,
                np.bincount(attacker_idx),
                attack,
                defence,
            ]
            return pa.table(columns, [*_TEAM_KEY, "matches", "attack", "defence"])
    raise ArithmeticError(
        f"the ratings of league {league_id} did not settle in {MAX_IN_TASK_ITERATIONS} passes"
    )


def _update_rating(
    ratings: DataFrame,
    matchups: DataFrame,
    rating_col: str,
    opponent_col: str,
    xg_col: str,
    baseline_col: str,
) -> DataFrame:
    """Recompute `rating_col` from the opponents' `opponent_col`, tracking the largest relative change in `moved`."""
    opponents = ratings.select(
        "league_id", F.col("team_id").alias("opponent_id"), opponent_col
    )
    expected = F.sum(F.col(baseline_col) * F.col(opponent_col)).alias("expected")
    teams = ratings.join(
        matchups.join(opponents, ["league_id", "opponent_id"])
        .groupBy(*_TEAM_KEY)
        .agg(expected),
        _TEAM_KEY,
    )
    ratio = (
        (PRIOR_GOALS + F.col(xg_col))
        / (PRIOR_GOALS + F.col("expected"))
        / F.col(rating_col)
    )
    new_rating = (
        F.col(rating_col) * ratio * F.least(ratio**_OVERSHOOT, F.lit(_MAX_OVERSHOOT))
    )
    return teams.withColumns(
        {rating_col: new_rating, "moved": F.greatest("moved", F.abs(ratio - 1))}
    ).drop("expected")


def _rate_by_joins(matches: DataFrame) -> DataFrame:
    means = matches.groupBy("league_id").agg(
        F.avg("home_xg").alias("home_mean"), F.avg("away_xg").alias("away_mean")
    )
    with_means = matches.join(broadcast_if_small(means, means.count()), "league_id")
    team_matches = unpivot_team_matches(
        with_means, "league_id", mean=("own_baseline", "opposing_baseline")
    )
    baseline_sums = (
        F.sum(name).alias(name) for name in ("own_baseline", "opposing_baseline")
    )
    matchups, team_totals = materialize_concurrently(
        team_matches.groupBy(*_TEAM_KEY, "opponent_id").agg(*baseline_sums),
        team_matches.groupBy(*_TEAM_KEY).agg(
            F.count("*").alias("matches"),
            F.sum("xgf").alias("xgf"),
            F.sum("xga").alias("xga"),
        ),
    )
    ratings = team_totals.withColumns({"attack": F.lit(1.0), "defence": F.lit(1.0)})
    for _ in range(MAX_JOIN_ITERATIONS):
        ratings = _update_rating(
            ratings.withColumn("moved", F.lit(0.0)),
            matchups,
            "attack",
            "defence",
            "xgf",
            "own_baseline",
        )
        ratings = materialize_as_table(
            _update_rating(
                ratings, matchups, "defence", "attack", "xga", "opposing_baseline"
            )
        )
        if ratings.where(F.col("moved") > TOLERANCE).isEmpty():
            return ratings.select(*_TEAM_KEY, "matches", "attack", "defence")
    raise ArithmeticError(
        f"the ratings of the largest leagues did not settle in {MAX_JOIN_ITERATIONS} passes"
    )


def team_strength_ratings(match_archive: DataFrame) -> DataFrame:
    """Compute each team's `attack` and `defence` ratings. The league average is 1; a lower defence is better."""
    normal, oversized, _ = split_oversized_groups(
        filter_valid_xg(match_archive), ["league_id"]
    )
    by_league = spread(
        normal.select("league_id", "fixture_id", *_MATCH_COLUMNS), "league_id"
    ).groupBy("league_id")
    ratings = by_league.applyInArrow(_rate_league, _RATINGS_SCHEMA)
    return (
        ratings if oversized is None else ratings.unionByName(_rate_by_joins(oversized))
    )
