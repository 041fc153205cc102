"""Column expressions for scores, league points and clean sheets."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchmart.functions.parsing import to_integer

_SCORE = r"^ *(\d+) *[-–] *(\d+) *\z"


def split_score(score: Column) -> tuple[Column, Column]:
    """Parse a score such as `2–1` or `12 - 0` into home and away goals. Both are null for invalid input."""
    home, away = (
        to_integer(F.regexp_extract(score, _SCORE, group)) for group in (1, 2)
    )
    return F.when(away.isNotNull(), home), F.when(home.isNotNull(), away)


def clean_sheet_probability(xg_against: Column) -> Column:
    """Return the Poisson probability of conceding no goals, given the opponent's expected goals."""
    return F.exp(-xg_against)


def league_points(scored: Column, conceded: Column) -> Column:
    """Return 3 points for a win, 1 for a draw and 0 otherwise."""
    return F.when(scored > conceded, 3).when(scored == conceded, 1).otherwise(0)


def lookup_by_position(
    values_by_position: Mapping[str, int], default: int | None = None
) -> Column:
    """Look up the value for each row's `position_code`, falling back to `default`."""
    result = F.lit(default)
    for position, value in values_by_position.items():
        result = F.when(F.col("position_code") == position, value).otherwise(result)
    return result
