"""Reshaping operations that require no shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def both_sides(
    matches: DataFrame, keep_cols: Sequence[str], **column_pairs: tuple[str, str]
) -> DataFrame:
    """Unpivot each match into a home row and an away row, identified by `side`.

    Each keyword is the suffix of a `home_`/`away_` column pair, and its value gives the output names for
    the team and its opponent: `xg=("xgf", "xga")` reads `home_xg` and `away_xg`.
    """

    def build_side(side: str, opponent: str) -> Column:
        fields = [F.lit(side).alias("side")]
        for suffix, (team_alias, opponent_alias) in column_pairs.items():
            fields.append(F.col(f"{side}_{suffix}").alias(team_alias))
            fields.append(F.col(f"{opponent}_{suffix}").alias(opponent_alias))
        return F.struct(*fields)

    return matches.select(
        *keep_cols,
        F.inline(F.array(build_side("home", "away"), build_side("away", "home"))),
    )


def union_with_source(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union tables by column name, recording each row's source in `source_col`. Missing columns are null."""
    labelled = (
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate `expr` exactly once per row.

    Catalyst inlines a projected expression into every filter pushed down through the projection, which
    would parse a document several times. It never pushes such a filter below the generator used here.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
