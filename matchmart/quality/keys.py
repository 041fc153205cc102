"""Primary key and referential integrity checks for the dashboard model."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.operators.reshape import union_with_source
from matchmart.operators.skew import prepare_skew_join_lookup
from matchmart.runtime import materialize_concurrently

PRIMARY_KEYS = {
    "player_info": ["player_id"],
    "team_info": ["team_id"],
    "team_statistics": ["team_id", "gw", "opponent_id"],
    "player_statistics": ["player_id", "team_id", "gw", "opponent_id"],
}


class ForeignKey(NamedTuple):
    """A constraint that `columns` reference the primary key of `table`. Violations are reported as `problem`."""

    columns: list[str]
    table: str
    problem: str


_TEAM_FOREIGN_KEYS = [
    ForeignKey(["team_id"], "team_info", "unknown_team"),
    ForeignKey(["opponent_id"], "team_info", "unknown_opponent"),
]
FOREIGN_KEYS = {
    "team_statistics": _TEAM_FOREIGN_KEYS,
    "player_statistics": [
        *_TEAM_FOREIGN_KEYS,
        ForeignKey(["player_id"], "player_info", "unknown_player"),
        ForeignKey(PRIMARY_KEYS["team_statistics"], "team_statistics", "no_team_fact"),
    ],
}


def _find_table_violations(
    table: str, key_counts: Mapping[str, DataFrame]
) -> DataFrame:
    keys = key_counts[table]
    has_null_key = F.exists(F.array(*PRIMARY_KEYS[table]), F.isnull)
    problems = [
        F.when(has_null_key, "null_key"),
        F.when(F.col("row_count") > 1, "repeated_key"),
    ]
    for columns, referenced_table, problem in FOREIGN_KEYS.get(table, ()):
        referenced_keys = key_counts[referenced_table].toDF(*columns, problem)
        keys = keys.join(prepare_skew_join_lookup(referenced_keys), columns, "left")
        problems.append(F.when(~has_null_key & F.col(problem).isNull(), problem))
    return keys.select(
        F.explode(F.array_compact(F.array(*problems))).alias("problem"),
        *PRIMARY_KEYS[table],
        "row_count"
    )


def find_key_violations(model: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table, distinct key and violation, with the key's `row_count`. Empty for a valid model.

    Rows are aggregated by key first, so foreign key lookups run once per distinct key.
    """
    counts = (
        model[table].groupBy(*key).agg(F.count("*").alias("row_count"))
        for table, key in PRIMARY_KEYS.items()
    )
    key_counts = dict(zip(PRIMARY_KEYS, materialize_concurrently(*counts)))
    violations = union_with_source(
        {table: _find_table_violations(table, key_counts) for table in PRIMARY_KEYS},
        "table_name",
    )
    return violations.select(
        "table_name", "problem", *PRIMARY_KEYS["player_statistics"], "row_count"
    )
