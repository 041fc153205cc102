"""Partial upsert: insert new keys, update a subset of columns for existing keys, and never delete."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UpsertSpec:
    """A table's columns, its unique `key`, and its insert-only (`kept`) columns."""

    columns: Sequence[str]
    key: str
    kept: Sequence[str]

    @property
    def updated(self) -> list[str]:
        """The columns that an incoming row overwrites, even with nulls."""
        return [
            name for name in self.columns if name != self.key and name not in self.kept
        ]

    def collapse(self, incoming: DataFrame, order: Sequence[Column | str]) -> DataFrame:
        """Deduplicate to one row per key, equivalent to applying all the rows in `order`.

        Insert-only columns come from a key's first row and the rest from its last. Rows with
        a null key are dropped. Repeated keys are partially aggregated before the shuffle.
        """
        sort_key = F.struct(*order)
        first_and_last = (
            incoming.where(F.col(self.key).isNotNull())
            .groupBy(self.key)
            .agg(
                F.min_by(F.struct(*self.kept), sort_key).alias("_first"),
                F.max_by(F.struct(*self.updated), sort_key).alias("_last"),
            )
        )
        return first_and_last.select(self.key, "_first.*", "_last.*").select(
            *self.columns
        )

    def merge(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        """Return `target` with `changes` upserted. `changes` must have one row per key (see `collapse`)."""
        old = target.select(self.key, F.struct(*self.kept, *self.updated).alias("_old"))
        new = changes.select(
            self.key, F.struct(*self.kept, *self.updated).alias("_new")
        )
        # Coalesce whole rows rather than individual columns, so that nulls can overwrite values and be preserved.
        earliest = F.coalesce("_old", "_new")
        latest = F.coalesce("_new", "_old")
        merged_cols = {name: earliest[name] for name in self.kept} | {
            name: latest[name] for name in self.updated
        }
        return (
            old.join(new, self.key, "full")
            .withColumns(merged_cols)
            .select(*self.columns)
        )
