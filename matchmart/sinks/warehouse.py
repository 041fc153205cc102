"""The warehouse interface for replacing and upserting tables, and its Parquet implementation."""

import hashlib
import json
import logging
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from matchmart.operators.upsert import UpsertSpec
from matchmart.runtime import new_scratch_folder
from matchmart.sinks import catalog
from matchmart.sinks.catalog import TableLayout
from matchmart.sinks.folders import (
    list_entry_names,
    is_write_complete,
    writer_with_success_marker,
    list_numbered_folders,
    read_text_file,
    write_text_file,
)

log = logging.getLogger(__name__)

_LAYOUT_FILE = "_layout.json"


class Warehouse(Protocol):
    """Interface for a job's output target, implemented by `ParquetWarehouse` and `DatabaseWarehouse`."""

    def exists(self, table: str) -> bool:
        """Return whether the table has been written."""

    def read(self, table: str) -> DataFrame:
        """Read the table's current rows."""

    def snapshot(self, table: str) -> DataFrame:
        """Return a snapshot of the table that is unaffected by a later replace or upsert."""

    def replace(
        self, table: str, df: DataFrame, spec: UpsertSpec | None = None
    ) -> None:
        """Overwrite the table's data and schema with `df`. Pass `spec` if upserts will follow."""

    def append(self, table: str, df: DataFrame) -> None:
        """Append `df` to an existing table that is never upserted. An interrupted append may leave partial data."""

    def upsert(self, table: str, changes: DataFrame, spec: UpsertSpec) -> None:
        """Atomically merge `changes`, which must have one row per key, into an existing table."""


@dataclass(frozen=True)
class ParquetWarehouse:
    """A warehouse of versioned Parquet tables, stored as `<root>/<table>/v<number>`.

    A replace or upsert rewrites the whole table as a new version, which becomes visible once committed. An
    interrupted write thus leaves the old version intact, a table can be rewritten from itself, and any Parquet
    reader can open a version. Old versions are never deleted here. Each table supports one writer at a time.
    """

    spark: SparkSession = field(repr=False)
    root: str

    def versions(self, table: str) -> dict[int, str]:
        """Return the paths of all versions, including uncommitted ones, newest first."""
        return list_numbered_folders(self.spark, f"{self.root}/{table}", "v")

    def location(self, table: str) -> str:
        """Return the path of the latest committed version. All other versions can be expired."""
        for path in self.versions(table).values():
            if is_write_complete(self.spark, path):
                return path
        raise FileNotFoundError(f"no table {table} in {self.root}")

    def exists(self, table: str) -> bool:
        """Return whether the table has a committed version."""
        return any(
            is_write_complete(self.spark, path)
            for path in self.versions(table).values()
        )

    def read(self, table: str) -> DataFrame:
        """Read the current version. Later versions do not affect the returned DataFrame."""
        path = self.location(table)
        if name := self._arranged_name(path):
            return self.spark.table(name)
        if list_entry_names(self.spark, path, "*=*"):
            raise ValueError(
                f"{path} has partitions but no {_LAYOUT_FILE}, so it may hold only part of the table"
            )
        return self.spark.read.parquet(path)

    snapshot = read

    def replace(
        self, table: str, df: DataFrame, spec: UpsertSpec | None = None
    ) -> None:
        """Write `df` as the next version."""
        writer_with_success_marker(df).parquet(self._next_version(table))

    def arrange(self, table: str, df: DataFrame, layout: TableLayout) -> None:
        """Replace the table using `layout`, which later reads and appends reuse. Partition columns are placed last."""
        path = self._next_version(table)
        metadata = {"columns": df.schema.toNullable().toDDL(), **layout._asdict()}
        write_text_file(self.spark, f"{path}/{_LAYOUT_FILE}", json.dumps(metadata))
        self._add(df, path)

    def append(self, table: str, df: DataFrame) -> None:
        """Append `df` to the current version."""
        self._add(df, self.location(table))

    def upsert(self, table: str, changes: DataFrame, spec: UpsertSpec) -> None:
        """Merge `changes` into the table and write the result as the next version."""
        self.replace(table, spec.merge(self.read(table), changes), spec)

    def _next_version(self, table: str) -> str:
        return f"{self.root}/{table}/v{max(self.versions(table), default=0) + 1:06d}"

    def _definition(self, path: str) -> tuple[str, TableLayout] | None:
        """Return the schema DDL and layout of a version written by `arrange`, or None for any other version."""
        metadata = json.loads(
            read_text_file(self.spark, f"{path}/{_LAYOUT_FILE}") or "null"
        )
        return metadata and (metadata.pop("columns"), TableLayout(**metadata))

    def _arranged_name(self, path: str) -> str | None:
        """Register a version in the catalog and return its table name, or None if it has no layout.

        Spark reads bucketing metadata only from the catalog, which may not outlive the session,
        so versions are registered on use.
        """
        if not (definition := self._definition(path)):
            return None
        digest = hashlib.sha256(f"{path} {definition}".encode()).hexdigest()
        name = catalog.quoted("default", f"matchmart_{digest[:32]}")
        catalog.attach(self.spark, name, path, *definition)
        return name

    def _add(self, df: DataFrame, path: str) -> None:
        if name := self._arranged_name(path):
            writer_with_success_marker(
                df.select(*self.spark.table(name).columns)
            ).insertInto(name)
        else:
            writer_with_success_marker(df).mode("append").parquet(path)


@dataclass(frozen=True)
class PublishedWarehouse(ParquetWarehouse):
    """A Parquet warehouse that exposes each table to SQL as `<namespace>.<table>` after every write."""

    namespace: str

    def replace(
        self, table: str, df: DataFrame, spec: UpsertSpec | None = None
    ) -> None:
        """Write the next version and publish it."""
        super().replace(table, df, spec)
        self.publish(table)

    def arrange(self, table: str, df: DataFrame, layout: TableLayout) -> None:
        """Write the next version using `layout` and publish it."""
        super().arrange(table, df, layout)
        self.publish(table)

    def append(self, table: str, df: DataFrame) -> None:
        """Append `df` and republish the table so the catalog picks up the new files."""
        super().append(table, df)
        self.publish(table)

    def publish(self, table: str) -> None:
        """Register the current version under the table's name, replacing any existing entry regardless of schema."""
        name = catalog.quoted(self.namespace, table)
        path = self.location(table)
        definition = self._definition(path) or (
            self.read(table).schema.toDDL(),
            TableLayout(),
        )
        catalog.create_namespace(
            self.spark, self.namespace, f"{self.root}/{self.namespace}.db"
        )
        catalog.release_table_name(self.spark, name)
        catalog.attach(self.spark, name, path, *definition)


Target = Warehouse | str | None


def open_warehouse(spark: SparkSession, target: Target) -> Warehouse:
    """Return `target` if it is a warehouse, else a Parquet warehouse at that path (a new scratch folder if None)."""
    if target is None:
        target = new_scratch_folder(spark, "warehouse")
        log.info("no target was named, so tables go to %s", target)
    return ParquetWarehouse(spark, target) if isinstance(target, str) else target
