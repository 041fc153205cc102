"""Register Parquet folders as tables in Spark's session catalog. No metastore server is needed.

All tables created here are external, so dropping one does not delete its data.
"""

import logging
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from matchmart.sinks.folders import qualify_path

log = logging.getLogger(__name__)


class TableLayout(NamedTuple):
    """Storage layout: partitioned by `partitions`, with each partition hashed into `buckets` on `bucketed_by`.

    This enables partition and bucket pruning, and avoids a shuffle when joining or grouping on the bucket column.
    """

    partitions: Sequence[str] = ()
    bucketed_by: str | None = None
    buckets: int = 1

    def clauses(self) -> str:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, self.partitions))})"
            if self.partitions
            else ""
        )
        if self.bucketed_by is None:
            return partition_clause
        bucket_key = quoted(self.bucketed_by)
        return f"{partition_clause} CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {self.buckets:d} BUCKETS"


def quoted(*parts: str) -> str:
    """Return a backtick-quoted SQL identifier from one or more name parts."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def _location_clause(spark: SparkSession, path: str) -> str:
    escaped = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


def create_namespace(spark: SparkSession, namespace: str, path: str) -> None:
    """Create a namespace if it does not exist, with `path` as the default location for its tables."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)} {_location_clause(spark, path)}"
    )


def attach(
    spark: SparkSession, name: str, path: str, schema_ddl: str, layout: TableLayout
) -> None:
    """Register `path` as an external table under the already quoted `name`, unless that name exists."""
    storage_clauses = (
        f"USING parquet {layout.clauses()} {_location_clause(spark, path)}"
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) {storage_clauses}")
    if layout.partitions:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def release_table_name(spark: SparkSession, name: str) -> None:
    """Drop the table or view with the quoted `name`. A managed table is renamed instead, to preserve its files."""
    if not spark.catalog.tableExists(name):
        return
    existing = spark.catalog.getTable(name)
    if existing.tableType == "MANAGED":
        backup_name = quoted(
            *existing.namespace, f"{existing.name}_replaced_{uuid.uuid4().hex[:8]}"
        )
        log.warning("the earlier table %s is kept as %s", name, backup_name)
        spark.sql(f"ALTER TABLE {name} RENAME TO {backup_name}")
    else:
        spark.sql(f"DROP {'VIEW' if existing.tableType == 'VIEW' else 'TABLE'} {name}")
