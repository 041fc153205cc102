"""Write rejected input to audit tables and profile job output."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.runtime import T, run_concurrently
from matchmart.sinks.warehouse import Warehouse
from matchmart.sources.documents import AuditedDocuments

log = logging.getLogger(__name__)

MAX_ERROR_EXAMPLES = 10


class BadDocumentsError(RuntimeError):
    """Raised in strict mode when documents are missing or unusable."""


def write_audit(warehouse: Warehouse, table: str, rows: DataFrame) -> int:
    """Overwrite an audit table with rows that need manual review, even if there are none, and return the count."""
    warehouse.replace(table, rows)
    count = warehouse.read(table).count()
    if count:
        log.warning("%d rows need attention in table %s of %s", count, table, warehouse)
    return count


def audit_documents(
    warehouse: Warehouse, table: str, documents: AuditedDocuments, strict: bool
) -> None:
    """Record missing and unusable documents by URL. With `strict`, raise `BadDocumentsError` if there are any."""
    count = write_audit(warehouse, table, documents.problems())
    if strict and count:
        example_rows = warehouse.read(table).orderBy("url").take(MAX_ERROR_EXAMPLES)
        examples = ", ".join(f"{row.url} ({row.verdict})" for row in example_rows)
        raise BadDocumentsError(
            f"{count} documents are missing or unusable, all listed in {table}: {examples}"
        )


def run_audited(
    spark: SparkSession,
    writes: Sequence[Callable[[], T]],
    audits: Sequence[Callable[[], None]],
    strict: bool,
) -> list[T]:
    """Run writes and audits concurrently and return the write results. With `strict`, the audits must pass first."""
    if strict:
        run_concurrently(spark, audits)
        return run_concurrently(spark, writes)
    return run_concurrently(spark, [*writes, *audits])[: len(writes)]


def profile_table(rows: DataFrame, nulls_as: str) -> DataFrame:
    """Return one row with a table's `row_count`, `column_count` and total null count, aliased as `nulls_as`."""
    null_count = sum(F.count("*") - F.count(rows[name]) for name in rows.columns)
    column_count = F.lit(len(rows.columns)).alias("column_count")
    return rows.agg(
        F.count("*").alias("row_count"), column_count, null_count.alias(nulls_as)
    )
