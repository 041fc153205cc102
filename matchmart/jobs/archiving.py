"""Archive the current season so its data remains available without the source documents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchmart.functions.keys import DEFAULT_SITES, Sites
from matchmart.jobs.audit import audit_documents, write_audit
from matchmart.plans.season import SeasonArchive
from matchmart.runtime import run_concurrently
from matchmart.sinks.warehouse import Target, open_warehouse
from matchmart.sources.documents import AuditedDocuments
from matchmart.sources.tables import InputFolder

UNARCHIVED_FIXTURES = "unarchived_fixtures"
UNARCHIVED_ENTRIES = "unarchived_entries"
UNARCHIVED_DOCUMENTS = "unarchived_documents"


def archive_running_season(
    spark: SparkSession,
    data_dir: str,
    target: Target = None,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Overwrite `match_archive` and `player_archive` in the season's warehouse and return the stored player rows.

    The archives in `data_dir` are neither read nor modified. Rejected fixtures, entries and documents are
    written to audit tables with the reason. Every archive query accepts the target as its data folder.
    """
    warehouse = open_warehouse(spark, target)
    documents = AuditedDocuments(InputFolder(spark, data_dir))
    season = SeasonArchive(documents, sites)
    run_concurrently(
        spark,
        [
            partial(warehouse.replace, "match_archive", season.match_archive),
            partial(warehouse.replace, "player_archive", season.player_archive),
            partial(
                write_audit, warehouse, UNARCHIVED_FIXTURES, season.rejected_fixtures
            ),
            partial(
                write_audit, warehouse, UNARCHIVED_ENTRIES, season.rejected_entries
            ),
            partial(
                audit_documents,
                warehouse,
                UNARCHIVED_DOCUMENTS,
                documents,
                strict=False,
            ),
        ],
    )
    return warehouse.read("player_archive")
