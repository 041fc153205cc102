"""Data quality reports over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.jobs.audit import write_audit
from matchmart.operators.skew import get_task_count
from matchmart.plans.dimensions import extract_api_players
from matchmart.plans.marts import StarSchema
from matchmart.plans.queries import (
    appearance_log,
    audit_unmapped_players,
    match_list,
    player_gameweeks,
)
from matchmart.plans.season import infer_api_fixtures
from matchmart.quality import changes, crosswalks, documents, keys, reconciliation
from matchmart.sinks.warehouse import Target, open_warehouse
from matchmart.sources.documents import AuditedDocuments
from matchmart.sources.game_api import extract_history_rows_with_context
from matchmart.sources.queries import parsed_log, report_player_rows, schedule_rows
from matchmart.sources.responses import FILE_BYTES_PER_ROW, is_usable
from matchmart.sources.tables import InputFolder, read_table, table_bytes

QUARANTINE_TABLE = "quarantined_documents"


def missing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reports and player documents that jobs need but that were never fetched successfully."""
    return documents.find_missing_documents(InputFolder(spark, data_dir))


def player_document_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the team match days since each player's current document was fetched."""
    player_log = read_table(spark, data_dir, "player_docs")
    api_players = extract_api_players(parsed_log(spark, data_dir, "snapshot_docs"))
    players = api_players.withColumnsRenamed({"id": "player_id", "team": "team_id"})
    return documents.check_player_document_freshness(
        players, match_list(spark, data_dir), player_log
    )


def document_validation(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Validate every current document and quarantine the unusable ones with their body."""
    validated = documents.validate_documents(InputFolder(spark, data_dir))
    write_audit(
        open_warehouse(spark, target), QUARANTINE_TABLE, validated.where(~is_usable())
    )
    return validated.drop("body")


def check_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key violations in the dashboard model that would double count rows or drop them from joins."""
    return keys.find_key_violations(
        StarSchema(AuditedDocuments(InputFolder(spark, data_dir))).published_tables()
    )


def unmapped_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team names that cause played matches to be dropped, get null ids or be duplicated."""
    return crosswalks.find_unmapped_teams(
        schedule_rows(spark, data_dir), read_table(spark, data_dir, "team_map")
    )


def suggest_team_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an API team for each name the team crosswalk cannot resolve, matching on opponents and dates."""
    fixtures = infer_api_fixtures(
        extract_history_rows_with_context(parsed_log(spark, data_dir, "player_docs"))
    )
    team_map = read_table(spark, data_dir, "team_map")
    return crosswalks.suggest_team_mappings(
        schedule_rows(spark, data_dir), team_map, fixtures
    )


def crosswalk_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player crosswalk keys that would duplicate appearances in a join or leave them with a null id."""
    return crosswalks.find_crosswalk_conflicts(
        read_table(spark, data_dir, "player_map")
    )


def suggest_player_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unmapped report name, suggest the API player on the same team with the lowest edit distance."""
    snapshots = parsed_log(spark, data_dir, "snapshot_docs")
    return crosswalks.suggest_player_mappings(
        audit_unmapped_players(spark, data_dir), snapshots
    )


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster player ids that are linked by shared name keys in the crosswalk."""
    return crosswalks.find_identity_clusters(read_table(spark, data_dir, "player_map"))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discrepancies in minutes, goals or assists between the reports and the game API."""
    report_df = appearance_log(spark, data_dir)
    api_df = player_gameweeks(spark, data_dir)
    log_bytes = sum(
        table_bytes(spark, data_dir, log_table)
        for log_table in ("report_pages", "player_docs")
    )
    return reconciliation.reconcile_sources(
        report_df, api_df, get_task_count(spark, log_bytes // FILE_BYTES_PER_ROW)
    )


def team_xg_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each side's expected goals in the schedule with the sum over its players."""
    return reconciliation.reconcile_team_xg(
        schedule_rows(spark, data_dir), report_player_rows(spark, data_dir)
    )


def fixture_list_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discrepancies between the manually maintained fixture list and the report site's schedule."""
    fixture_list = read_table(spark, data_dir, "fixture_list")
    return reconciliation.detect_fixture_list_drift(
        fixture_list, schedule_rows(spark, data_dir)
    )


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the report site's revisions to players' expected stats between fetches."""
    return changes.report_revisions(read_table(spark, data_dir, "report_pages"))


def batch_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows that would be inserted, updated, unchanged or rejected for each staged batch."""
    tables = InputFolder(spark, data_dir)
    return changes.build_batch_load_report(
        tables["appearance_store"], tables["appearance_batches"]
    )
