"""Import raw downloaded files and spreadsheets into the input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions.parsing import to_integer, to_utc_timestamp_ntz
from matchmart.jobs.audit import write_audit
from matchmart.jobs.intake import append_new_responses
from matchmart.operators.membership import split_by_membership
from matchmart.operators.reshape import union_with_source
from matchmart.runtime import materialize_as_table, run_concurrently
from matchmart.schemas import INPUT_SCHEMAS, to_ddl
from matchmart.sinks.folders import list_entry_names, writer_with_success_marker
from matchmart.sinks.warehouse import (
    ParquetWarehouse,
    Target,
    Warehouse,
    open_warehouse,
)
from matchmart.sources import mapping_files
from matchmart.sources.charsets import decode_documents
from matchmart.sources.reports import parse_reports, report_lines
from matchmart.sources.responses import HTML_LOGS, LOGS, is_usable, get_new_responses
from matchmart.sources.tables import read_table, table_path


def _read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder as binary files, adding each file's `name` and `parent` folder name."""
    parts = F.split("path", "/")
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files.withColumns(
        {"name": F.element_at(parts, -1), "parent": F.element_at(parts, -2)}
    )


def _files_to_responses(files: DataFrame) -> DataFrame:
    return files.select(
        F.xxhash64("path", "modificationTime", "length").alias("fetch_id"),
        F.url_decode("name").alias("url"),
        to_utc_timestamp_ntz(F.col("modificationTime")).alias("fetched_at"),
        F.lit(200).alias("status"),
        "content",
        F.col("parent").alias("competition"),
    )


def _decode_responses(
    raw: DataFrame, log: str, findings: Warehouse, fallback_charset: str | None
) -> DataFrame:
    """Decode raw responses to text, recording any that may have lost characters in `misread_<log>`."""
    decoded = materialize_as_table(
        decode_documents(raw, log in HTML_LOGS, fallback_charset)
    )
    audit_table = f"misread_{log}"
    decode_errors = decoded.where(~is_usable()).select(
        "url", "fetch_id", "charset", "verdict"
    )
    if findings.exists(audit_table):
        decode_errors = decode_errors.union(findings.read(audit_table))
    write_audit(findings, audit_table, decode_errors.distinct())
    return decoded


def import_reports(
    raw: DataFrame, target: Target = None, fallback_charset: str | None = None
) -> DataFrame:
    """Decode each match report using its own charset and append it to the warehouse's `report_pages`.

    `raw` is a request log with a binary `content` column instead of `body`. Responses are deduplicated by
    `fetch_id` across imports. Pages with an unknown charset or invalid bytes are decoded on a best-effort basis,
    stored, and recorded in `misread_report_pages`. Returns each page's `charset` and the `players` parsed from
    the stored log, home team first. `players` is empty for an unusable page.
    """
    warehouse = open_warehouse(raw.sparkSession, target)
    log = "report_pages"
    responses = raw.select("fetch_id", "url", "fetched_at", "status", "content")
    decoded = _decode_responses(responses, log, warehouse, fallback_charset)
    append_new_responses(warehouse, log, decoded)
    pages = decoded.select("fetch_id", "url", "charset").distinct()
    candidates, _ = split_by_membership(warehouse.read(log), pages, "fetch_id")
    lines = report_lines(parse_reports(candidates), "fetch_id")
    sorted_players = F.sort_array(
        F.collect_list(F.struct(F.col("side") == "away", "row_no", "player"))
    )
    joined = pages.join(
        lines.groupBy("fetch_id").agg(sorted_players["player"].alias("players")),
        "fetch_id",
        "left",
    )
    return joined.withColumn("players", F.coalesce("players", F.array()))


def import_saved_pages(
    spark: SparkSession,
    data_dir: str,
    target: Target = None,
    fallback_charset: str | None = None,
) -> DataFrame:
    """Import the match report files under `data_dir` into the warehouse's log, decoding each with its own charset.

    File names are percent-encoded URLs. Returns each page's charset and players.
    `fallback_charset` is used for pages that declare UTF-8 or no charset, but are clearly not UTF-8.
    """
    return import_reports(
        _files_to_responses(_read_files(spark, data_dir)), target, fallback_charset
    )


def _to_file_records(files: DataFrame) -> DataFrame:
    modified_at = to_utc_timestamp_ntz(F.col("modificationTime")).alias("modified_at")
    return files.select(
        F.col("path").alias("file_path"),
        modified_at,
        F.col("content").alias("file_bytes"),
    )


def import_files(
    spark: SparkSession,
    data_dir: str,
    files_dir: str,
    fallback_charset: str | None = None,
) -> DataFrame:
    """Create or append to the season's input tables in `data_dir` from `files_dir`, and return their row counts.

    `files_dir` has a folder for each request log, whose file names are percent-encoded
    URLs, plus `teams`, `players` and `fixtures` folders with the manually maintained CSV files and
    workbooks. Schedules are grouped into subfolders by competition, and fixture lists
    by league ID. Each document is decoded using its own charset; decoding
    failures are recorded in the warehouse at `<data_dir>/audit`.

    Subsequent runs append new or modified files and never overwrite data. New or modified
    mapping files are treated as corrections for `apply_corrections_and_reload` to merge.
    """
    files_by_kind = {
        kind: _to_file_records(_read_files(spark, f"{files_dir}/{kind}"))
        for kind in ("teams", "players", "fixtures")
    }
    file_records = union_with_source(files_by_kind, "kind")
    findings = ParquetWarehouse(spark, f"{data_dir}/audit")
    league_id = to_integer(F.element_at(F.split("file_path", "/"), -2), "bigint")
    fixtures = mapping_files.fixture_records(
        mapping_files.parse_fixture_files(file_records)
    )
    tables = {
        **{
            log: _files_to_responses(_read_files(spark, f"{files_dir}/{log}"))
            for log in LOGS
        },
        "mapping_files": file_records,
        "team_map": mapping_files.team_records(
            mapping_files.parse_team_files(file_records)
        ),
        "player_map": mapping_files.player_records(
            mapping_files.parse_player_files(file_records)
        ),
        "fixture_list": fixtures.withColumn("league_id", league_id),
        "appearance_store": spark.createDataFrame(
            [], to_ddl(INPUT_SCHEMAS["appearance_store"])
        ),
    }

    def write_table(name: str) -> DataFrame:
        df = tables[name]
        path = table_path(data_dir, name)
        existing = (
            read_table(spark, data_dir, name)
            if list_entry_names(spark, path, "*.parquet")
            else None
        )
        if name in LOGS:
            df = _decode_responses(
                df if existing is None else get_new_responses(df, existing),
                name,
                findings,
                fallback_charset,
            )
        elif name == "mapping_files" and existing is not None:
            df = df.join(
                existing.select("file_path", "modified_at"),
                ["file_path", "modified_at"],
                "left_anti",
            )
        if existing is None or name in (*LOGS, "mapping_files"):
            writer_with_success_marker(df.select(*INPUT_SCHEMAS[name])).mode(
                "append"
            ).parquet(path)
        return read_table(spark, data_dir, name).agg(F.count("*").alias("row_count"))

    return union_with_source(
        dict(
            zip(
                tables,
                run_concurrently(
                    spark, [partial(write_table, name) for name in tables]
                ),
            )
        ),
        "table_name",
    )
