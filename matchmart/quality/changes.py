"""Detect changes in stats between consecutive fetches or loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.operators.ordered import OrderedGroups
from matchmart.operators.skew import prepare_skew_join_lookup, force_shuffle_join
from matchmart.plans.appearances import APPEARANCE_UPSERT_SPEC, get_rows_missing_key
from matchmart.runtime import materialize
from matchmart.sources.reports import parse_reports, report_lines
from matchmart.sources.responses import FETCH_ORDER, good_responses, is_usable

_EXPECTED_STAT_COLUMNS = ("xg", "npxg", "xa")
_UPSERT_OUTCOMES = ("rejected", "inserted", "changed", "unchanged")


def report_revisions(report_log: DataFrame) -> DataFrame:
    """Return player lines whose expected stats changed since the previous usable fetch of their report.

    Reports fetched only once are not parsed. Lines are joined on fetch id rather than URL, which
    avoids skew by distributing a frequently fetched report across all tasks.
    """
    successful_by_url = report_log.where(F.col("status") == 200).groupBy("url")
    refetched_urls = successful_by_url.agg(
        (F.min("fetch_id") < F.max("fetch_id")).alias("again")
    ).where("again")
    pages = parse_reports(
        good_responses(
            report_log.join(
                prepare_skew_join_lookup(refetched_urls), "url", "left_semi"
            )
        )
    )
    pages = materialize(pages.where(is_usable()).drop("body"))

    fetches = OrderedGroups.of(
        pages.select("url", *FETCH_ORDER), ["url"], FETCH_ORDER, sized_by=report_log
    )
    fetch_pairs = fetches.look_back(
        1, lambda window: {"previous_fetch_id": F.lag("fetch_id").over(window)}
    ).rows

    line_key = ["side", "row_no", "player"]
    expected_stats = F.struct(*_EXPECTED_STAT_COLUMNS).alias("new")
    lines = force_shuffle_join(
        report_lines(pages, "fetch_id").select("fetch_id", *line_key, expected_stats)
    )
    previous_lines = lines.withColumnsRenamed(
        {"fetch_id": "previous_fetch_id", "new": "old"}
    )
    line_pairs = lines.join(fetch_pairs.dropna(), "fetch_id").join(
        previous_lines, ["previous_fetch_id", *line_key]
    )
    stat_cols = (
        F.col(f"{version}.{name}").alias(f"{version}_{name}")
        for name in _EXPECTED_STAT_COLUMNS
        for version in ("old", "new")
    )
    return line_pairs.where(F.col("old") != F.col("new")).select(
        "url", "fetch_id", "previous_fetch_id", *line_key, *stat_cols
    )


def build_batch_load_report(target: DataFrame, batches: DataFrame) -> DataFrame:
    """Dry-run the upsert and count rejected, inserted, changed and unchanged rows per batch.

    A row that differs only in its extract date counts as unchanged.
    """
    key = APPEARANCE_UPSERT_SPEC.key
    tracked_values = F.struct(
        *(name for name in APPEARANCE_UPSERT_SPEC.updated if name != "extract_date")
    ).alias("figures")
    valid_rows = batches.where(F.col(key).isNotNull())
    staged_rows = valid_rows.select(
        key, "row_id", "batch_id", tracked_values
    ).distinct()
    # Target rows have a null row id, so they sort before all staged rows with the same key.
    history = staged_rows.unionByName(
        target.select(key, tracked_values), allowMissingColumns=True
    )
    ordered_history = OrderedGroups.of(history, [key], ["row_id"], sized_by=valid_rows)
    rows_with_previous = ordered_history.look_back(
        1, lambda window: {"before": F.lag("figures").over(window)}
    ).rows
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == F.col("figures"), "unchanged")
        .otherwise("changed")
    )
    staged_outcomes = rows_with_previous.where(F.col("row_id").isNotNull()).select(
        "batch_id", outcome.alias("effect")
    )
    rejected_rows = (
        get_rows_missing_key(batches).select("row_id", "batch_id").distinct()
    )
    outcomes = staged_outcomes.unionByName(
        rejected_rows.select("batch_id", F.lit("rejected").alias("effect"))
    )
    return outcomes.groupBy("batch_id").agg(
        F.count("*").alias("batch_rows"),
        *(F.count_if(F.col("effect") == name).alias(name) for name in _UPSERT_OUTCOMES),
    )
