"""Request log operations for selecting the current saved response per URL."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.operators.membership import deduplicate_by_keys, split_by_membership
from matchmart.operators.selection import last_rows
from matchmart.operators.skew import BROADCAST_ROWS, force_shuffle_join
from matchmart.runtime import estimate_size_in_bytes

HTML_LOGS = ("schedule_pages", "report_pages")
JSON_LOGS = ("snapshot_docs", "player_docs")
LOGS = (*HTML_LOGS, *JSON_LOGS)

FETCH_ORDER = ("fetched_at", "fetch_id")

# Partition columns of a compacted log: whether a response is known not to be the current one for its URL,
# and the match day of a current report. The `REPORT_DAYS` table maps each URL to that day.
SUPERSEDED = "superseded"
MATCH_DAY = "match_day"
REPORT_DAYS = "report_days"
PARTITION_DEFAULTS = {SUPERSEDED: False, MATCH_DAY: date.max}

SHUFFLED_LOG_SETTING = "spark.matchmart.maxShuffledLogBytes"
# Measured in bytes on disk. Sorting the bodies takes about 20 times as much memory.
DEFAULT_SHUFFLED_LOG_BYTES = 16 << 20

# Approximate compressed log bytes per parsed row. Only used to choose task counts.
FILE_BYTES_PER_ROW = 25

# The `verdict` value of a document that contains all data required by the jobs.
USABLE = "ok"


def is_successful() -> Column:
    """Check whether the request returned HTTP 200 with a body, parseable or not. Never null."""
    return F.col("status").eqNullSafe(200) & F.col("body").isNotNull()


def is_usable() -> Column:
    """Check whether a parsed document contains all data required by the jobs."""
    return F.col("verdict") == USABLE


def deduplicate_fetches(log_df: DataFrame) -> DataFrame:
    """Deduplicate by `fetch_id`. Small logs are fully shuffled; for large logs, only duplicates are shuffled."""
    return (
        deduplicate_by_keys(log_df, ["fetch_id"])
        if _is_large(log_df)
        else log_df.dropDuplicates(["fetch_id"])
    )


def good_responses(log_df: DataFrame) -> DataFrame:
    """Return deduplicated successful responses. Rows are not grouped by URL, so hot URLs cause no skew."""
    return deduplicate_fetches(
        log_df.where(is_successful()).drop("status", *PARTITION_DEFAULTS)
    )


def filter_fetched_before(log_df: DataFrame, day: date) -> DataFrame:
    """Return the log as of the start of `day`."""
    return log_df.where(F.col("fetched_at").cast("date") < day).drop(
        *PARTITION_DEFAULTS
    )


def get_new_responses(incoming_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return deduplicated responses whose `fetch_id` is not in `stored`. Other bodies are dropped at scan time."""
    new_ids = incoming_df.select("fetch_id").subtract(stored.select("fetch_id"))
    return deduplicate_by_keys(incoming_df, ["fetch_id"], new_ids.dropna())


def _is_large(log_df: DataFrame) -> bool:
    max_bytes = int(
        log_df.sparkSession.conf.get(
            SHUFFLED_LOG_SETTING, str(DEFAULT_SHUFFLED_LOG_BYTES)
        )
    )
    return estimate_size_in_bytes(log_df) > max_bytes


def _newest(
    responses: DataFrame, log_df: DataFrame, urls: DataFrame | None = None
) -> DataFrame:
    """Return the latest successful response per URL, optionally limited to `urls`.

    `responses` must be a subset of `log_df`.
    """

    def get_latest_per_url(df: DataFrame) -> DataFrame:
        latest_df = last_rows(df, group_keys, FETCH_ORDER)
        return (
            latest_df
            if urls is None
            else latest_df.join(force_shuffle_join(urls.distinct()), "url", "left_semi")
        )

    group_keys = [name for name in ("source_table", "url") if name in log_df.columns]
    successful_df = responses.where(is_successful()).drop("status")
    if SUPERSEDED in log_df.columns:
        return get_latest_per_url(
            successful_df.where(~F.col(SUPERSEDED).eqNullSafe(True)).drop(
                *PARTITION_DEFAULTS
            )
        )
    if not _is_large(log_df):
        return get_latest_per_url(successful_df)
    keys = [*group_keys, *FETCH_ORDER]
    return deduplicate_by_keys(
        successful_df, keys, get_latest_per_url(successful_df.select(*keys))
    ).select(*dict.fromkeys([*group_keys, *successful_df.columns]))


def get_latest_responses(log_df: DataFrame) -> DataFrame:
    """Return the latest successful response per URL. Accepts a union of logs tagged with `source_table`.

    For a large log, responses are selected by URL, timestamp and ID, and the bodies are then filtered at scan
    time (see `deduplicate_by_keys`), so very few are sorted or shuffled. A small log is fully shuffled, which
    distributes the parsing of its few files across all cores. A compacted log is bucketed by URL and needs no shuffle.
    """
    return _newest(log_df, log_df)


def get_latest_responses_for_urls(
    log_df: DataFrame, wanted: DataFrame, counted: int | None = None
) -> DataFrame:
    """Return the current responses for the URLs in `wanted`. Pass its row count as `counted` to skip a count.

    Other bodies are dropped at scan time, using a broadcast join if the URL list is small and a fixed-size
    filter otherwise. In the latter case, the exact join runs after hot URLs have been reduced to one row.
    For a large log, that join excludes the bodies.
    """
    urls = wanted.select("url").dropna()
    if (urls.count() if counted is None else counted) <= BROADCAST_ROWS:
        return _newest(log_df.join(F.broadcast(urls), "url", "left_semi"), log_df)
    if SUPERSEDED not in log_df.columns and _is_large(log_df):
        return _newest(log_df, log_df, urls)
    candidates_df, _ = split_by_membership(log_df, urls, "url")
    return _newest(candidates_df, log_df, urls)


def prune_match_day_partitions(
    reports: DataFrame, wanted: DataFrame, report_days: DataFrame
) -> DataFrame:
    """Read only the partitions of a compacted report log that can contain the URLs in `wanted`.

    The number of distinct days is small, so they are broadcast, which enables dynamic partition pruning.
    """
    indexed_days = report_days.join(wanted.select("url"), "url", "left_semi").select(
        MATCH_DAY
    )
    days = indexed_days.union(
        reports.sparkSession.range(1, numPartitions=1).select(
            F.lit(PARTITION_DEFAULTS[MATCH_DAY])
        )
    )
    return reports.join(F.broadcast(days.distinct()), MATCH_DAY, "left_semi")


def summarize_fetches(log_df: DataFrame) -> DataFrame:
    """Return each URL's current response, request and failure counts, and latest status.

    Bodies are reduced to their length at scan time and never shuffled.
    """
    body_bytes = F.when(is_successful(), F.octet_length("body").cast("bigint"))
    requests = log_df.select(
        "url", *FETCH_ORDER, "status", body_bytes.alias("body_bytes")
    ).distinct()
    is_failure = F.col("body_bytes").isNull()
    summary = requests.groupBy("url").agg(
        F.max(F.when(~is_failure, F.struct(*FETCH_ORDER, "body_bytes"))).alias("good"),
        F.count("*").alias("fetches"),
        F.count_if(is_failure).alias("failures"),
        F.max_by("status", F.struct(*FETCH_ORDER)).alias("last_status"),
    )
    return summary.select(
        "url",
        "good.fetch_id",
        "good.fetched_at",
        "good.body_bytes",
        "fetches",
        "failures",
        "last_status",
    )


def find_unusable_documents(parsed_df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the URLs in `wanted` that have no usable document, with their `verdict` or `missing`."""
    urls = wanted.select("url").dropna().distinct()
    verdicts = urls.join(parsed_df.select("url", "verdict"), "url", "left")
    return verdicts.fillna({"verdict": "missing"}).where(~is_usable())
