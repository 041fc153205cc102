"""URL version history. A version is a run of consecutive successful responses, in fetch order, with the same body."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.operators.membership import split_by_membership
from matchmart.operators.ordered import OrderedGroups
from matchmart.operators.skew import force_shuffle_join
from matchmart.runtime import materialize
from matchmart.sources.responses import FETCH_ORDER, SUPERSEDED, is_successful


def _build_url_timelines(log_df: DataFrame) -> OrderedGroups:
    """Order each URL's successful responses, replacing the body with a `digest`. `opens` flags a version's start."""
    digest = F.unhex(F.sha2("body", 256))
    size = F.octet_length("body").cast("bigint")
    successful_df = log_df.where(is_successful()).select(
        "url", *FETCH_ORDER, digest.alias("digest"), size.alias("body_bytes")
    )
    timelines = OrderedGroups.of(
        successful_df.distinct(), ["url"], FETCH_ORDER, sized_by=log_df
    )
    return timelines.look_back(
        1,
        lambda window: {
            "opens": ~F.lag("digest").over(window).eqNullSafe(F.col("digest"))
        },
    )


def select_responses_to_retain(log_df: DataFrame) -> DataFrame:
    """Return the `fetch_id` and `url` of each version's first and last response and of every failed request.

    All but the current responses are flagged `superseded`. Versions are detected by digest, so no body is shuffled.
    """
    successful_df = (
        _build_url_timelines(log_df)
        .look_ahead(1, lambda window: {"closes": F.lead("opens").over(window)})
        .rows
    )
    boundaries = successful_df.withColumn(
        SUPERSEDED, F.col("closes").isNotNull()
    ).where(f"opens OR closes OR NOT {SUPERSEDED}")
    failures = (
        log_df.where(~is_successful()).select("fetch_id", "url", F.lit(True)).distinct()
    )
    return boundaries.select("fetch_id", "url", SUPERSEDED).union(failures)


def with_responses(selected_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Join the deduplicated log rows to `selected_df` on `fetch_id`, adding its extra columns.

    Other bodies are dropped at scan time.
    """
    selected_df = materialize(selected_df.drop("url"))
    candidates_df, _ = split_by_membership(log_df, selected_df, "fetch_id")
    return force_shuffle_join(candidates_df.dropDuplicates(["fetch_id"])).join(
        selected_df, "fetch_id"
    )


def build_url_versions(log_df: DataFrame) -> DataFrame:
    """Return one row per version, numbered from 1 per URL, with its first and last response and body size."""
    versioned_df = (
        _build_url_timelines(log_df)
        .running(F.sum, version_no=F.col("opens").cast("int"))
        .rows
    )
    first, last = (agg_func(F.struct(*FETCH_ORDER)) for agg_func in (F.min, F.max))
    return versioned_df.groupBy(
        "url", F.col("version_no").cast("int").alias("version_no")
    ).agg(
        first["fetch_id"].alias("first_fetch_id"),
        first["fetched_at"].alias("first_seen"),
        last["fetch_id"].alias("last_fetch_id"),
        last["fetched_at"].alias("last_seen"),
        F.max("body_bytes").alias("body_bytes"),
    )
