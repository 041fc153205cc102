"""Cross-source reconciliation of matches and appearances."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.aggregates import zero_if_null
from matchmart.functions.keys import DEFAULT_SITES, Sites
from matchmart.operators.reshape import both_sides
from matchmart.operators.skew import (
    prepare_skew_join_lookup,
    repartition_by_keys,
    force_shuffle_join,
)
from matchmart.plans.matches import filter_played_matches

# Stats present in both fact tables, as (common name, report column, API column).
_SHARED_STATS = (
    ("minutes", "mins", "minutes"),
    ("goals", "gls", "goals_scored"),
    ("assists", "ast", "assists"),
)


def _is_distinct_from(left: str, right: str) -> Column:
    return ~F.col(left).eqNullSafe(F.col(right))


def reconcile_sources(
    appearance_log: DataFrame, player_gameweeks: DataFrame, num_partitions: int = 1
) -> DataFrame:
    """Find appearances that are missing from one source or have mismatched minutes, goals or assists.

    A union and a single aggregation both deduplicate and align the sources. Each source has about one row per
    key, so map-side aggregation gains nothing; large inputs are repartitioned into `num_partitions` first.
    """
    report_stats = appearance_log.select(
        "appearance_key",
        F.lit(True).alias("in_report"),
        *(F.col(column).alias(f"report_{stat}") for stat, column, _ in _SHARED_STATS),
    )
    api_stats = player_gameweeks.select(
        F.col("player_fixture_id").alias("appearance_key"),
        F.lit(True).alias("in_api"),
        *(F.col(column).alias(f"api_{stat}") for stat, _, column in _SHARED_STATS),
    )
    combined = report_stats.unionByName(api_stats, allowMissingColumns=True).where(
        F.col("appearance_key").isNotNull()
    )
    repartitioned = repartition_by_keys(combined, num_partitions, "appearance_key")
    per_key = repartitioned.groupBy("appearance_key").agg(
        *(F.max(name).alias(name) for name in combined.columns[1:])
    )
    finding = F.when(F.col("in_api").isNull(), "report_only")
    finding = finding.when(
        F.col("in_report").isNull(), F.when(F.col("api_minutes") > 0, "api_only")
    )
    column_pairs = [(f"report_{stat}", f"api_{stat}") for stat, _, _ in _SHARED_STATS]
    for pair in column_pairs:
        finding = finding.when(_is_distinct_from(*pair), "differs")
    stat_columns = (name for pair in column_pairs for name in pair)
    return per_key.select(
        "appearance_key", finding.alias("finding"), *stat_columns
    ).dropna(subset=["finding"])


def reconcile_team_xg(
    schedule: DataFrame, player_rows: DataFrame, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Compare each side's expected goals in the schedule with the sum over its players in the report."""
    matches = filter_played_matches(schedule).withColumn(
        "report_url", sites.report_url(F.col("match_link"))
    )
    sides = both_sides(
        matches, ["url", "seq", "report_url"], xg=("team_xg", "opponent_xg")
    )
    totals = player_rows.groupBy(F.col("url").alias("report_url"), "side").agg(
        F.count("*").alias("players"),
        F.sum("mins").alias("player_minutes"),
        F.sum("xg").alias("player_xg"),
    )
    return sides.join(
        force_shuffle_join(prepare_skew_join_lookup(totals)),
        ["report_url", "side"],
        "left",
    ).select(
        *("url", "seq", "side", "team_xg"),
        zero_if_null("players").alias("players"),
        *("player_minutes", "player_xg"),
        F.round(F.col("player_xg") - F.col("team_xg"), 6).alias("gap"),
    )


def detect_fixture_list_drift(
    fixture_list: DataFrame, schedule: DataFrame, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Find missing, extra or duplicate report links in the manual fixture list, and date or gameweek mismatches."""

    def aggregate_by_link(matches: DataFrame, source: str) -> DataFrame:
        by_link = filter_played_matches(matches).groupBy("match_link")
        return by_link.agg(
            F.min("match_date").alias(f"{source}_date"),
            F.min("gw").alias(f"{source}_gw"),
            F.count("*").alias(f"{source}_rows"),
        )

    fixture_links = aggregate_by_link(
        fixture_list.withColumn("match_link", sites.match_link(F.col("url_code"))),
        "list",
    )
    finding = (
        F.when(F.col("list_rows").isNull(), "not_listed")
        .when(F.col("site_rows").isNull(), "not_on_site")
        .when(_is_distinct_from("list_date", "site_date"), "date")
        .when(_is_distinct_from("list_gw", "site_gw"), "gw")
        .when(F.col("list_rows") > 1, "repeated")
    )
    joined = fixture_links.join(
        aggregate_by_link(schedule, "site"), "match_link", "full"
    )
    result = joined.select(
        "match_link",
        finding.alias("finding"),
        "list_date",
        "site_date",
        "list_gw",
        "site_gw",
    )
    return result.dropna(subset=["finding"])
