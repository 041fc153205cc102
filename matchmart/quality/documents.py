"""Completeness, freshness and validity checks for fetched documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.aggregates import zero_if_null
from matchmart.functions.keys import DEFAULT_SITES, Sites
from matchmart.operators.reshape import both_sides, union_with_source
from matchmart.operators.skew import prepare_skew_join_lookup, force_shuffle_join
from matchmart.plans.dimensions import extract_api_players
from matchmart.runtime import materialize_concurrently
from matchmart.sources.documents import PARSERS, Documents
from matchmart.sources.responses import (
    get_latest_responses,
    summarize_fetches,
    is_usable,
)
from matchmart.sources.schedules import schedule_rows
from matchmart.sources.tables import Tables

_LOG_TABLE_BY_KIND = {"report": "report_pages", "player": "player_docs"}


def get_required_urls(
    tables: Tables, sites: Sites = DEFAULT_SITES
) -> dict[str, DataFrame]:
    """Return distinct URLs by kind: reports for matches in the schedule or fixture list, and API player documents."""
    documents = Documents(tables)
    schedule_links = schedule_rows(documents.parsed("schedule_pages")).select(
        "match_link"
    )
    fixture_links = tables["fixture_list"].select(
        sites.match_link(F.col("url_code")).alias("match_link")
    )
    report_urls = schedule_links.unionByName(fixture_links).select(
        sites.report_url(F.col("match_link")).alias("url")
    )
    player_urls = extract_api_players(documents.parsed("snapshot_docs")).select(
        sites.player_url(F.col("id")).alias("url")
    )
    return {
        "report": report_urls.dropna().distinct(),
        "player": player_urls.dropna().distinct(),
    }


def find_missing_documents(tables: Tables, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Find required URLs that were never fetched successfully, with their `attempts` and `last_status`."""
    fetches_by_kind = {
        kind: urls.join(
            summarize_fetches(tables[_LOG_TABLE_BY_KIND[kind]]), "url", "left"
        )
        for kind, urls in get_required_urls(tables, sites).items()
    }
    missing = union_with_source(fetches_by_kind, "kind").where(
        F.col("fetch_id").isNull()
    )
    return missing.select(
        "kind", "url", zero_if_null("fetches").alias("attempts"), "last_status"
    )


def check_player_document_freshness(
    players: DataFrame,
    matches: DataFrame,
    player_log: DataFrame,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Return each player's document fetch time and the number of match days their team has had since.

    `status` is `fresh`, or `stale` if the team has played on a later day, leaving the scoring history silently
    incomplete. If freshness cannot be determined, it gives the reason: `no_id`, `never_fetched`, `always_failed`,
    or `no_matches` for a team that has not played or is missing from the crosswalk.
    """
    sides = both_sides(matches, ["match_date"], id=("team_id", "opponent_id"))
    team_match_days = sides.groupBy("team_id").agg(
        F.collect_set("match_date").alias("match_days")
    )
    player_urls = players.select(
        "player_id", "team_id", sites.player_url(F.col("player_id")).alias("url")
    ).distinct()
    player_fetches = force_shuffle_join(player_urls).join(
        prepare_skew_join_lookup(summarize_fetches(player_log)), "url", "left"
    )
    match_days_after_fetch = F.filter(
        "match_days", lambda day: day > F.col("fetched_at").cast("date")
    )
    missed_day_count = F.when(
        F.col("fetched_at").isNotNull(), F.array_size(match_days_after_fetch)
    )
    status = (
        F.when(F.col("player_id").isNull(), "no_id")
        .when(F.col("fetches").isNull(), "never_fetched")
        .when(F.col("fetched_at").isNull(), "always_failed")
        .when(missed_day_count.isNull(), "no_matches")
        .when(missed_day_count > 0, "stale")
        .otherwise("fresh")
    )
    return player_fetches.join(
        prepare_skew_join_lookup(team_match_days), "team_id", "left"
    ).select(
        *("player_id", "team_id", "url", "fetched_at"),
        F.array_max("match_days").alias("last_match_date"),
        missed_day_count.alias("missed_match_days"),
        status.alias("status"),
    )


def validate_documents(tables: Tables) -> DataFrame:
    """Eagerly compute the `verdict` for each document's latest version. Only unusable ones keep their `body`."""
    columns = (
        "url",
        "fetch_id",
        "verdict",
        F.when(~is_usable(), F.col("body")).alias("body"),
    )
    results = [
        parse(get_latest_responses(tables[log_table])).select(*columns)
        for log_table, parse in PARSERS.items()
    ]
    return union_with_source(
        dict(zip(PARSERS, materialize_concurrently(*results))), "source_table"
    )
