"""Conform the current season to the archive schemas using a match dimension that links both sources."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.football import split_score
from matchmart.functions.keys import DEFAULT_SITES, Sites
from matchmart.operators.selection import last_rows
from matchmart.operators.skew import prepare_skew_join_lookup, force_shuffle_join
from matchmart.plans import appearances, dimensions, matches
from matchmart.plans.corrections import leagues_of_hosts
from matchmart.runtime import run_with_row_count, materialize
from matchmart.schemas import INPUT_SCHEMAS
from matchmart.sources.documents import Documents
from matchmart.sources.game_api import extract_history_rows_with_context
from matchmart.sources.reports import report_lines
from matchmart.sources.schedules import schedule_rows_with_competition

_MATCH_KEY = ["match_date", "home_id", "away_id"]
_EXPECTED_STAT_COLUMNS = ("xg", "npxg", "xa")


def infer_api_fixtures(history: DataFrame) -> DataFrame:
    """Infer each fixture's gameweek, date and teams as the mode of its player entries; ties use the lowest value."""
    opponent_id = F.col("opponent_id")
    was_home = F.col("was_home")
    field_exprs = {
        "gw": F.col("gw"),
        "day": F.unix_date(F.col("kickoff_time").cast("date")),
        "home_id": F.when(~was_home, opponent_id),
        "away_id": F.when(was_home, opponent_id),
    }
    field_values = history.withColumns(field_exprs).unpivot(
        "fixture_id", list(field_exprs), "field", "value"
    )
    value_counts = (
        field_values.dropna(subset=["fixture_id"])
        .groupBy("fixture_id", "field", "value")
        .count()
    )

    def get_mode(field: str) -> Column:
        is_candidate = (F.col("field") == field) & F.col("value").isNotNull()
        return F.min_by(
            "value", F.when(is_candidate, F.struct(-F.col("count"), "value"))
        )

    return value_counts.groupBy("fixture_id").agg(
        get_mode("gw").cast("int").alias("gw"),
        F.date_from_unix_date(get_mode("day").cast("int")).alias("match_date"),
        *(get_mode(team_col).alias(team_col) for team_col in ("home_id", "away_id")),
    )


def link_fixtures(
    history: DataFrame, site_matches: DataFrame, fixture_list: DataFrame
) -> DataFrame:
    """Left join API fixtures to site matches on date and teams. The site's gameweek, `site_gw`, may differ.

    Site matches are deduplicated to the first by `url` and `seq`. Unmatched fixtures have null site columns.
    """
    home_goals, away_goals = split_score(F.col("score"))
    site_struct = F.struct(
        *("url", "seq", "competition", "home_xg", "away_xg", "match_link"),
        *(
            home_goals.alias("home_goals"),
            away_goals.alias("away_goals"),
            F.col("gw").alias("site_gw"),
        ),
    )
    deduped_matches = force_shuffle_join(
        prepare_skew_join_lookup(
            site_matches.groupBy(*_MATCH_KEY).agg(F.min(site_struct).alias("site"))
        )
    )
    fixtures = infer_api_fixtures(history).join(deduped_matches, _MATCH_KEY, "left")
    fixtures = fixtures.join(leagues_of_hosts(fixture_list), "home_id", "left")
    return fixtures.select("*", "site.*").select(
        *INPUT_SCHEMAS["match_archive"], "site_gw", "match_link"
    )


@dataclass
class SeasonArchive:
    """Match and player archives for the current season, along with their rejected records."""

    documents: Documents
    sites: Sites = DEFAULT_SITES

    @cached_property
    def history(self) -> DataFrame:
        """History entries from all current player documents."""
        return extract_history_rows_with_context(self.documents.parsed("player_docs"))

    @cached_property
    def site_matches(self) -> DataFrame:
        """Played matches with both team ids, the source page (`url`) and their position on it (`seq`)."""
        played_matches = matches.filter_played_matches(
            schedule_rows_with_competition(self.documents.parsed("schedule_pages"))
        )
        return matches.with_team_ids(
            played_matches,
            self.documents.tables["team_map"],
            "url",
            "seq",
            "competition",
        )

    @cached_property
    def fixtures(self) -> DataFrame:
        """The match dimension."""
        return link_fixtures(
            self.history, self.site_matches, self.documents.tables["fixture_list"]
        )

    @cached_property
    def _judged_fixtures(self) -> DataFrame:
        rejection_reason = F.when(F.col("match_link").isNull(), "no_site_match").when(
            F.col("league_id").isNull(), "no_league"
        )
        return materialize(self.fixtures.withColumn("flaw", rejection_reason))

    @cached_property
    def match_archive(self) -> DataFrame:
        """Fixtures that exist in both sources and belong to a league."""
        return self._judged_fixtures.where(F.col("flaw").isNull()).select(
            *INPUT_SCHEMAS["match_archive"]
        )

    @cached_property
    def rejected_fixtures(self) -> DataFrame:
        """Fixtures that failed validation, with the rejection reason in `flaw`."""
        return self._judged_fixtures.dropna(subset=["flaw"])

    @cached_property
    def _judged_entries(self) -> DataFrame:
        valid_fixtures = self._judged_fixtures.where(F.col("flaw").isNull())
        fixture_lookup = valid_fixtures.select(
            "fixture_id", "league_id", "competition", "home_id", "away_id", "match_link"
        )
        opponent_id, home_id, away_id = map(
            F.col, ("opponent_id", "home_id", "away_id")
        )
        team_id = F.when(opponent_id == away_id, home_id).when(
            opponent_id == home_id, away_id
        )
        rejection_reason = (
            F.when(F.col("league_id").isNull(), "no_archived_match")
            .when(
                F.col("player_id").isNull()
                | F.col("gw").isNull()
                | F.col("kickoff_time").isNull(),
                "incomplete",
            )
            .when(team_id.isNull(), "foreign_opponent")
        )
        joined_history = force_shuffle_join(self.history).join(
            fixture_lookup, "fixture_id", "left"
        )
        return joined_history.withColumns(
            {"team_id": team_id, "flaw": rejection_reason}
        )

    @cached_property
    def rejected_entries(self) -> DataFrame:
        """History entries that failed validation, with the rejection reason in `flaw`."""
        return self._judged_entries.dropna(subset=["flaw"]).select(
            *self.history.columns, "flaw"
        )

    @cached_property
    def player_archive(self) -> DataFrame:
        """One row per player and archived fixture, keeping the last entry by `url` and `entry_no`."""
        valid_entries = self._judged_entries.where(F.col("flaw").isNull())
        facts = last_rows(
            valid_entries, ["player_id", "fixture_id"], ["url", "entry_no"]
        )
        players = dimensions.player_info(self.documents.parsed("snapshot_docs"))
        positions = players.groupBy("player_id").agg(
            F.min("position_code").alias("position_code")
        )
        facts = facts.join(
            force_shuffle_join(prepare_skew_join_lookup(positions)), "player_id", "left"
        )
        facts = facts.join(
            force_shuffle_join(prepare_skew_join_lookup(self._expected_figures())),
            ["player_id", "match_link"],
            "left",
        )
        facts = facts.withColumn("was_home", F.col("team_id") == F.col("home_id"))
        return facts.select(*INPUT_SCHEMAS["player_archive"])

    def _expected_figures(self) -> DataFrame:
        matches_with_url = self.site_matches.withColumn(
            "url", self.sites.report_url(F.col("match_link"))
        )
        selected_matches, match_count = run_with_row_count(
            matches_with_url, materialize
        )
        lines = report_lines(
            self.documents.parsed("report_pages", selected_matches, match_count)
        )
        player_map = self.documents.tables["player_map"]
        tasks = appearances.get_line_join_task_count(selected_matches, match_count)
        expected_stats = appearances.player_match_xg(
            selected_matches, lines, player_map, "match_link", tasks=tasks
        )
        return expected_stats.groupBy("player_id", "match_link").agg(
            *(F.max(name).alias(name) for name in _EXPECTED_STAT_COLUMNS)
        )
