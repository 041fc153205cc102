"""Pipelines that build the three data products from input tables.

Tables are exposed as lazy properties, so only those a caller uses are computed.
"""

from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.keys import DEFAULT_SITES, Sites
from matchmart.operators.skew import (
    salted_join,
    get_join_task_count,
    force_shuffle_join,
)
from matchmart.plans import appearances, dimensions, matches, player_facts
from matchmart.plans.player_versions import (
    build_player_versions,
    with_version_at_kickoff,
)
from matchmart.runtime import (
    run_with_row_count,
    estimate_size_in_bytes,
    materialize,
    materialize_as_table,
    materialize_concurrently,
    run_concurrently,
)
from matchmart.settings import LAST_SAVED_DAY, SEASON_START
from matchmart.sources.documents import Documents
from matchmart.sources.game_api import extract_history_rows
from matchmart.sources.reports import report_lines
from matchmart.sources.responses import FILE_BYTES_PER_ROW
from matchmart.sources.schedules import PAIRING_STRATEGIES

# Number of fixtures in a long season. Only used to estimate task counts.
ENTRIES_PER_HISTORY = 50


class _History(NamedTuple):
    """Player history rows and the task count to use when joining them."""

    rows: DataFrame
    tasks: int


def _load_history(players: DataFrame, documents: Documents) -> _History:
    """Join each player to the history rows of the document at their `url`, parsing only those documents."""
    selected_players, player_count = run_with_row_count(players, materialize)
    history = extract_history_rows(
        documents.parsed("player_docs", selected_players, player_count)
    )
    # Counting entries would require parsing them, so estimate the count from the log size.
    estimated_rows = (
        estimate_size_in_bytes(documents.tables["player_docs"]) // FILE_BYTES_PER_ROW
    )
    tasks = get_join_task_count(
        selected_players,
        ["url"],
        player_count,
        min(estimated_rows // max(player_count, 1) + 1, ENTRIES_PER_HISTORY),
    )
    return _History(
        salted_join(
            selected_players, force_shuffle_join(history), "url", player_count, tasks
        ),
        tasks,
    )


@dataclass
class StarSchema:
    """Dashboard star schema for matches from `start` to `stop` inclusive.

    `pairing` selects how matches are paired with reports (see `PAIRING_STRATEGIES`). If set, `team_id`
    restricts the player facts to that team's squad.
    """

    documents: Documents
    start: date = SEASON_START
    stop: date = LAST_SAVED_DAY
    sites: Sites = DEFAULT_SITES
    pairing: str = "row"
    team_id: int | None = None

    @cached_property
    def match_list(self) -> DataFrame:
        """All played matches of the season, regardless of the date range."""
        schedule = PAIRING_STRATEGIES[self.pairing](
            self.documents.parsed("schedule_pages")
        )
        return matches.with_team_ids(
            matches.filter_played_matches(schedule), self.documents.tables["team_map"]
        )

    @cached_property
    def player_match_xg(self) -> DataFrame:
        """Expected stats per appearance in the date range. Only reports for those matches are parsed."""
        matches_in_range = matches.filter_matches_between(
            self.match_list, self.start, self.stop
        )
        selected_matches, match_count = run_with_row_count(
            matches_in_range.withColumn(
                "url", self.sites.report_url(F.col("match_link"))
            ),
            materialize,
        )
        lines = report_lines(
            self.documents.parsed("report_pages", selected_matches, match_count)
        )
        tasks = appearances.get_line_join_task_count(selected_matches, match_count)
        return appearances.player_match_xg(
            selected_matches, lines, self.documents.tables["player_map"], tasks=tasks
        )

    @cached_property
    def stored_appearances(self) -> DataFrame:
        """`player_match_xg`, materialized once for reuse by downstream tables."""
        return materialize_as_table(self.player_match_xg)

    @cached_property
    def snapshots(self) -> DataFrame:
        """The current parsed snapshot for each league."""
        return self.documents.parsed("snapshot_docs")

    @cached_property
    def _squad_history(self) -> _History:
        # The two sources are independent up to this point, so load them concurrently.
        loaders = [
            lambda: dimensions.player_info(self.snapshots),
            lambda: self.stored_appearances,
        ]
        squads = player_facts.filter_players_by_appearance_teams(
            *run_concurrently(self.match_list.sparkSession, loaders)
        )
        if self.team_id is not None:
            squads = player_facts.filter_players_by_team(squads, self.team_id)
        players = squads.select(
            self.sites.player_url(F.col("player_id")).alias("url"), "team_id"
        )
        return _load_history(players, self.documents)

    @cached_property
    def squad_scoring(self) -> DataFrame:
        """Scoring rows in the date range for all squad members of teams that played in that range."""
        return player_facts.squad_scoring(
            self._squad_history.rows, self.start, self.stop
        )

    @cached_property
    def player_history(self) -> DataFrame:
        """The published form of `squad_scoring`, without `kickoff_time`."""
        return self.squad_scoring.drop("kickoff_time")

    @cached_property
    def fact_tasks(self) -> int:
        """Task count for joining or aggregating player facts, based on scoring rows since each appearance has one."""
        return self._squad_history.tasks

    @cached_property
    def player_statistics(self) -> DataFrame:
        """Actual and expected stats per player and fixture."""
        return player_facts.player_statistics(
            self.player_history, self.stored_appearances, self.fact_tasks
        )

    @cached_property
    def player_statistics_as_of(self) -> DataFrame:
        """`player_statistics` using each player's team at kickoff, so transferred players keep their expected stats."""
        versions = build_player_versions(self.documents.tables["snapshot_docs"]).drop(
            "element_type", "price", "valid_to"
        )
        versioned_scoring = with_version_at_kickoff(
            *materialize_concurrently(self.squad_scoring, versions)
        )
        history = versioned_scoring.withColumn(
            "team_id", F.coalesce("version.team_id", "team_id")
        ).drop("version", "kickoff_time")
        return player_facts.player_statistics(
            history, self.stored_appearances, self.fact_tasks
        )

    def published_tables(self) -> dict[str, DataFrame]:
        """Return the six dashboard tables by name. Scoring rows shared by two of them are materialized once."""
        history = materialize_as_table(self.player_history)
        return {
            "team_statistics": matches.build_team_statistics(self.match_list),
            "audit_unmapped_players": appearances.get_unmapped_appearances(
                self.stored_appearances
            ),
            "player_info": dimensions.player_info(self.snapshots),
            "team_info": dimensions.build_team_dimension(self.snapshots),
            "player_history": history,
            "player_statistics": player_facts.player_statistics(
                history, self.stored_appearances, self.fact_tasks
            ),
        }


@dataclass
class ApiTables:
    """The four warehouse tables built from the game API."""

    documents: Documents
    sites: Sites = DEFAULT_SITES

    @cached_property
    def dimension_tables(self) -> dict[str, DataFrame]:
        """Players, teams and positions from the current snapshots, keyed by table name."""
        snapshots = self.documents.parsed("snapshot_docs")
        return {
            "players": dimensions.extract_api_players(snapshots),
            "teams": dimensions.extract_api_teams(snapshots),
            "element_types": dimensions.extract_api_positions(snapshots),
        }

    @cached_property
    def player_gameweeks(self) -> DataFrame:
        """The full scoring history of every player in a current snapshot."""
        players = self.dimension_tables["players"].select(
            self.sites.player_url(F.col("id")).alias("url")
        )
        return player_facts.player_gameweeks(
            _load_history(players, self.documents).rows
        )

    def published_tables(self) -> dict[str, DataFrame]:
        """Return all four tables by name."""
        return {**self.dimension_tables, "player_gw": self.player_gameweeks}


def build_appearance_batch(
    documents: Documents,
    start: date,
    stop: date,
    extract_date: Column,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Build warehouse appearance rows for listed fixtures from `start` (inclusive) to `stop` (exclusive).

    Only reports for those fixtures are parsed.
    """
    fixtures = appearances.get_fixtures_in_window(
        documents.tables["fixture_list"], start, stop, sites
    )
    report_count = fixtures.dropna(subset=["url"]).count()
    lines = report_lines(documents.parsed("report_pages", fixtures, report_count))
    tasks = appearances.get_line_join_task_count(fixtures, report_count)
    return appearances.appearance_log(
        fixtures, lines, documents.tables["player_map"], extract_date, tasks
    )
