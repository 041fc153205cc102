"""Tests for season maintenance jobs: list repair, document ingestion and archiving."""

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from matchmart.jobs import archiving
from matchmart.jobs.intake import refresh_from_new_documents, take_in_documents
from matchmart.plans.queries import link_fixtures
from matchmart.settings import LAST_SAVED_DAY
from matchmart.sinks.warehouse import ParquetWarehouse
from tests.building import make_history_entry, history, player_url, make_response, table
from tests.comparing import to_sorted_rows
from tests.season import HARBOUR, HILLSIDE, OPENER, RETURN_MATCH, make_season_tables


@pytest.fixture
def warehouse(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path / "warehouse"))


def test_ingestion_skips_stored_bodies_not_needed_for_refresh(spark, run_on, warehouse):
    # Write synthetic bodies with the wrong type so that reading them as strings would fail.
    stored = table(spark, "schedule_pages", [make_response(50, "old", None)])
    warehouse.replace("schedule_pages", stored)
    unreadable = stored.withColumn("body", F.array(F.lit(1))).toArrow()
    pq.write_table(
        unreadable, f"{warehouse.location('schedule_pages')}/unreadable.parquet"
    )
    changes = run_on(
        partial(take_in_documents, target=warehouse, run_date=LAST_SAVED_DAY),
        **make_season_tables(),
    )
    assert (LAST_SAVED_DAY, "schedule_pages", 3, 1, 0) in to_sorted_rows(changes)


def make_inconsistent_season() -> dict[str, list[dict]]:
    """Build a season with the return match moved to fantasy gameweek 6 and some incorrect or incomplete entries."""
    return_kickoff = "2022-08-13T15:00:00Z"
    histories = {
        19: [
            make_history_entry(19, was_home=False, value=50, minutes=1),
            make_history_entry(19, was_home=False, value=55, minutes=90),
        ],
        18: [
            make_history_entry(18, opponent=99, was_home=False),
            {
                **make_history_entry(18, 6, kickoff=return_kickoff, was_home=True),
                "fixture": 2,
            },
        ],
        159: [
            make_history_entry(159, opponent=HILLSIDE, was_home=True, value="45"),
            {
                **make_history_entry(159, 7, HILLSIDE, return_kickoff, was_home=False),
                "fixture": 2,
            },
            make_history_entry(159, 3, kickoff=None, was_home="true"),
            {**make_history_entry(None, 4, kickoff=None), "round": None},
            make_history_entry(None, opponent=HILLSIDE),
        ],
    }
    documents = [
        make_response(player, player_url(player), history(*entries))
        for player, entries in histories.items()
    ]
    return {**make_season_tables(), "player_docs": documents}


def test_links_fixtures_by_majority_date_and_teams(run_on):
    assert to_sorted_rows(run_on(link_fixtures, **make_inconsistent_season())) == [
        (
            1,
            1,
            "Top-League",
            1,
            date(2022, 8, 5),
            HARBOUR,
            HILLSIDE,
            0,
            2,
            0.9,
            1.0,
            1,
            f"/en/matches/{OPENER}",
        ),
        (
            2,
            1,
            "Top-League",
            6,
            date(2022, 8, 13),
            1,
            7,
            10,
            10,
            0.0,
            None,
            2,
            f"/en/matches/{RETURN_MATCH}",
        ),
        (3, None, None, 3, *[None] * 9),
        (4, *[None] * 12),
    ]
