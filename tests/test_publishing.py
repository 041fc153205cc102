"""Tests for publishing warehouse tables to the catalog so they can be queried with SQL."""

import json
import uuid
from datetime import date

import pytest

from matchmart.jobs.publishing import publish_sql_tables, query_warehouse
from matchmart.sinks import catalog
from matchmart.sinks.warehouse import ParquetWarehouse, PublishedWarehouse
from tests.building import (
    make_element,
    make_history_entry,
    history,
    player_url,
    make_response,
    write_input_folder,
)
from tests.comparing import to_sorted_rows
from tests.season import make_season_tables

COLUMN_COUNTS = {
    "appearances": 15,
    "players": 8,
    "teams": 10,
    "element_types": 4,
    "player_gw": 20,
}


@pytest.fixture
def namespace():
    return f"test_{uuid.uuid4().hex}"


def get_row_counts(spark, namespace: str) -> list[int]:
    tables = {
        name: spark.sql(f"SELECT * FROM {namespace}.{name}") for name in COLUMN_COUNTS
    }
    assert {name: len(df.columns) for name, df in tables.items()} == COLUMN_COUNTS
    return [df.count() for df in tables.values()]


def test_publishing_replaces_existing_tables_and_views_without_data_loss(
    spark, tmp_path, namespace
):
    warehouse_dir = f"{tmp_path}/warehouse"
    PublishedWarehouse(spark, warehouse_dir, namespace).replace(
        "players", spark.sql("SELECT 'old' AS other_column")
    )
    assert spark.sql(f"SELECT other_column FROM {namespace}.players").collect() == [
        ("old",)
    ]
    spark.range(50).write.saveAsTable(f"{namespace}.teams")
    spark.sql(f"CREATE VIEW {namespace}.player_gw AS SELECT 1 AS one")

    publish_sql_tables(
        spark,
        write_input_folder(tmp_path / "season", **make_season_tables()),
        warehouse_dir,
        namespace,
    )
    assert get_row_counts(spark, namespace) == [7, 6, 2, 4, 6]
    (backup_table,) = spark.catalog.listTables(namespace, "teams_replaced_*")
    assert spark.table(f"{namespace}.{backup_table.name}").count() == 50

    assert publish_sql_tables(
        spark, write_input_folder(tmp_path / "empty"), warehouse_dir, namespace
    ).isEmpty()
    assert get_row_counts(spark, namespace) == [7, 0, 0, 0, 0]


def test_facts_use_minimum_of_each_name_column_and_preserve_duplicates(
    spark, tmp_path, namespace
):
    players = [
        make_element(1, 1, 9, web_name="Zed"),
        make_element(1, 2, 3, web_name="Ábel"),
        make_element(2, None, None),
    ]
    teams = [
        dict(id=1, name="b"),
        dict(id=1, name=None),
        dict(id=2, name="B"),
        dict(id=None, name="A"),
    ]
    types = [
        dict(id=3, singular_name_short="MID"),
        dict(id=None, singular_name_short="ANY"),
    ]
    data_dir = write_input_folder(
        tmp_path,
        snapshot_docs=[
            make_response(
                1,
                "s",
                json.dumps(dict(elements=players, teams=teams, element_types=types)),
            )
        ],
        player_docs=[
            make_response(
                n, player_url(n), history(make_history_entry(n, opponent=opponent_id))
            )
            for n, opponent_id in ((1, 1), (2, None))
        ],
        appearance_store=[
            dict(appearance_key="1_1_1", xg=0.5),
            dict(appearance_key="1.0_1_1", xg=0.9),
        ],
    )
    facts_df = publish_sql_tables(
        spark, data_dir, namespace=namespace, run_date=date(2022, 8, 6)
    )
    assert to_sorted_rows(
        facts_df,
        "player_id",
        "player_name",
        "team_name",
        "position_code",
        "opponent_name",
        "xg",
    ) == [
        *[(1, "Zed", "B", "MID", "b", 0.5)] * 2,
        (2, *[None] * 5),
    ]


def test_query_warehouse_reads_unpublished_tables(spark, tmp_path, namespace):
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    warehouse.replace("plain", spark.range(3))
    warehouse.arrange(
        "split",
        spark.range(4).selectExpr("id", "id % 2 AS odd"),
        catalog.TableLayout(["odd"], "id", 2),
    )
    sql = f"SELECT id, odd FROM {namespace}.plain JOIN {namespace}.split USING (id)"
    assert to_sorted_rows(query_warehouse(spark, str(tmp_path), sql, namespace)) == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_appended_rows_and_partitions_are_visible_in_published_table(
    spark, tmp_path, namespace
):
    warehouse = PublishedWarehouse(spark, str(tmp_path), namespace)
    df = spark.range(4).selectExpr("id", "-id AS day")
    warehouse.arrange("log", df.where("id < 2"), catalog.TableLayout(["day"]))
    assert spark.table(f"{namespace}.log").count() == 2
    warehouse.append("log", df.where("id >= 2"))
    assert to_sorted_rows(spark.table(f"{namespace}.log")) == to_sorted_rows(df)
