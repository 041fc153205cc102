"""Register warehouse tables in the Spark catalog so they can be queried with SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions.keys import DEFAULT_SITES, Sites
from matchmart.jobs.api_tables import CSV_FOLDERS
from matchmart.jobs.appearances import APPEARANCES
from matchmart.jobs.refresh import refresh_from_tables
from matchmart.operators.skew import prepare_skew_join_lookup
from matchmart.runtime import new_scratch_folder
from matchmart.settings import LAST_SAVED_DAY, SEASON_START
from matchmart.sinks.catalog import quoted
from matchmart.sinks.folders import list_entry_names
from matchmart.sinks.warehouse import PublishedWarehouse
from matchmart.sources.tables import InputFolder

DEFAULT_NAMESPACE = "matchmart"


def dashboard_facts(spark: SparkSession, namespace: str) -> DataFrame:
    """Enrich `player_gw` with dimension names and expected goals and assists, reading from the catalog tables.

    Duplicate dimension IDs resolve to the minimum name to prevent join fan-out.
    """
    tables = {
        name: spark.table(quoted(namespace, name))
        for name in (APPEARANCES, *CSV_FOLDERS)
    }

    def build_name_lookup(
        table: str, column: str, join_key: str, alias: str
    ) -> DataFrame:
        return prepare_skew_join_lookup(
            tables[table]
            .groupBy(F.col("id").alias(join_key))
            .agg(F.min(column).alias(alias))
        )

    players = tables["players"].withColumnsRenamed(
        {"id": "player_id", "web_name": "player_name"}
    )
    players = players.join(
        build_name_lookup("teams", "name", "team", "team_name"), "team", "left"
    )
    positions = build_name_lookup(
        "element_types", "singular_name_short", "element_type", "position_code"
    )
    labels = ("player_name", "team_name", "position_code")
    by_player = players.join(positions, "element_type", "left").groupBy("player_id")
    expected_metrics = tables[APPEARANCES].select(
        F.col("appearance_key").alias("player_fixture_id"), "xg", "npxg", "xa"
    )
    facts = (
        tables["player_gw"]
        .join(
            prepare_skew_join_lookup(
                by_player.agg(*(F.min(label).alias(label) for label in labels))
            ),
            "player_id",
            "left",
        )
        .join(
            build_name_lookup("teams", "name", "opponent_id", "opponent_name"),
            "opponent_id",
            "left",
        )
        .join(expected_metrics, "player_fixture_id", "left")
    )
    return facts.select(
        *("player_id", "fixture_id", "gw", *labels, "opponent_name"),
        *("minutes", "goals_scored", "assists", "xg", "npxg", "xa"),
    )


def publish_sql_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
    start: date = SEASON_START,
    run_date: date = LAST_SAVED_DAY,
    strict: bool = False,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Refresh the Parquet warehouse at `output_dir`, register its tables in `namespace`, and return dashboard facts.

    `appearances`, `players`, `teams`, `element_types`, `player_gw` and the run's audit tables replace any catalog
    entries with the same names, even when empty. The job is safe to rerun after an interruption at any point.
    """
    warehouse = PublishedWarehouse(
        spark, output_dir or new_scratch_folder(spark, "warehouse"), namespace
    )
    refresh_from_tables(
        spark, InputFolder(spark, data_dir), warehouse, start, run_date, strict, sites
    )
    # An empty load skips writing this table, so it may not be registered in the session yet.
    warehouse.publish(APPEARANCES)
    return dashboard_facts(spark, namespace)


def query_warehouse(
    spark: SparkSession, data_dir: str, sql: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Register all tables of the Parquet warehouse at `data_dir` in `namespace`, then run a Spark SQL statement."""
    warehouse = PublishedWarehouse(spark, data_dir, namespace)
    for table in filter(warehouse.exists, list_entry_names(spark, data_dir)):
        warehouse.publish(table)
    return spark.sql(sql)
