"""A price change feed, updated incrementally from a stream of API snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.operators.ordered import OrderedGroups
from matchmart.operators.reshape import with_column_evaluated_once
from matchmart.operators.skew import prepare_skew_join_lookup
from matchmart.plans.player_versions import extract_player_observations
from matchmart.sources.game_api import parse_snapshots
from matchmart.sources.responses import FETCH_ORDER, is_successful
from matchmart.streaming.job import StreamJob

_PERIOD_KEY = ["player_id", "week"]


def _filter_changed_quotes(field: str, offset: int) -> Column:
    """Filter `quotes` to the elements whose `field` differs from that of the element at relative `offset`."""
    return F.filter(
        "quotes",
        lambda quote, i: ~quote[field].eqNullSafe(F.get("quotes", i + offset)[field]),
    )


class PriceChanges(StreamJob):
    """Records each price that differs from the player's previous price, in fetch order.

    The state holds every price quote, because a late snapshot can fall between any two. It is keyed by player
    and week so that entries do not grow over the season. Each week's first price and subsequent changes are
    written to the `steps` table, from which changes across weeks are derived.
    """

    inputs = ("snapshot_docs",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.steps, self.changes = self.table("steps"), self.table("price_changes")

    def prepare(self, df: DataFrame) -> DataFrame:
        """Collect the distinct `quotes` for each player and week into a sorted array."""
        prices_df = extract_player_observations(
            parse_snapshots(df.where(is_successful()))
        ).where(F.col("price").isNotNull())
        weekly_groups = prices_df.withColumn(
            "week", F.trunc(F.col("fetched_at").cast("date"), "week")
        ).groupBy(*_PERIOD_KEY)
        return weekly_groups.agg(
            F.sort_array(
                F.collect_set(F.struct(*FETCH_ORDER, "entry_no", "price"))
            ).alias("quotes")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Replace the `steps` rows for the updated weeks, then recompute price changes for the affected players."""
        deduplicated_df = with_column_evaluated_once(
            batch_df, "quotes", _filter_changed_quotes("fetch_id", 1)
        )
        new_steps_df = deduplicated_df.select(
            *_PERIOD_KEY, F.inline(_filter_changed_quotes("price", -1))
        ).drop("entry_no")
        self.steps.replace(batch_df.select(*_PERIOD_KEY), new_steps_df)

        player_ids_df = batch_df.select("player_id").distinct()
        steps_df = self.steps.read().join(
            prepare_skew_join_lookup(player_ids_df), "player_id", "left_semi"
        )
        player_groups = OrderedGroups.of(steps_df, ["player_id"], FETCH_ORDER)
        lagged_df = player_groups.look_back(
            1, lambda window: {"old_price": F.lag("price").over(window)}
        ).rows
        changes_df = lagged_df.where(F.col("price") != F.col("old_price")).select(
            "player_id", "fetch_id", "fetched_at", "old_price", "price"
        )
        self.changes.replace(
            player_ids_df,
            changes_df.withColumnsRenamed(
                {"fetched_at": "changed_at", "price": "new_price"}
            ),
        )

    def result(self) -> DataFrame:
        """Return the price changes."""
        return self.changes.read()
