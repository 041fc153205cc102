"""Weekly team totals, updated incrementally from a stream of player facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions.aggregates import total
from matchmart.streaming.job import StreamJob

_SUM_COLUMNS = ("points", "goals", "assists", "xg", "xa")


class WeeklyTeamTotals(StreamJob):
    """Sums player facts by team and week (Friday to Thursday), deduplicated by player and fixture."""

    inputs = ("player_archive",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = self.table("weekly_totals")

    def prepare(self, df: DataFrame) -> DataFrame:
        """Deduplicate and aggregate the facts. Each micro-batch emits the new totals for the affected weeks."""
        week_start = F.next_day(
            F.date_sub(F.col("kickoff_time").cast("date"), 7), "Fri"
        )
        with_week_df = df.withColumns(
            {"week_start": week_start, "goals": F.col("goals_scored")}
        )
        facts_df = with_week_df.select(
            "player_id", "fixture_id", "team_id", "week_start", "minutes", *_SUM_COLUMNS
        )
        weekly_groups = facts_df.dropDuplicates(["player_id", "fixture_id"]).groupBy(
            "team_id", "week_start"
        )
        appearances = F.count_if(F.col("minutes") > 0).alias("appearances")
        return weekly_groups.agg(
            appearances, *(total(name).alias(name) for name in _SUM_COLUMNS)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the totals for each team and week in the micro-batch."""
        self.totals.replace(batch_df.select("team_id", "week_start"), batch_df)

    def result(self) -> DataFrame:
        """Return the totals per team and week."""
        return self.totals.read()
