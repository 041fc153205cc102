"""Rolling-average features for forecasting. Each day's features use only earlier days to prevent data leakage."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.functions.aggregates import zero_if_null
from matchmart.operators.skew import split_oversized_groups


@dataclass(frozen=True)
class RollingAverages:
    """Smoothed averages of metrics over a player's or team's previous match days.

    `priors` maps each metric to its prior mean, which is weighted as `prior_weight` rows and so
    dominates when there is little history. `spans` gives each lookback window's length in match
    days, or None for an unbounded window.
    """

    priors: Mapping[str, float]
    spans: Mapping[str, int | None]
    prior_weight: float

    def columns(self, prefix: str = "") -> list[str]:
        """Return the output column names, formatted as `<prefix><span>_<metric>`."""
        return [
            f"{prefix}{span}_{metric}" for span in self.spans for metric in self.priors
        ]

    def by_day(self, df: DataFrame, key: str) -> DataFrame:
        """Return the averages per `key` and `day`. A row with all-null metrics adds its day but no observation.

        Rows are pre-aggregated by day, so a window partition holds at most one row per calendar
        day, no matter how many input rows the key has.
        """
        sums = (F.sum(name).alias(name) for name in ("_observed", *self.priors))
        daily_totals = self._marked(df).groupBy(key, "day").agg(*sums)
        return self._with_averages(daily_totals, key).select(
            key, "day", *self.columns()
        )

    def added_to(self, df: DataFrame, key: str, sized_by: DataFrame) -> DataFrame:
        """Add the rolling averages per `key` to `df`. Only oversized keys are pre-aggregated with `by_day`."""
        normal_groups, oversized_groups, _ = split_oversized_groups(df, [key], sized_by)
        result = self._with_averages(self._marked(normal_groups), key)
        if oversized_groups is None:
            return result
        return result.unionByName(
            self.attach(oversized_groups, self.by_day(oversized_groups, key), key)
        )

    def attach(
        self, df: DataFrame, daily_averages: DataFrame, key: str, prefix: str = ""
    ) -> DataFrame:
        """Left-join the output of `by_day` on `key` and `day`, using the priors for null or unmatched keys."""
        defaults = dict(zip(self.columns(prefix), cycle(self.priors.values())))
        return df.join(
            daily_averages.toDF(key, "day", *defaults), [key, "day"], "left"
        ).fillna(defaults)

    def _marked(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_observed", F.coalesce(*self.priors).isNotNull().cast("int")
        )

    def _with_averages(self, df: DataFrame, key: str) -> DataFrame:
        def smoothed_average(metric: str, days: int | None) -> Column:
            start = -days if days else Window.unboundedPreceding
            lookback_window = (
                Window.partitionBy(key).orderBy("_day_no").rangeBetween(start, -1)
            )
            metric_sum, count = (
                zero_if_null(F.sum(name).over(lookback_window))
                for name in (metric, "_observed")
            )
            return (metric_sum + self.priors[metric] * self.prior_weight) / (
                count + self.prior_weight
            )

        ranked = df.withColumn(
            "_day_no", F.dense_rank().over(Window.partitionBy(key).orderBy("day"))
        )
        averages = (
            smoothed_average(metric, days)
            for days in self.spans.values()
            for metric in self.priors
        )
        return ranked.withColumns(dict(zip(self.columns(), averages))).drop(
            "_observed", "_day_no"
        )
