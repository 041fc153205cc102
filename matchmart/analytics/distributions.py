"""Exact and approximate distributions of player performance within a competition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.analytics.archive import distinct_facts
from matchmart.operators.ordered import OrderedGroups
from matchmart.operators.skew import broadcast_if_small
from matchmart.runtime import materialize

_PEER_GROUP_KEYS = ["competition", "position_code"]
_PERCENTILES = {
    "points": "points_percentile",
    "ict_index": "ict_percentile",
    "xg": "xg_percentile",
}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Quantile rank error is at most 1/500 of the group size; distinct count error is typically under 1%.
QUANTILE_ACCURACY = 500
SKETCH_LOG_BUCKETS = 14


def position_percentiles(player_archive: DataFrame) -> DataFrame:
    """Compute each appearance's percentiles (cumulative distribution) within its competition and position.

    Percentiles are computed on a histogram of distinct values and joined back. Appearances are
    never sorted by group, so this tolerates any skew across competitions.
    """
    appearances = player_archive.where(
        (F.col("minutes") > 0) & F.col("position_code").isNotNull()
    )
    facts = materialize(
        distinct_facts(
            appearances,
            *_PEER_GROUP_KEYS,
            *(F.col(name).cast("double") for name in _PERCENTILES)
        )
    )

    histogram_keys = [*_PEER_GROUP_KEYS, "figure"]
    values = facts.unpivot(
        _PEER_GROUP_KEYS, list(_PERCENTILES), "figure", "value"
    ).where(F.col("value").isNotNull())
    histogram = materialize(values.groupBy(*histogram_keys, "value").count())
    cumulative_counts = (
        OrderedGroups.of(histogram, histogram_keys, ["value"])
        .running(F.sum, no_better=F.col("count"))
        .rows
    )
    group_sizes = histogram.groupBy(*histogram_keys).agg(F.sum("count").alias("peers"))
    percentiles = cumulative_counts.join(group_sizes, histogram_keys).withColumn(
        "share", F.col("no_better") / F.col("peers")
    )

    lookup_row_counts = histogram.agg(
        *(F.count_if(F.col("figure") == name).alias(name) for name in _PERCENTILES)
    ).first()
    for metric, percentile_column in _PERCENTILES.items():
        lookup = percentiles.where(F.col("figure") == metric).select(
            *_PEER_GROUP_KEYS, "value", "share"
        )
        lookup = broadcast_if_small(
            lookup.toDF(*_PEER_GROUP_KEYS, metric, percentile_column),
            lookup_row_counts[metric],
        )
        facts = facts.join(lookup, [*_PEER_GROUP_KEYS, metric], "left")
    return facts.select(
        "player_id", "fixture_id", *_PEER_GROUP_KEYS, *_PERCENTILES.values()
    )


def approx_position_quantiles(player_archive: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the ICT index per competition and position."""
    rated_appearances = player_archive.where(
        (F.col("minutes") > 0) & F.col("ict_index").isNotNull()
    )
    quantiles = F.percentile_approx(
        "ict_index", list(_QUANTILES.values()), QUANTILE_ACCURACY
    )
    groups = distinct_facts(rated_appearances, *_PEER_GROUP_KEYS, "ict_index").groupBy(
        *_PEER_GROUP_KEYS
    )
    return groups.agg(
        F.count("*").alias("performances"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES))
    )


def approx_distinct_players(player_archive: DataFrame) -> DataFrame:
    """Estimate how many distinct players appeared per competition and month; null marks a rolled-up dimension.

    The archive is scanned once into one HyperLogLog sketch per cell, and the rollups merge those sketches.
    """
    month = F.trunc(F.col("kickoff_time").cast("date"), "month").alias("month_start")
    sketch = F.hll_sketch_agg("player_id", SKETCH_LOG_BUCKETS).alias("sketch")
    monthly_sketches = (
        player_archive.where(F.col("minutes") > 0)
        .groupBy("competition", month)
        .agg(sketch)
    )
    player_count = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players")
    grouping_sets = [["competition", "month_start"], ["competition"], ["month_start"]]
    # The grand total is aggregated separately so that it exists even when there are no appearances.
    grouped = monthly_sketches.groupingSets(
        grouping_sets, "competition", "month_start"
    ).agg(player_count)
    return grouped.unionByName(
        monthly_sketches.agg(player_count), allowMissingColumns=True
    )
