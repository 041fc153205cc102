"""Statistical profiles of regular players, for similarity search and playing style clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.analytics.archive import distinct_facts
from matchmart.functions.aggregates import total
from matchmart.operators.neighbours import find_nearest_neighbours
from matchmart.runtime import materialize
from matchmart.settings import MIN_REGULAR_PLAYER_MINUTES

PER_90_METRICS = ("xg", "xa", "influence", "bps", "saves")

SEED = 7
PLAYERS_PER_PARTITION = 500_000
MIN_PARTITIONS = 8

# A standard deviation this small relative to the mean is floating-point noise in a constant metric.
_EPSILON = 1e-12


def build_player_profiles(player_archive: DataFrame) -> DataFrame:
    """Return `player_id`, `minutes` and a `vector` of `PER_90_METRICS` z-scores for each regular player."""
    facts_by_player = distinct_facts(
        player_archive, "minutes", *PER_90_METRICS
    ).groupBy("player_id")
    player_totals = facts_by_player.agg(
        *(total(name).alias(name) for name in ("minutes", *PER_90_METRICS))
    )
    regular_players = player_totals.where(
        F.col("minutes") >= MIN_REGULAR_PLAYER_MINUTES
    )
    rates = materialize(
        regular_players.withColumns(
            {name: F.col(name) * 90 / F.col("minutes") for name in PER_90_METRICS}
        )
    )
    moments = rates.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in PER_90_METRICS)
    ).first()
    z_scores = (
        (
            (F.col(name) - mean) / stddev
            if stddev and stddev > _EPSILON * abs(mean)
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(PER_90_METRICS, moments)
    )
    return rates.select("player_id", "minutes", F.array(*z_scores).alias("vector"))


def find_similar_players(
    player_archive: DataFrame, num_neighbours: int = 5
) -> DataFrame:
    """Return each regular player's `num_neighbours` nearest neighbours across all leagues, by profile distance."""
    profiles = build_player_profiles(player_archive).select(
        F.col("player_id").alias("id"), "vector"
    )
    return find_nearest_neighbours(
        profiles, len(PER_90_METRICS), num_neighbours
    ).withColumnRenamed("id", "player_id")


def cluster_player_styles(
    player_archive: DataFrame, num_clusters: int = 6
) -> DataFrame:
    """Cluster regular players into `num_clusters` styles with k-means; `distance` is to the assigned centroid."""
    profiles = build_player_profiles(player_archive)
    num_players = profiles.count()
    if num_players:
        # K-means initialization samples per partition, so partition and sort deterministically for reproducibility.
        num_partitions = max(num_players // PLAYERS_PER_PARTITION, MIN_PARTITIONS)
        sorted_profiles = profiles.repartition(
            num_partitions, "player_id"
        ).sortWithinPartitions("player_id")
        training = materialize(
            sorted_profiles.withColumn("features", array_to_vector("vector"))
        )
        kmeans = KMeans(
            k=num_clusters, seed=SEED, maxIter=100, tol=0.005, predictionCol="style"
        )
        clustered = kmeans.fit(training).transform(training)
    else:
        clustered = profiles.withColumn("style", F.lit(0))
    dimensions = range(len(PER_90_METRICS))
    centroids = clustered.groupBy("style").agg(
        F.array(*(F.avg(F.col("vector")[dim]) for dim in dimensions)).alias("centre")
    )
    distance = F.sqrt(
        sum((F.col("vector")[dim] - F.col("centre")[dim]) ** 2 for dim in dimensions)
    ).alias("distance")
    # Safe to broadcast: there is only one centroid per style.
    return clustered.join(F.broadcast(centroids), "style").select(
        "player_id", "minutes", "style", distance
    )
