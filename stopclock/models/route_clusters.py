"""Cluster routes by their delay distribution."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, col, count, count_if, lit, struct

from stopclock.functions.punctuality import has_arrival_delay
from stopclock.workspace import checkpoint, run_concurrently

# Inclusive delay range, in seconds, for each profile column.
DELAY_BANDS = {
    "early_share": (-math.inf, -61),
    "prompt_share": (-60, 60),
    "behind_share": (61, 300),
    "late_share": (301, 600),
    "very_late_share": (601, math.inf),
}
SEEDS = (1, 2, 3)
MIN_PARTITIONS = 2
ROUTES_PER_PARTITION = 250_000
ROUNDING_DIGITS = 10

type Centre = Sequence[float]


def compute_delay_profiles(facts: DataFrame, min_observations: int = 100) -> DataFrame:
    """Return the fraction of each route's arrival delays that falls in each band."""
    visit_count = count("*")
    shares = (
        (count_if(col("arrival_delay").between(*band)) / visit_count).alias(name)
        for name, band in DELAY_BANDS.items()
    )
    facts_with_delay = facts.where(has_arrival_delay())
    profiles = facts_with_delay.groupBy("route_id").agg(
        visit_count.alias("visits"), *shares
    )
    return profiles.where(col("visits") >= min_observations).drop("visits")


def cluster_routes(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a ``cluster`` label from the best of several k-means runs, ordered by rising delay."""
    profiles = checkpoint(profiles)
    centroids = profiles.select(*DELAY_BANDS).distinct().take(num_clusters + 1)
    if len(centroids) > num_clusters:
        centroids = _fit_best_centroids(profiles, num_clusters)
    sorted_centroids = sorted(sorted(centroids), key=_mean_band_index)
    return profiles.withColumn(
        "cluster", _nearest_cluster_label(sorted_centroids) if centroids else lit(0)
    )


def _fit_best_centroids(profiles: DataFrame, num_clusters: int) -> list[Centre]:
    # k-means initialization samples per partition, so fix the partitioning for reproducibility.
    num_partitions = max(
        MIN_PARTITIONS, math.ceil(profiles.count() / ROUTES_PER_PARTITION)
    )
    partitioned = profiles.repartition(num_partitions, "route_id").sortWithinPartitions(
        "route_id"
    )
    assembler = VectorAssembler(inputCols=list(DELAY_BANDS), outputCol="features")
    features_df = assembler.transform(checkpoint(partitioned))
    fit_jobs = (
        partial(KMeans(k=num_clusters, seed=seed, maxIter=50).fit, features_df)
        for seed in SEEDS
    )
    best_model = min(
        run_concurrently(profiles.sparkSession, *fit_jobs), key=_model_selection_key
    )
    return [
        centroid.round(ROUNDING_DIGITS).tolist()
        for centroid in best_model.clusterCenters()
    ]


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    return model.summary.clusterSizes.count(0), round(
        model.summary.trainingCost, ROUNDING_DIGITS
    )


def _mean_band_index(centre: Centre) -> float:
    return sum(band_index * share for band_index, share in enumerate(centre))


def _nearest_cluster_label(centroids: list[Centre]) -> Column:
    def squared_distance(centre: Centre) -> Column:
        return sum((col(name) - share) ** 2 for name, share in zip(DELAY_BANDS, centre))

    candidates = (
        struct(squared_distance(centroid).alias("distance"), lit(label).alias("label"))
        for label, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))["label"]
