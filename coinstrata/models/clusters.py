"""K-means clustering of assets by market behaviour rather than by rank."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.models.fitting import clip, feature_vector, settled
from coinstrata.operators.cleaning import load_cleaned_history
from coinstrata.operators.joins import broadcast_if_small
from coinstrata.operators.medians import aggregate_with_medians
from coinstrata.runtime import materialize

# Asset profile features: each is the per-asset median of a cleaned column.
PROFILE_MEDIANS = {
    "median_volatility": "price_volatility_24h",
    "median_ath_distance": "distance_from_ath_pct",
    "median_liquidity": "volume_to_mcap_ratio",
}

_ROWS_PER_TASK = 200_000

# Larger values would overflow the sum of squares when computing the variance.
_MAX_FEATURE_VALUE = 1e140


def with_cluster(
    profiles: DataFrame, columns: Sequence[str], n_clusters: int
) -> DataFrame:
    """Add ``cluster_id`` from k-means on the standardised ``columns``, ordered by the first column.

    ``profiles`` must have one row per ``id``. It is read several times and should be materialized.
    """
    values = [
        clip(F.col(name), -_MAX_FEATURE_VALUE, _MAX_FEATURE_VALUE) for name in columns
    ]
    moments = [F.struct(F.avg(value), F.stddev_pop(value)) for value in values]
    n_rows, *feature_stats = profiles.agg(F.count("*"), *moments).first()
    if n_rows < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    scaled = [
        (value - settled(mean)) / (settled(stddev) or 1.0)
        for value, (mean, stddev) in zip(values, feature_stats)
    ]

    # k-means samples initial centroids by position, so partitioning and order must be deterministic.
    points = profiles.repartition(
        math.ceil(n_rows / _ROWS_PER_TASK), "id"
    ).sortWithinPartitions("id")
    model = KMeans(k=n_clusters, seed=0, maxIter=50, tol=0.01).fit(
        points.select(feature_vector(scaled))
    )
    centroids = sorted(
        tuple(map(settled, centroid)) for centroid in model.clusterCenters()
    )

    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (value - coordinate) ** 2 for value, coordinate in zip(scaled, centroid)
        )

    distances = F.array(*map(squared_distance, centroids))
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return profiles.withColumn("cluster_id", nearest.cast("int"))


def cluster_assets(
    cleaned: DataFrame, n_clusters: int = 5, min_rows: int = 10
) -> DataFrame:
    """Cluster assets by median volatility, distance from all-time high and liquidity.

    Cluster 0 has the lowest volatility. Assets with fewer than ``min_rows`` rows or a null median
    are excluded.
    """
    eligible_ids = (
        cleaned.groupBy("id").count().filter(F.col("count") >= min_rows).select("id")
    )
    profiles = aggregate_with_medians(
        cleaned.join(broadcast_if_small(eligible_ids), "id", "left_semi"),
        ["id"],
        {name: F.col(column) for name, column in PROFILE_MEDIANS.items()},
    )
    return with_cluster(
        materialize(profiles.dropna()), list(PROFILE_MEDIANS), n_clusters
    )


def asset_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assets into five behavioural clusters, as an alternative to rank-based segments."""
    return cluster_assets(load_cleaned_history(spark, data_dir))
