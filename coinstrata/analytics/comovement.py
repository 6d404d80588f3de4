"""Asset comovement analysis based on the correlation of daily returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.operators.components import connected_components
from coinstrata.operators.correlation import (
    MIN_COMMON_DAYS,
    build_return_series,
    find_correlation_links,
    find_correlated_pairs,
)
from coinstrata.operators.peers import nearest_peers
from coinstrata.operators.prices import daily_returns
from coinstrata.operators.skew import join_salted
from coinstrata.runtime import materialize
from coinstrata.sources.tables import read_prices

STRONG_CORRELATION = 0.8


def _load_return_series(spark: SparkSession, data_dir: str, min_days: int) -> DataFrame:
    return build_return_series(daily_returns(read_prices(spark, data_dir)), min_days)


def return_correlations(
    spark: SparkSession,
    data_dir: str,
    threshold: float = STRONG_CORRELATION,
    min_days: int = MIN_COMMON_DAYS,
) -> DataFrame:
    """Find all asset pairs whose returns are strongly correlated over their overlapping days."""
    return find_correlated_pairs(
        materialize(_load_return_series(spark, data_dir, min_days)), threshold, min_days
    )


def comovement_groups(
    spark: SparkSession,
    data_dir: str,
    threshold: float = STRONG_CORRELATION,
    min_days: int = MIN_COMMON_DAYS,
) -> DataFrame:
    """Group assets into connected components of the correlation graph, keyed by minimum id.

    Every asset with enough returns gets a row; an asset with no edges forms a singleton group.
    """
    series = materialize(_load_return_series(spark, data_dir, min_days))
    edges = materialize(find_correlation_links(series, threshold, min_days))
    components = connected_components(edges, "id", "fellow").toDF("id", "group_id")
    degrees = edges.groupBy("id").agg(F.sum("links").alias("links"))
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = (
        series.select("id")
        .join(degrees, "id", "left")
        .join(components, "id", "left")
        .withColumn("group_id", F.coalesce("group_id", "id"))
    )
    return (
        join_salted(members, group_sizes, ["group_id"], "left")
        .fillna({"group_size": 1, "links": 0})
        .select("id", "group_id", "group_size", "links")
    )


def approx_similar_assets(
    spark: SparkSession, data_dir: str, count: int = 5, min_days: int = MIN_COMMON_DAYS
) -> DataFrame:
    """Find up to ``count`` approximate nearest neighbours per asset by daily return correlation."""
    return nearest_peers(
        _load_return_series(spark, data_dir, min_days), count, min_days
    )
