"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and a chain of n nodes converges in about log n iterations. Every join is salted
to spread the edges of high-degree nodes across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.operators.skew import join_salted
from coinstrata.runtime import as_table


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_salted(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_salted(edges, _min_neighbours(edges), ["node"])
    return joined.select(source_node.alias("node"), F.col("least").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("edges"), F.min("side").alias("side")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()


def connected_components(input_edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node in its component. Roots have no row."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    # Unlike checkpointing, writing to Parquet resets size estimates, which compound each iteration.
    edges = as_table(
        input_edges.filter(F.col(src) != F.col(dst)).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges):
        edges = as_table(_small_star(_large_star(edges).distinct()).distinct())
    return edges
