"""Trade feed latency metrics per venue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.functions.quantiles import quantile_columns
from coinstrata.functions.times import seconds_between
from coinstrata.operators.ticks import deduplicate_ticks
from coinstrata.sources.tables import read_table


def estimate_latency(ticks: DataFrame, target_seconds: float = 5) -> DataFrame:
    """Compute exact late-tick counts and approximate latency quantiles per arrival date and venue.

    The rank error of each quantile is at most 0.05% of the group's tick count.
    """
    latency = F.col("latency")
    return (
        deduplicate_ticks(ticks, "venue", "traded_at", "received_at")
        .withColumn(
            "latency", seconds_between(F.col("traded_at"), F.col("received_at"))
        )
        .groupBy(F.col("received_at").cast("date").alias("received_date"), "venue")
        .agg(
            F.count("*").alias("ticks"),
            F.count_if(latency >= target_seconds).alias("late_ticks"),
            *quantile_columns(latency, "latency", (50, 95, 99), accuracy=2000),
        )
    )


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each venue's feed latency against the five-second delivery target."""
    return estimate_latency(read_table(spark, data_dir, "exchange_ticks"))
