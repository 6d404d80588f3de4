"""Market manipulation detection. Warnings need analyst review and are not proof of manipulation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstrata.functions.numbers import percent_above
from coinstrata.functions.times import floor_time
from coinstrata.operators.cleaning import load_cleaned_history
from coinstrata.operators.prices import calendar_window, market_date, rolling_median
from coinstrata.operators.ticks import filter_valid_ticks
from coinstrata.sources.tables import read_table


def detect_pump_and_dumps(
    cleaned: DataFrame,
    min_rise: float = 0.25,
    min_volume_ratio: float = 4,
    min_retracement: float = 0.6,
) -> DataFrame:
    """Detect high-volume price spikes that rise far above an asset's baseline and quickly reverse.

    The baseline is the median close from eight to three days before the peak, which excludes the
    run-up. Within two days, a close must retrace at least the fraction ``min_retracement`` of the
    rise.
    """
    price = F.col("current_price")
    # A price far outside its own 24-hour range is a data error, not a trade.
    is_price_error = (price > 2 * F.col("high_24h")) | (price < F.col("low_24h") / 2)
    is_valid = (price > 0) & ~F.coalesce(is_price_error, F.lit(False))
    daily_stats = (
        cleaned.filter(F.col("id").isNotNull())
        .groupBy("id", market_date())
        .agg(
            F.max(
                F.when(is_valid, F.struct(price, "total_volume", "fetched_at"))
            ).alias("peak"),
            F.max(
                F.when(is_valid, F.struct("fetched_at", price, "total_volume"))
            ).alias("close"),
        )
        .withColumns(
            {
                "level": rolling_median("close.current_price", -8, -3),
                "usual_volume": rolling_median("close.total_volume", -8, -3),
                "highest_nearby": F.max("peak").over(calendar_window(-2, 2)),
                "lowest_after": F.min("close.current_price").over(
                    calendar_window(0, 2)
                ),
            }
        )
    )
    peak = F.col("peak.current_price")
    baseline = F.col("level")
    volume_ratio = F.try_divide("peak.total_volume", "usual_volume")
    retracement = F.try_divide(peak - F.col("lowest_after"), peak - baseline)
    evidence = F.format_string(
        "volume %.1f times the usual; %.0f%% of the rise was lost within two days",
        volume_ratio,
        retracement * 100,
    )
    is_suspicious = (
        (F.col("peak") == F.col("highest_nearby"))
        & (peak >= (1 + min_rise) * baseline)
        & (volume_ratio >= min_volume_ratio)
        & (retracement >= min_retracement)
    )
    return daily_stats.filter(is_suspicious).select(
        F.col("id").alias("asset_id"),
        F.lit(None).cast("string").alias("venue"),
        *_warning_columns(
            "pump_and_dump", F.col("peak.fetched_at"), peak, baseline, evidence
        ),
    )


def detect_venue_price_outliers(
    ticks: DataFrame,
    minutes: int = 30,
    min_deviation: float = 0.03,
    min_other_venues: int = 2,
) -> DataFrame:
    """Detect venue highs and lows far outside the other venues' range, per asset and time bucket.

    The deviation must also be at least the width of that range, to avoid false positives in a
    volatile market.
    """
    bucket_keys = ["asset_id", "period_start"]
    venue_ranges = (
        filter_valid_ticks(ticks)
        .withColumn("period_start", floor_time(F.col("traded_at"), minutes))
        .groupBy(*bucket_keys, "venue")
        .agg(
            F.min(F.struct("price", "traded_at")).alias("low"),
            F.max(F.struct("price", "traded_at")).alias("high"),
        )
    )
    by_venue = Window.partitionBy(*bucket_keys).orderBy("venue")
    other_venues = (
        by_venue.rowsBetween(Window.unboundedPreceding, -1),
        by_venue.rowsBetween(1, Window.unboundedFollowing),
    )
    with_bounds = venue_ranges.withColumns(
        {
            "witnesses": F.count("*").over(Window.partitionBy(*bucket_keys)) - 1,
            "floor": F.least(
                *(F.min("low.price").over(frame) for frame in other_venues)
            ),
            "ceiling": F.greatest(
                *(F.max("high.price").over(frame) for frame in other_venues)
            ),
        }
    )
    low = F.col("low")
    high = F.col("high")
    price = F.col("trade.price")
    extremes = F.when(low["price"] < high["price"], F.array(low, high)).otherwise(
        F.array(low)
    )
    lower, upper = F.col("floor"), F.col("ceiling")
    clamped = F.least(F.greatest(price, lower), upper)
    evidence = F.format_string(
        "%d other venues traded from %s to %s", "witnesses", lower, upper
    )
    return (
        with_bounds.filter(F.col("witnesses") >= min_other_venues)
        .withColumn("trade", F.explode(extremes))
        .filter(
            F.abs(price - clamped) >= F.greatest(min_deviation * clamped, upper - lower)
        )
        .select(
            "asset_id",
            "venue",
            *_warning_columns(
                "lone_venue_price", F.col("trade.traded_at"), price, clamped, evidence
            ),
        )
    )


def _warning_columns(
    warning_type: str,
    observed_at: Column,
    price: Column,
    expected_price: Column,
    evidence: Column,
) -> list[Column]:
    return [
        observed_at.alias("observed_at"),
        F.lit(warning_type).alias("warning_type"),
        price.alias("price"),
        expected_price.alias("expected_price"),
        percent_above(price, expected_price).alias("deviation_pct"),
        evidence.alias("evidence"),
    ]


def manipulation_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report suspected pump-and-dumps and single-venue price outliers."""
    pumps = detect_pump_and_dumps(load_cleaned_history(spark, data_dir))
    return pumps.unionByName(
        detect_venue_price_outliers(read_table(spark, data_dir, "exchange_ticks"))
    )
