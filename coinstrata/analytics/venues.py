"""Cross-venue analytics: price spreads, turnover shares and trade deviations from snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstrata.functions.numbers import percent_above
from coinstrata.functions.times import floor_time
from coinstrata.operators.as_of import join_as_of
from coinstrata.operators.prices import listed_prices
from coinstrata.operators.ticks import deduplicate_ticks, filter_valid_ticks
from coinstrata.sources.tables import read_snapshots, read_table


def spreads_by_minute(ticks: DataFrame) -> DataFrame:
    """Compute the cross-venue spread per asset and minute from each venue's last valid tick."""
    # Duplicates cannot change which tick is last, so there is no need to deduplicate first.
    last_tick = F.max(F.struct("traded_at", "tick_id", "price"))
    return (
        ticks.groupBy(
            "asset_id", floor_time(F.col("traded_at"), 1).alias("minute_start"), "venue"
        )
        .agg(
            last_tick["traded_at"].alias("traded_at"), last_tick["price"].alias("price")
        )
        .groupBy("asset_id", "minute_start")
        .agg(
            F.count("*").alias("venues"),
            F.min(F.struct("price", "venue"))["venue"].alias("buy_venue"),
            F.min("price").alias("buy_price"),
            F.min(F.struct(-F.col("price"), "venue"))["venue"].alias("sell_venue"),
            F.max("price").alias("sell_price"),
        )
        .filter(F.col("venues") > 1)
        .withColumn(
            "spread_pct", percent_above(F.col("sell_price"), F.col("buy_price"))
        )
    )


def venue_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best buy and sell venues per asset and minute with trades on multiple venues."""
    return spreads_by_minute(
        filter_valid_ticks(read_table(spark, data_dir, "exchange_ticks"))
    )


def liquidity_by_venue(ticks: DataFrame) -> DataFrame:
    """Aggregate daily trades per asset and venue, with turnover share and market-wide VWAP."""
    by_asset_day = Window.partitionBy("trade_date", "asset_id")
    turnover = F.col("turnover")
    quantity = F.col("total_quantity")
    market_turnover = F.sum(turnover).over(by_asset_day)
    return (
        deduplicate_ticks(
            filter_valid_ticks(ticks),
            "asset_id",
            "venue",
            "traded_at",
            "price",
            "quantity",
        )
        .groupBy(
            F.col("traded_at").cast("date").alias("trade_date"), "asset_id", "venue"
        )
        .agg(
            F.count("*").alias("ticks"),
            F.sum("quantity").alias("total_quantity"),
            F.sum(F.col("price") * F.col("quantity")).alias("turnover"),
        )
        .withColumns(
            {
                "avg_price": turnover / quantity,
                "market_avg_price": market_turnover
                / F.sum(quantity).over(by_asset_day),
                "turnover_share": F.try_divide(turnover, market_turnover),
            }
        )
    )


def venue_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily turnover and volume-weighted average price (VWAP) per asset and venue."""
    return liquidity_by_venue(read_table(spark, data_dir, "exchange_ticks"))


def compare_with_snapshots(
    ticks: DataFrame, raw: DataFrame, max_age_hours: int = 24
) -> DataFrame:
    """As-of join trades to snapshot prices within ``max_age_hours`` and compute the deviation."""
    trades = filter_valid_ticks(ticks).select(
        "tick_id", "asset_id", "venue", "traded_at", "price"
    )
    valid_prices = listed_prices(raw).filter(F.col("price") > 0)
    quotes = valid_prices.toDF("asset_id", "quote_at", "quote_price")
    joined = join_as_of(
        trades, quotes, "asset_id", "traded_at", "quote_at", max_age_hours
    )
    return joined.withColumn(
        "deviation_pct", percent_above(F.col("price"), F.col("quote_price"))
    )


def tick_snapshot_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trade's deviation from the latest snapshot price in the preceding 24 hours."""
    ticks = read_table(spark, data_dir, "exchange_ticks")
    return compare_with_snapshots(ticks, read_snapshots(spark, data_dir))
