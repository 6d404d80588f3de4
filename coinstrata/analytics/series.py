"""Per-asset price time series: OHLC bars, returns, volatility, drawdowns, breakouts and trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstrata.functions.numbers import parse_number, percent_above
from coinstrata.operators import prices
from coinstrata.operators.cleaning import load_cleaned_history
from coinstrata.operators.ordered import (
    top_n_per_group,
    bucket_by_day,
    with_preceding_aggregates,
)
from coinstrata.operators.prices import calendar_window, daily_closes
from coinstrata.operators.smoothing import with_exponential_averages
from coinstrata.operators.snapshots import deduplicate_assets
from coinstrata.sources.tables import read_prices, read_snapshots


def build_bars(cleaned: DataFrame) -> DataFrame:
    """Build daily OHLC bars per asset, including the closing market cap, volume and rank."""
    price = F.col("current_price")
    close_columns = {
        "close_price": "current_price",
        "close_market_cap": "market_cap",
        "close_volume": "total_volume",
        "close_rank": "market_cap_rank",
    }
    return (
        deduplicate_assets(cleaned, *close_columns.values())
        .filter(price > 0)
        .groupBy("id", prices.market_date())
        .agg(
            F.count("*").alias("quotes"),
            F.min_by(price, "fetched_at").alias("open_price"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            *(
                F.max_by(column, "fetched_at").alias(name)
                for name, column in close_columns.items()
            ),
        )
    )


def daily_asset_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cleaned history into one OHLC bar per asset and day."""
    return build_bars(load_cleaned_history(spark, data_dir))


def with_period_returns(
    raw: DataFrame, periods: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute N-day returns for each period; null if there is no close exactly N days earlier."""
    close = F.col("close_price")
    returns = {
        f"return_{days}d": close / F.max(close).over(calendar_window(-days, -days)) - 1
        for days in periods
    }
    return daily_closes(raw).withColumns(returns)


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's 1-, 7- and 30-day returns from the derived daily closes."""
    return with_period_returns(read_prices(spark, data_dir))


def forward_fill_daily_closes(raw: DataFrame) -> DataFrame:
    """Forward-fill missing days between each asset's first and last close, tracking staleness."""
    closes = daily_closes(raw)
    observed_closes = closes.withColumnRenamed("market_date", "price_date")
    return prices.forward_fill(observed_closes, ["id"], "price_date").select(
        "id",
        "market_date",
        "close_price",
        "price_date",
        F.datediff("market_date", "price_date").alias("stale_days"),
    )


def filled_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled daily closes, for charts and joins that need a row for every day."""
    return forward_fill_daily_closes(read_prices(spark, data_dir))


def rolling_statistics(raw: DataFrame, periods: Sequence[int] = (7, 30)) -> DataFrame:
    """Compute the mean close and daily return volatility over trailing calendar-day windows."""
    metrics = {
        "avg_close": F.avg("close_price"),
        "returns": F.count("daily_return"),
        "volatility": F.stddev_samp("daily_return"),
    }
    rolling_columns = [
        metric.over(calendar_window(1 - days, 0)).alias(f"{name}_{days}d")
        for name, metric in metrics.items()
        for days in periods
    ]
    series = prices.with_daily_return(daily_closes(raw))
    return series.select("id", "market_date", *rolling_columns)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's 7- and 30-day moving average and realised volatility."""
    return rolling_statistics(read_prices(spark, data_dir))


def compute_max_drawdowns(raw: DataFrame) -> DataFrame:
    """Compute each asset's maximum drawdown in percent, with peak, trough and recovery dates."""
    by_asset = Window.partitionBy("id")
    close = F.col("close_price")
    day = F.col("market_date")
    running_peak = F.max(F.struct(close, day)).over(by_asset.orderBy(day))
    drawdown = F.struct(
        percent_above(close, F.col("peak.close_price")).alias("pct"), day, "peak"
    )
    recovered = (day > F.col("worst.market_date")) & (
        close >= F.col("worst.peak.close_price")
    )
    has_drawdown = F.col("worst.pct") < 0
    return (
        daily_closes(raw)
        .withColumn("peak", running_peak)
        .withColumn("worst", F.min(drawdown).over(by_asset))
        .groupBy("id")
        .agg(
            F.min("worst.pct").alias("max_drawdown_pct"),
            F.min(F.when(has_drawdown, F.col("worst.peak.market_date"))).alias(
                "peak_date"
            ),
            F.min(F.when(has_drawdown, F.col("worst.market_date"))).alias(
                "trough_date"
            ),
            F.min(F.when(has_drawdown & recovered, day)).alias("recovery_date"),
        )
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each asset's maximum drawdown and its recovery date, if any."""
    return compute_max_drawdowns(read_prices(spark, data_dir))


def find_top_movers(raw: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` gainers and ``top_n`` losers by daily return."""
    daily_return = F.col("daily_return")
    movers = (
        prices.daily_returns(raw)
        .filter(daily_return != 0)
        .withColumn("mover_side", F.when(daily_return > 0, "gainer").otherwise("loser"))
    )
    group_keys = ["market_date", "mover_side"]
    top_movers = top_n_per_group(
        movers, group_keys, [F.abs(daily_return).desc(), "id"], top_n
    )
    return top_movers.select(
        *group_keys, "list_position", "id", "close_price", daily_return
    )


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten gainers and top ten losers for each day."""
    return find_top_movers(read_prices(spark, data_dir))


def find_breakouts(raw: DataFrame) -> DataFrame:
    """Find snapshots where an asset's price exceeds all its earlier prices and reported highs."""
    price = F.col("price")
    previous_high = F.col("previous_high")
    highs = (
        raw.filter(F.col("id").isNotNull())
        .groupBy("id", "fetched_at")
        .agg(
            F.max(parse_number(F.col("current_price"))).alias("price"),
            F.max(parse_number(F.col("ath"))).alias("ath"),
        )
    )
    with_previous_high = with_preceding_aggregates(
        bucket_by_day(highs, raw),
        ["id"],
        ["fetched_at"],
        previous_high=(F.max, F.greatest(price, "ath")),
    )
    return with_previous_high.filter(
        (previous_high > 0) & (price > previous_high)
    ).select(
        "id",
        "fetched_at",
        price,
        previous_high,
        percent_above(price, previous_high).alias("breakout_pct"),
    )


def new_all_time_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every new all-time high and its percentage increase over the previous high."""
    return find_breakouts(read_snapshots(spark, data_dir))


def compute_ema_signals(
    raw: DataFrame, fast_span: int = 12, slow_span: int = 26, tolerance: float = 0.001
) -> DataFrame:
    """Compute fast and slow exponential moving averages (EMAs) and a trend signal for each quote.

    An EMA with a span of n quotes uses a smoothing factor of 2 / (n + 1).
    """
    quotes = bucket_by_day(prices.get_quotes(raw), raw)
    alphas = {"fast_average": 2 / (fast_span + 1), "slow_average": 2 / (slow_span + 1)}
    fast_ema, slow_ema = map(F.col, alphas)
    signal = (
        F.when(fast_ema > (1 + tolerance) * slow_ema, "up")
        .when(fast_ema < (1 - tolerance) * slow_ema, "down")
        .otherwise("flat")
    )
    smoothed = with_exponential_averages(
        quotes, ["id"], ["fetched_at"], "price", alphas
    )
    return smoothed.withColumn("trend_signal", signal)


def smoothed_trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each asset's trend as up, down or flat at every quote."""
    return compute_ema_signals(read_prices(spark, data_dir))
