"""Portfolio valuation, profit attribution and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstrata.functions.numbers import finite_or_null, is_positive_finite
from coinstrata.functions.times import time_literal
from coinstrata.operators.ordered import (
    bucket_by_range,
    with_preceding_aggregates,
    with_group_aggregates,
)
from coinstrata.operators.prices import (
    forward_fill,
    daily_closes,
    daily_returns,
    latest_prices,
)
from coinstrata.operators.skew import transform_by_group_size, join_salted
from coinstrata.operators.snapshots import latest_fetch_time
from coinstrata.runtime import materialize, materialize_with_metrics
from coinstrata.sources.tables import read_prices, read_table

# Two digits below Spark's maximum decimal precision, so subtraction preserves the scale of 8.
_QUANTITY_TYPE = "decimal(36,8)"


def _deduplicate_trades(trades: DataFrame, *columns: str) -> DataFrame:
    return trades.select(
        "trade_id", "portfolio_id", "asset_id", "quantity", *columns
    ).distinct()


def compute_daily_valuations(trades: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute each portfolio's daily holdings and value from its first trade to the last snapshot.

    Closes are forward-filled with no staleness limit. Unpriced holdings are counted, not valued.
    """
    end_date = time_literal(latest_fetch_time(raw)).cast("date")

    # Net trades by day first, so the window sees at most one row per position per day.
    position_key = ["portfolio_id", "asset_id"]
    cumulative_window = Window.partitionBy(*position_key).orderBy("trade_date")
    position_changes = materialize(
        _deduplicate_trades(trades, "traded_at")
        .groupBy(*position_key, F.col("traded_at").cast("date").alias("trade_date"))
        .agg(F.sum("quantity").alias("change"))
        .withColumn("held", F.sum("change").over(cumulative_window))
    )
    holdings = forward_fill(position_changes, position_key, "trade_date", end_date)

    closes = daily_closes(raw).toDF("asset_id", "price_date", "close_price")
    traded_closes = closes.join(
        trades.select("asset_id").distinct(), "asset_id", "left_semi"
    )
    daily_prices = forward_fill(traded_closes, ["asset_id"], "price_date", end_date)

    is_held = F.col("held") != 0
    close_price = F.col("close_price")
    market_value = F.col("held").cast("double") * close_price
    return (
        join_salted(holdings, daily_prices, ["asset_id", "market_date"], "left")
        .groupBy("portfolio_id", "market_date")
        .agg(
            F.count_if(is_held).alias("holdings"),
            F.count_if(is_held & close_price.isNull()).alias("unpriced_holdings"),
            F.coalesce(F.sum(market_value), F.lit(0.0)).alias("market_value"),
        )
    )


def portfolio_daily_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily closing value of each portfolio, for user-facing charts."""
    trades = read_table(spark, data_dir, "portfolio_trades")
    return compute_daily_valuations(trades, read_prices(spark, data_dir))


def attribute_profit(trades: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute each position's profit net of fees, also as a percentage of portfolio purchases.

    Trades without a valid price are excluded. If an asset has no market price, profit is null for
    an open position but still computed for a closed one.
    """
    quantity = F.col("quantity")
    amount = quantity.cast("double") * F.col("price")
    fee = F.coalesce(finite_or_null(F.col("fee")), F.lit(0.0))
    positions = materialize(
        _deduplicate_trades(trades, "price", "fee")
        .filter(is_positive_finite(F.col("price")))
        .groupBy("portfolio_id", "asset_id")
        .agg(
            F.sum(quantity).alias("net_quantity"),
            F.sum(amount + fee).alias("net_cost"),
            F.sum(F.when(quantity > 0, amount)).alias("bought"),
        )
    )
    purchases = positions.groupBy("portfolio_id").agg(
        F.sum("bought").alias("purchases")
    )
    last_prices = latest_prices(raw).toDF("asset_id", "last_price")

    net_quantity = F.col("net_quantity")
    market_value = F.when(net_quantity == 0, 0.0).otherwise(
        net_quantity.cast("double") * F.col("last_price")
    )
    profit = market_value - F.col("net_cost")
    with_purchases = join_salted(positions, purchases, ["portfolio_id"])
    return join_salted(with_purchases, last_prices, ["asset_id"], "left").select(
        "portfolio_id",
        "asset_id",
        net_quantity,
        "net_cost",
        "last_price",
        profit.alias("profit"),
        (F.try_divide(profit, "purchases") * 100).alias("contribution_pct"),
    )


def portfolio_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's profit and loss by asset."""
    trades = read_table(spark, data_dir, "portfolio_trades")
    return attribute_profit(trades, read_prices(spark, data_dir))


def _with_fifo_closed_units(trades: DataFrame) -> DataFrame:
    """Deduplicate trades and add ``closed``, the number of ``units`` offset by opposite trades.

    FIFO matches the n-th unit sold with the n-th unit bought. The closed units are therefore the
    first ``min(bought, sold)`` units on each side, so no explicit lot matching is needed.
    """
    position_key = ["portfolio_id", "asset_id"]
    order_by = ["traded_at", "trade_id"]
    units, side = F.col("units"), F.col("side")
    side_totals = {
        name: F.sum(F.when(side == sign, units).otherwise(0))
        for name, sign in (("bought", 1), ("sold", -1))
    }

    def with_closed_units(df: DataFrame) -> DataFrame:
        with_totals = with_group_aggregates(df, position_key, **side_totals)
        lots = with_preceding_aggregates(
            with_totals, [*position_key, "side"], order_by, earlier=(F.sum, units)
        )
        preceding_units = F.coalesce("earlier", F.lit(0)).cast(_QUANTITY_TYPE)
        units_to_close = (
            F.least("bought", "sold").cast(_QUANTITY_TYPE) - preceding_units
        )
        return lots.withColumn(
            "closed", F.least(F.greatest(units_to_close, F.lit(0)), units)
        )

    return transform_by_group_size(
        trades,
        position_key,
        ordinary=lambda df: with_closed_units(df.distinct()),
        large=lambda df: with_closed_units(
            bucket_by_range(df.distinct(), position_key, order_by)
        ),
    )


def compute_realized_gains(trades: DataFrame) -> DataFrame:
    """Compute each position's FIFO realised gain before fees and the cost basis of its open units.

    Selling more than is held opens a short position, with negative open quantity and cost.
    Trades without a valid price are excluded.
    """
    quantity = F.col("quantity")
    price = F.col("price")
    side = F.col("side")
    lots = (
        trades.filter(is_positive_finite(price) & (quantity != 0))
        .withColumns({"side": F.signum(quantity), "units": F.abs(quantity)})
        .select(
            "portfolio_id", "asset_id", "traded_at", "trade_id", price, side, "units"
        )
    )
    closed_units = F.col("closed")
    open_units = F.col("units") - F.col("closed")
    return (
        _with_fifo_closed_units(lots)
        .groupBy("portfolio_id", "asset_id")
        .agg(
            F.sum(F.when(side > 0, closed_units).otherwise(0)).alias("closed_quantity"),
            F.sum(-side * closed_units * price).alias("realized_gain"),
            F.sum(F.when(side > 0, open_units).otherwise(-open_units)).alias(
                "open_quantity"
            ),
            F.sum(side * open_units * price).alias("open_cost"),
        )
    )


def portfolio_realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the realised gain of each position, for tax reporting."""
    return compute_realized_gains(read_table(spark, data_dir, "portfolio_trades"))


def compute_historical_var(
    trades: DataFrame, raw: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute one-day value at risk of each portfolio's current holdings by historical simulation.

    ``value_at_risk`` is the ``confidence`` quantile of daily losses; a negative loss is a gain. All
    portfolios use the same ``days``, those on which any asset has a return, and a missing return
    is treated as zero. ``unpriced_holdings`` contribute no risk.
    """
    last_prices = materialize(latest_prices(raw))
    losses_per_unit, metrics = materialize_with_metrics(
        daily_returns(raw)
        .join(last_prices, "id")
        .select(
            F.col("id").alias("asset_id"),
            "market_date",
            (-F.col("price") * F.col("daily_return")).alias("loss_per_unit"),
        ),
        calendar=F.collect_set("market_date"),
    )
    scenario_dates = metrics["calendar"]
    holdings = materialize(
        _deduplicate_trades(trades)
        .groupBy("portfolio_id", "asset_id")
        .agg(F.sum("quantity").cast("double").alias("held"))
        .filter(F.col("held") != 0)
    )
    losses = (
        join_salted(
            holdings, losses_per_unit, ["asset_id"], fan_out=len(scenario_dates)
        )
        .groupBy("portfolio_id", "market_date")
        .agg(F.sum(F.col("held") * F.col("loss_per_unit")).alias("loss"))
    )
    portfolios = (
        join_salted(
            holdings, last_prices.toDF("asset_id", "price"), ["asset_id"], "left"
        )
        .groupBy("portfolio_id")
        .agg(
            F.count("*").alias("holdings"),
            F.count_if(F.col("price").isNull()).alias("unpriced_holdings"),
        )
    )
    loss = F.when(F.col("market_date").isNotNull(), F.coalesce("loss", F.lit(0.0)))
    worst_scenario = F.max(F.struct(loss.alias("loss"), "market_date"))
    # An exact percentile is cheap here: each portfolio has only one loss per calendar day.
    return (
        portfolios.withColumn(
            "market_date", F.explode_outer(F.lit(scenario_dates).cast("array<date>"))
        )
        .join(losses, ["portfolio_id", "market_date"], "left")
        .groupBy(*portfolios.columns)
        .agg(
            F.count("market_date").alias("days"),
            F.percentile(loss, confidence).alias("value_at_risk"),
            worst_scenario["loss"].alias("worst_loss"),
            worst_scenario["market_date"].alias("worst_date"),
        )
    )


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-day historical value at risk (VaR) of each portfolio."""
    trades = read_table(spark, data_dir, "portfolio_trades")
    return compute_historical_var(trades, read_prices(spark, data_dir))
