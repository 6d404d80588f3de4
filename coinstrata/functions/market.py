"""Market metrics and categories for assets and segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinstrata.settings import DEFAULT_RULES, MarketRules

SEGMENTS = ("large_cap", "mid_cap", "small_cap")
UNRANKED = "unranked"
PRICE_TRENDS = ("strong_gain", "moderate_gain", "moderate_loss", "strong_loss")
LIQUIDITY_BANDS = ("high_liquidity", "medium_liquidity", "low_liquidity")


def _ratio_or_zero(numerator: Column, divisor: Column) -> Column:
    """Divide if the divisor is positive, else return zero. Null if only the numerator is null."""
    return F.when(divisor > 0, F.try_divide(numerator, divisor)).otherwise(0.0)


def range_volatility(high: Column, low: Column, price: Column) -> Column:
    """Return the daily price range as a percentage of the current price."""
    return _ratio_or_zero(high - low, price) * 100


def distance_from_high(price: Column, all_time_high: Column) -> Column:
    """Return the percentage difference from the all-time high, negative for prices below it."""
    return _ratio_or_zero(price - all_time_high, all_time_high) * 100


def volume_ratio(volume: Column, market_cap: Column) -> Column:
    """Return the ratio of daily trading volume to market cap."""
    return _ratio_or_zero(volume, market_cap)


def size_category(rank: Column, rules: MarketRules = DEFAULT_RULES) -> Column:
    """Map a market-cap rank to its segment, or to ``unranked``."""
    large, mid, small = SEGMENTS
    return (
        F.when(rank <= rules.last_large_cap_rank, large)
        .when(rank <= rules.last_mid_cap_rank, mid)
        .when(rank < rules.missing_rank, small)
        .otherwise(UNRANKED)
    )


def segment_order(segment: Column) -> Column:
    """Return a segment's sort key: 1 for large caps, 2 for mid caps and 3 for small caps."""
    return F.array_position(F.lit(list(SEGMENTS)), segment).cast("int")


def _bucketize(
    value: Column, thresholds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Label ``value`` by the first of the descending ``thresholds`` that it exceeds.

    A value equal to a threshold falls in the lower band. Nulls and values that exceed no
    threshold get the last label.
    """
    band = F.when(value > thresholds[0], labels[0])
    for threshold, label in zip(thresholds[1:], labels[1:]):
        band = band.when(value > threshold, label)
    return band.otherwise(labels[-1])


def price_trend(change_pct: Column, rules: MarketRules = DEFAULT_RULES) -> Column:
    """Classify a 24-hour price change. Zero is a moderate loss and null is a strong loss."""
    return _bucketize(
        change_pct, (rules.strong_move_pct, 0, -rules.strong_move_pct), PRICE_TRENDS
    )


def liquidity_band(ratio: Column, rules: MarketRules = DEFAULT_RULES) -> Column:
    """Map a volume ratio to its liquidity band. Null is treated as low liquidity."""
    thresholds = (rules.high_liquidity_ratio, rules.medium_liquidity_ratio)
    return _bucketize(ratio, thresholds, LIQUIDITY_BANDS)


def sentiment(mean_change: Column) -> Column:
    """Classify a mean price change as bullish or bearish. Zero and null are ``neutral``."""
    return (
        F.when(mean_change > 0, "bullish")
        .when(mean_change < 0, "bearish")
        .otherwise("neutral")
    )
