"""Gold layer models: the top-asset mart, market cap segments and market summary.

Each builder takes ``group_by``, the columns that identify a snapshot. If empty, the input is treated
as a single snapshot; with ``["fetched_at"]``, one job builds the model for the full history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.functions import market
from coinstrata.settings import DEFAULT_RULES, MarketRules

SNAPSHOT_KEY = ("fetched_at",)

# Mart columns in schema order.
MART_COLUMNS = (
    "id",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "market_dominance_pct",
    "total_volume",
    "price_change_percentage_24h",
    "price_trend_category",
    "market_cap_category",
    "price_volatility_24h",
    "distance_from_ath_pct",
    "volume_to_mcap_ratio",
    "liquidity_category",
    "circulating_supply",
    "max_supply",
    "ath",
    "ath_date",
    "last_updated",
    "processed_at",
)

# Measures are defined as SQL strings because the summary is also published as a view.
SUMMARY_MEASURES = {
    "total_cryptocurrencies": "count(*)",
    "total_market_cap": "sum(market_cap)",
    "avg_price_change_24h": "avg(price_change_percentage_24h)",
    "gainers": "count_if(price_change_percentage_24h > 0)",
    "losers": "count_if(price_change_percentage_24h < 0)",
}


def in_mart(rules: MarketRules = DEFAULT_RULES) -> Column:
    """Return the mart's filter on staging rows. It uses the source rank, so all ties are included."""
    return (F.col("market_cap_rank") <= rules.last_mart_rank) & F.col(
        "market_cap"
    ).isNotNull()


def in_segment() -> Column:
    """Return a predicate for staging rows that belong to a market cap segment."""
    return F.col("market_cap_category") != market.UNRANKED


def with_bands(staging: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Add ``price_trend_category`` and ``liquidity_category``."""
    return staging.withColumns(
        {
            "price_trend_category": market.price_trend(
                F.col("price_change_percentage_24h"), rules
            ),
            "liquidity_category": market.liquidity_band(
                F.col("volume_to_mcap_ratio"), rules
            ),
        }
    )


def build_mart(
    staging: DataFrame, group_by: Sequence[str] = (), rules: MarketRules = DEFAULT_RULES
) -> DataFrame:
    """Build the mart of top assets with their bands and share of the snapshot's total market cap."""
    totals = staging.groupBy(*group_by).agg(F.sum("market_cap").alias("snapshot_cap"))
    top_assets = with_bands(staging.filter(in_mart(rules)), rules)
    if group_by:
        top_assets = top_assets.join(totals, list(group_by))
        total_cap = F.col("snapshot_cap")
    else:
        total_cap = totals.scalar()
    dominance = F.try_divide("market_cap", total_cap) * 100
    return top_assets.withColumn("market_dominance_pct", dominance).select(
        *group_by, *MART_COLUMNS
    )


def build_segments(staging: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate totals, averages, rank range and sentiment for each non-empty segment.

    Sentiment uses the unrounded mean price change, so a segment can show 0.00 and still be bullish.
    """
    mean_change = F.avg("price_change_percentage_24h")
    return (
        staging.filter(in_segment())
        .groupBy(*group_by, F.col("market_cap_category").alias("segment"))
        .agg(
            F.count("*").alias("crypto_count"),
            F.sum("market_cap").alias("total_market_cap"),
            F.round(F.avg("current_price"), 8).alias("avg_price"),
            F.round(mean_change, 2).alias("avg_price_change_24h"),
            F.round(F.avg("price_volatility_24h"), 2).alias("avg_volatility"),
            F.round(F.avg("volume_to_mcap_ratio"), 4).alias("avg_liquidity_ratio"),
            F.sum("total_volume").alias("total_volume"),
            F.min("market_cap_rank").alias("best_rank"),
            F.max("market_cap_rank").alias("worst_rank"),
            market.sentiment(mean_change).alias("segment_sentiment"),
        )
    )


def with_segment_order(segments: DataFrame) -> DataFrame:
    """Add a segment sort key (largest first) for tables that do not preserve row order."""
    return segments.withColumn("segment_order", market.segment_order(F.col("segment")))


def build_summary(staging: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate market size, mean price change, and gainer and loser counts over all rows."""
    measures = [
        F.expr(measure).alias(name) for name, measure in SUMMARY_MEASURES.items()
    ]
    return staging.groupBy(*group_by).agg(*measures)
