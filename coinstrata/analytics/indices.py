"""Market indices, index weights and asset performance relative to the market."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstrata.operators import prices
from coinstrata.operators.cleaning import load_cleaned_history
from coinstrata.operators.joins import broadcast_if_small
from coinstrata.operators.medians import aggregate_with_medians
from coinstrata.operators.ordered import (
    top_n_per_group,
    bucket_by_range,
    with_preceding_aggregates,
    with_group_aggregates,
)
from coinstrata.operators.skew import transform_by_group_size
from coinstrata.operators.snapshots import deduplicate_assets
from coinstrata.runtime import materialize
from coinstrata.settings import DEFAULT_RULES
from coinstrata.sources.tables import read_snapshots, read_table

INDEX_BASE_LEVEL = 1000


def _filter_positive_caps(cleaned: DataFrame) -> DataFrame:
    return (
        deduplicate_assets(cleaned, "market_cap")
        .filter(F.col("market_cap") > 0)
        .drop("copies")
    )


def _with_cumulative_caps(cleaned: DataFrame) -> DataFrame:
    """Add the snapshot ``total`` and the count and sum of preceding market caps, largest first."""
    cap = F.col("market_cap")
    snapshot_key = ["fetched_at"]
    order_by = [cap.desc(), "id"]
    preceding_aggs = {"assets_ahead": (F.sum, F.lit(1)), "cap_ahead": (F.sum, cap)}

    def with_running_totals(caps: DataFrame) -> DataFrame:
        with_totals = with_group_aggregates(caps, snapshot_key, total=F.sum(cap))
        return with_preceding_aggregates(
            with_totals, snapshot_key, order_by, **preceding_aggs
        ).fillna(0, list(preceding_aggs))

    return transform_by_group_size(
        cleaned,
        snapshot_key,
        ordinary=lambda df: with_running_totals(_filter_positive_caps(df)),
        large=lambda df: with_running_totals(
            bucket_by_range(_filter_positive_caps(df), snapshot_key, order_by)
        ),
    )


def measure_concentration(cleaned: DataFrame) -> DataFrame:
    """Compute each snapshot's top 1, 10 and 50 market shares, its Herfindahl-Hirschman index,
    and the minimum number of assets that cover 90% of its market cap."""
    share = F.col("market_cap") / F.col("total")

    def top_n_share_pct(n: int) -> Column:
        return 100 * F.sum(F.when(F.col("assets_ahead") < n, share))

    return (
        _with_cumulative_caps(cleaned)
        .groupBy("fetched_at")
        .agg(
            F.count("*").alias("assets"),
            top_n_share_pct(1).alias("largest_pct"),
            top_n_share_pct(10).alias("ten_largest_pct"),
            top_n_share_pct(50).alias("fifty_largest_pct"),
            (10_000 * F.sum(share * share)).alias("hhi"),
            F.count_if(F.col("cap_ahead") / F.col("total") < 0.9).alias(
                "assets_for_90_pct"
            ),
        )
    )


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market concentration metrics for each snapshot."""
    return measure_concentration(load_cleaned_history(spark, data_dir))


def compute_capped_weights(cleaned: DataFrame, max_weight: float = 0.1) -> DataFrame:
    """Compute market cap index weights limited to ``max_weight``, redistributing the excess.

    If the m largest assets are capped, the rest are scaled by ``(1 - m * max_weight) / their cap``.
    The correct m maximises this factor and is below 1 / ``max_weight``. Only a snapshot's top few
    market caps and the sum of the rest are therefore needed, with no iteration or full sort.
    A snapshot with too few assets to stay under the limit gets equal weights.
    """
    max_capped_assets = math.ceil(1 / max_weight)
    caps = materialize(_filter_positive_caps(cleaned))
    cap = F.col("market_cap")
    largest_assets = top_n_per_group(
        caps, ["fetched_at"], [cap.desc(), "id"], max_capped_assets
    ).drop("market_cap")

    # Sum from smallest to largest: subtracting a huge cap from the total would lose precision.
    reverse_rank_window = Window.partitionBy("fetched_at").orderBy(
        F.desc_nulls_first("list_position")
    )
    remaining_cap = F.col("cap_from_here")
    scale_factors = (
        caps.join(broadcast_if_small(largest_assets), ["fetched_at", "id"], "left")
        .groupBy("fetched_at", "list_position")
        .agg(F.sum(cap).alias("cap"), F.count("*").alias("assets"))
        .withColumn("cap_from_here", F.sum("cap").over(reverse_rank_window))
        .groupBy("fetched_at")
        .agg(
            F.sum("assets").alias("assets"),
            F.max(remaining_cap).alias("total"),
            F.max(
                (1 - (F.col("list_position") - 1) * max_weight) / remaining_cap
            ).alias("factor"),
        )
    )
    capped_weight = F.when(
        F.col("assets") <= 1 / max_weight, 1 / F.col("assets")
    ).otherwise(F.least(F.lit(max_weight), cap * F.col("factor")))
    return caps.join(broadcast_if_small(scale_factors), "fetched_at").select(
        "fetched_at",
        "id",
        (cap / F.col("total")).alias("raw_weight"),
        capped_weight.alias("capped_weight"),
    )


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return index weights for all assets in each snapshot, capped at 10% per asset."""
    return compute_capped_weights(load_cleaned_history(spark, data_dir))


def _weighted_returns(cleaned: DataFrame) -> DataFrame:
    """Compute daily returns. ``weight`` is the prior day's cap for index members, else null."""
    closing_row = F.struct(
        "fetched_at", "current_price", "market_cap", "total_volume", "market_cap_rank"
    )
    cap = F.col("last.market_cap")
    rank = F.col("last.market_cap_rank")
    closes = (
        cleaned.filter(F.col("id").isNotNull())
        .groupBy("id", prices.market_date())
        .agg(F.max(F.when(F.col("current_price") > 0, closing_row)).alias("last"))
        .filter(F.col("last").isNotNull())
        .select(
            "id",
            "market_date",
            F.col("last.current_price").alias("close_price"),
            F.when((rank <= DEFAULT_RULES.last_mart_rank) & (cap > 0), cap).alias(
                "member_cap"
            ),
        )
    )
    return (
        prices.with_daily_return(
            closes.withColumn("weight", prices.previous_day_value("member_cap"))
        )
        .filter(F.col("daily_return").isNotNull())
        .select("id", "market_date", "daily_return", "weight")
    )


def _index_returns(weighted_returns: DataFrame) -> DataFrame:
    weight = F.col("weight")
    return (
        weighted_returns.filter(weight.isNotNull())
        .groupBy("market_date")
        .agg(
            F.count("*").alias("members"),
            (F.sum(weight * F.col("daily_return")) / F.sum(weight)).alias(
                "index_return"
            ),
        )
    )


def build_chained_index(cleaned: DataFrame) -> DataFrame:
    """Build a daily top-50 index, selected and weighted by the prior day's rank and market cap."""
    returns = _index_returns(_weighted_returns(cleaned))
    # An unpartitioned window is safe here: there is only one row per calendar day.
    growth = F.product(1 + F.col("index_return")).over(Window.orderBy("market_date"))
    return returns.withColumn("index_level", INDEX_BASE_LEVEL * growth)


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return and level of the top-50 index, with a base level of 1000."""
    return build_chained_index(load_cleaned_history(spark, data_dir))


def regress_on_index(cleaned: DataFrame, min_days: int = 20) -> DataFrame:
    """Fit an OLS regression of each asset's daily returns on the top-50 index returns."""
    returns = materialize(_weighted_returns(cleaned))
    asset_return = F.col("daily_return")
    index_return = F.col("index_return")

    def variance(series: Column) -> Column:
        """Return the variance, or null for a constant series, where it may be rounding noise."""
        return F.when(F.min(series) < F.max(series), F.var_pop(series))

    covariance = F.covar_pop(asset_return, index_return)
    beta = F.try_divide(covariance, variance(index_return))
    return (
        returns.join(broadcast_if_small(_index_returns(returns)), "market_date")
        .groupBy("id")
        .agg(
            F.count("*").alias("paired_days"),
            beta.alias("beta"),
            (F.avg(asset_return) - beta * F.avg(index_return)).alias("alpha"),
            F.try_divide(
                covariance, F.sqrt(variance(asset_return) * variance(index_return))
            ).alias("correlation"),
        )
        .filter(F.col("paired_days") >= min_days)
    )


def asset_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute beta against the top-50 index for each asset with at least 20 days of returns."""
    return regress_on_index(load_cleaned_history(spark, data_dir))


def returns_by_category(raw: DataFrame, tracked_assets: DataFrame) -> DataFrame:
    """Compute the mean and median daily return per asset category, such as lending or gaming.

    An asset counts in each of its categories, or as ``uncategorized`` if it has none.
    """
    normalized = F.transform("categories", lambda category: F.lower(F.trim(category)))
    categories = tracked_assets.select(
        F.col("asset_id").alias("id"),
        F.explode(
            F.array_distinct(F.filter(normalized, lambda name: name != ""))
        ).alias("category"),
    )
    daily_return = F.col("daily_return")
    returns = (
        prices.daily_returns(raw)
        .join(categories, "id", "left")
        .select("market_date", "category", daily_return)
        .fillna({"category": "uncategorized"})
    )
    return aggregate_with_medians(
        materialize(returns),
        ["market_date", "category"],
        {"median_return": daily_return},
        F.count("*").alias("assets"),
        F.count_if(daily_return > 0).alias("gainers"),
        F.avg(daily_return).alias("avg_return"),
    )


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily performance of each asset category."""
    raw = read_snapshots(spark, data_dir)
    return returns_by_category(raw, read_table(spark, data_dir, "tracked_assets"))
