"""Plausibility checks for suspicious values that do not violate a constraint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstrata.functions.numbers import parse_number
from coinstrata.functions.times import parse_utc_time, seconds_between
from coinstrata.operators.cleaning import load_cleaned_history
from coinstrata.operators.ordered import with_ranks
from coinstrata.operators.skew import transform_by_group_size
from coinstrata.operators.snapshots import deduplicate_assets
from coinstrata.settings import DEFAULT_RULES
from coinstrata.sources.tables import read_snapshots, read_table


def measure_freshness(raw: DataFrame, max_age_seconds: float = 3600) -> DataFrame:
    """Summarize the lag between ``last_updated`` and ``fetched_at`` for each snapshot.

    A snapshot passes only if no row is stale, future-dated or missing a parseable timestamp.
    """
    age = F.col("age")
    fresh_count = F.count_if(age.between(0, max_age_seconds))
    updated_at = parse_utc_time(F.col("last_updated"))
    return (
        raw.withColumn("age", seconds_between(updated_at, F.col("fetched_at")))
        .groupBy("fetched_at")
        .agg(
            fresh_count.alias("fresh_rows"),
            F.count_if(age > max_age_seconds).alias("stale_rows"),
            F.count_if(age < 0).alias("future_rows"),
            F.count_if(age.isNull()).alias("unknown_rows"),
            F.max(age).alias("max_age_seconds"),
            (fresh_count == F.count("*")).alias("passed"),
        )
    )


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the rows of every snapshot were at most an hour old when they were fetched."""
    return measure_freshness(read_snapshots(spark, data_dir))


def find_implausible_prices(raw: DataFrame, tracked_assets: DataFrame) -> DataFrame:
    """Return prices that are missing, non-positive, outside the asset's configured bounds, or
    outside their 24-hour range. Each row is reported once, with the first check it fails.
    """
    price_columns = [
        parse_number(F.col(name)).alias(name)
        for name in ("current_price", "low_24h", "high_24h")
    ]
    bounds = tracked_assets.select(
        F.col("asset_id").alias("id"), "min_price", "max_price"
    )
    price = F.col("current_price")
    problem = (
        F.when(price.isNull(), "missing")
        .when(price <= 0, "not_positive")
        # Spark treats NaN as greater than any number, so exclude a NaN lower bound explicitly.
        .when((price < F.col("min_price")) & ~F.isnan("min_price"), "below_bound")
        .when(price > F.col("max_price"), "above_bound")
        .when(
            (price < F.col("low_24h")) | (price > F.col("high_24h")),
            "outside_24h_range",
        )
    )
    prices = raw.select("fetched_at", "id", *price_columns)
    return (
        prices.join(bounds, "id", "left")
        .select(*prices.columns, "min_price", "max_price", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def check_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every price is present and within its expected range."""
    raw = read_snapshots(spark, data_dir)
    return find_implausible_prices(raw, read_table(spark, data_dir, "tracked_assets"))


def find_rank_mismatches(cleaned: DataFrame) -> DataFrame:
    """Return ranked assets whose position by source rank differs from their position by market cap.

    Comparing positions instead of raw ranks avoids false positives from gaps in the ranks.
    """
    rank = F.col("market_cap_rank")
    market_cap = F.col("market_cap")
    sort_keys = {"place_by_rank": rank, "place_by_cap": -market_cap}

    def get_ranked_assets(df: DataFrame) -> DataFrame:
        assets = deduplicate_assets(df, "market_cap_rank", "market_cap")
        return assets.filter(
            (market_cap > 0) & (rank != DEFAULT_RULES.missing_rank)
        ).drop("copies")

    window = Window.partitionBy("fetched_at")
    ranks = {
        name: F.rank().over(window.orderBy(sort_keys[name])).cast("long")
        for name in sort_keys
    }
    ranked = transform_by_group_size(
        cleaned,
        ["fetched_at"],
        ordinary=lambda df: get_ranked_assets(df).withColumns(ranks),
        large=lambda df: with_ranks(get_ranked_assets(df), ["fetched_at"], **sort_keys),
    )
    return ranked.filter(F.col("place_by_rank") != F.col("place_by_cap"))


def check_rank_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that source ranks match market cap order, since the mart relies on them."""
    return find_rank_mismatches(load_cleaned_history(spark, data_dir))


def find_shared_symbols(cleaned: DataFrame) -> DataFrame:
    """Return tickers shared by multiple assets in a snapshot, each with its top-ranked asset."""
    top_asset = F.min(F.struct("rank", "id"))
    return (
        cleaned.filter(F.col("id").isNotNull() & F.col("symbol").isNotNull())
        .groupBy("fetched_at", "symbol", "id")
        .agg(F.min("market_cap_rank").alias("rank"))
        .groupBy("fetched_at", "symbol")
        .agg(
            F.count("*").alias("assets"),
            top_asset["id"].alias("leading_id"),
            top_asset["rank"].alias("leading_rank"),
        )
        .filter(F.col("assets") > 1)
    )


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker collisions, which are ambiguous in reports because those omit asset IDs."""
    return find_shared_symbols(load_cleaned_history(spark, data_dir))
