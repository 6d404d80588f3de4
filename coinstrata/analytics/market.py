"""Gold models across all snapshots, and the dashboard reports derived from them."""

from __future__ import annotations

import json
from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.functions import market
from coinstrata.functions.quantiles import quantile_columns
from coinstrata.functions.times import month_label
from coinstrata.operators import gold
from coinstrata.operators.cleaning import load_cleaned_history
from coinstrata.operators.gold import SNAPSHOT_KEY
from coinstrata.operators.ordered import top_n_per_group
from coinstrata.operators.prices import market_date
from coinstrata.settings import DEFAULT_RUN_TIME

# An HLL sketch with 2^14 buckets takes at most 16 KB and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

_ALL = "all"
_ROLLUP_LABELS = {
    "market_cap_category": (*market.SEGMENTS, market.UNRANKED),
    "price_trend_category": market.PRICE_TRENDS,
    "liquidity_category": market.LIQUIDITY_BANDS,
}


def mart_history(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the top-50 mart for every snapshot. Key constraints are not enforced."""
    return gold.build_mart(
        load_cleaned_history(spark, data_dir, run_time), SNAPSHOT_KEY
    )


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the segment table for every snapshot, with a large-to-small sort order column."""
    segments = gold.build_segments(load_cleaned_history(spark, data_dir), SNAPSHOT_KEY)
    return gold.with_segment_order(segments)


def summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market summary for every snapshot: size, mean price change, gainers and losers."""
    return gold.build_summary(load_cleaned_history(spark, data_dir), SNAPSHOT_KEY)


def summarize_snapshot_segments(cleaned: DataFrame) -> DataFrame:
    """Summarise each snapshot's segments: count, total rows and a JSON array sorted by name."""
    segment = F.struct(F.col("market_cap_category").alias("name"), "count", "sentiment")
    # Unranked rows are masked rather than filtered, so a snapshot without segments keeps its row.
    is_segment = gold.in_segment()
    return (
        cleaned.groupBy("fetched_at", "market_cap_category")
        .agg(
            F.count("*").alias("count"),
            market.sentiment(F.avg("price_change_percentage_24h")).alias("sentiment"),
        )
        .groupBy("fetched_at")
        .agg(
            F.count_if(is_segment).alias("segments_count"),
            F.sum(F.when(is_segment, F.col("count")).otherwise(0)).alias(
                "total_records"
            ),
            F.to_json(F.sort_array(F.collect_list(F.when(is_segment, segment)))).alias(
                "segments_json"
            ),
        )
    )


def segment_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary that the segment stage would report for each historical snapshot."""
    return summarize_snapshot_segments(load_cleaned_history(spark, data_dir))


def _top_n_by_rank(df: DataFrame, n: int, *columns: str | Column) -> DataFrame:
    """Return the top ``n`` rows per snapshot by rank. Output columns break ties, left to right."""
    projected = df.select(
        "fetched_at", "market_cap_rank", "id", "symbol", "name", *columns
    )
    sort_columns = projected.columns[1:]
    top_rows = top_n_per_group(
        projected, SNAPSHOT_KEY, [F.asc_nulls_last(name) for name in sort_columns], n
    )
    return top_rows.select("fetched_at", "list_position", *sort_columns)


def get_top_assets(cleaned: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` assets per snapshot with price, category, volatility and liquidity."""
    return _top_n_by_rank(
        cleaned,
        n,
        "current_price",
        "market_cap_category",
        F.round("price_volatility_24h", 2).alias("volatility"),
        F.round("volume_to_mcap_ratio", 4).alias("liquidity"),
    )


def top_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five assets per snapshot as a preview of the cleaned data."""
    return get_top_assets(load_cleaned_history(spark, data_dir))


def get_top_market_shares(marts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` mart assets per snapshot with their market share and price trend."""
    dominance = F.round("market_dominance_pct", 2).alias("dominance")
    return _top_n_by_rank(marts, n, dominance, "price_trend_category")


def top_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten mart assets per snapshot as a preview of the gold layer."""
    return get_top_market_shares(mart_history(spark, data_dir))


def _label_bit() -> Column:
    """Encode the row's label combination as one of 48 bits, indexed in ``product`` order."""
    bit_index = F.lit(0)
    for name, labels in _ROLLUP_LABELS.items():
        bit_index = (
            bit_index * len(labels)
            + F.array_position(F.lit(list(labels)), F.col(name))
            - 1
        )
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))


def _rollup_cells() -> Column:
    """Return all rollup cells, each with a ``bits`` mask of the label combinations it covers."""
    combinations = list(product(*_ROLLUP_LABELS.values()))
    cells = []
    for cell in product(*((*labels, _ALL) for labels in _ROLLUP_LABELS.values())):
        matches = [set(cell) <= {*combination, _ALL} for combination in combinations]
        bitmask = sum(
            is_match << bit_index for bit_index, is_match in enumerate(matches)
        )
        cells.append({**dict(zip(_ROLLUP_LABELS, cell)), "bits": bitmask})
    fields = ", ".join(f"{name}: string" for name in _ROLLUP_LABELS)
    return F.from_json(
        F.lit(json.dumps(cells)), f"array<struct<{fields}, bits: bigint>>"
    )


def build_daily_rollup(cleaned: DataFrame) -> DataFrame:
    """Cube daily row counts, distinct assets and mean volatility by size, trend and liquidity.

    Rolled-up dimensions hold ``all`` in subtotal rows. A plain cube would shuffle each asset eight
    times for the distinct count. Instead, each asset's daily label combinations are encoded as a
    bitmask, assets are counted per bitmask, and only those counts are expanded to the cells.
    """
    is_asset_level = F.grouping("id") == 0
    volatility = F.col("price_volatility_24h")
    encoded = gold.with_bands(cleaned).select(
        market_date(), "id", _label_bit().alias("bit"), volatility
    )
    # In one pass, group by asset for the distinct counts and by label combination for the sums.
    partial_aggregates = encoded.groupingSets(
        [("market_date", "id"), ("market_date", "bit")], "market_date", "id", "bit"
    ).agg(
        F.bit_or("bit").alias("shown"),
        (is_asset_level & F.col("id").isNotNull()).cast("long").alias("assets"),
        F.when(~is_asset_level, F.count("*")).alias("records"),
        F.when(~is_asset_level, F.sum(volatility)).alias("volatility_sum"),
        F.when(~is_asset_level, F.count(volatility)).alias("volatility_count"),
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("records", "assets", "volatility_sum", "volatility_count")
    ]
    return (
        partial_aggregates.groupBy("market_date", "shown")
        .agg(*sums)
        .select("*", F.inline(_rollup_cells()))
        .filter(F.col("shown").bitwiseAND(F.col("bits")) != 0)
        .groupBy("market_date", *_ROLLUP_LABELS)
        .agg(*sums)
        .withColumn(
            "avg_volatility", F.try_divide("volatility_sum", "volatility_count")
        )
        .drop("volatility_sum", "volatility_count")
    )


def trend_liquidity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily cube over size, trend and liquidity for dashboards to slice."""
    return build_daily_rollup(load_cleaned_history(spark, data_dir))


def estimate_active_assets(cleaned: DataFrame) -> DataFrame:
    """Estimate distinct asset and symbol counts per day, per month and overall.

    A single scan builds daily HLL sketches, which are merged for the monthly and overall counts.
    """
    source_columns = {"approx_assets": "id", "approx_symbols": "symbol"}

    def build_sketch(column: str) -> Column:
        # HLL sketches skip empty strings as well as nulls, so add a prefix to count them.
        return F.hll_sketch_agg(F.concat(F.lit("#"), column), _HLL_LG_CONFIG_K)

    daily_sketches = (
        cleaned.groupBy(market_date())
        .agg(
            F.count("*").alias("records"),
            *(
                build_sketch(column).alias(name)
                for name, column in source_columns.items()
            ),
        )
        .withColumn("month", month_label(F.col("market_date")))
    )
    period_estimates = daily_sketches.rollup("month", "market_date").agg(
        F.sum("records").alias("records"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in source_columns
        ),
    )
    day = F.col("market_date").cast("string")
    month = F.col("month")
    period_type = (
        F.when(day.isNotNull(), "day").when(month.isNotNull(), "month").otherwise("all")
    )
    return period_estimates.select(
        period_type.alias("period_type"),
        F.coalesce(day, month, F.lit("all")).alias("period_label"),
        "records",
        *source_columns,
    )


def approx_active_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active asset counts per day, per month and overall, accurate to a few percent."""
    return estimate_active_assets(load_cleaned_history(spark, data_dir))


def estimate_segment_quantiles(cleaned: DataFrame) -> DataFrame:
    """Estimate price change and volatility quantiles per day and market cap category.

    Quantiles show the spread that means hide. Rank error is at most 0.2% of the group's values.
    """
    change = F.col("price_change_percentage_24h")
    volatility = F.col("price_volatility_24h")
    return cleaned.groupBy(market_date(), "market_cap_category").agg(
        F.count(change).alias("change_values"),
        F.count(volatility).alias("volatility_values"),
        *quantile_columns(change, "change", (5, 50, 95), accuracy=500),
        *quantile_columns(volatility, "volatility", (50, 95), accuracy=500),
    )


def approx_segment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail price moves per day and market cap category."""
    return estimate_segment_quantiles(load_cleaned_history(spark, data_dir))
