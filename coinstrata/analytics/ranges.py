"""Per-asset performance over date ranges, computed from the stored cleaned history."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.functions.market import SEGMENTS, UNRANKED
from coinstrata.functions.numbers import percent_above
from coinstrata.functions.times import month_label
from coinstrata.operators.gold import in_mart
from coinstrata.operators.joins import broadcast_if_small
from coinstrata.operators.prices import market_date
from coinstrata.operators.snapshots import latest_fetch_time
from coinstrata.plans.backfill import backfill_history, read_cleaned_history
from coinstrata.settings import DEFAULT_RULES, DEFAULT_RUN_TIME, MarketRules
from coinstrata.sources.tables import (
    filter_date_range,
    read_snapshots,
    read_stored_history,
)
from coinstrata.sources.warehouse import Warehouse

_MEAN_SOURCE_COLUMNS = {
    "avg_dominance_pct": "dominance",
    "avg_volatility": "price_volatility_24h",
    "avg_liquidity_ratio": "volume_to_mcap_ratio",
}
_CATEGORIES = (*SEGMENTS, UNRANKED)


def _daily_partial_aggregates(cleaned: DataFrame, rules: MarketRules) -> DataFrame:
    """Compute partial aggregates per asset and date that can be merged over any date range."""
    snapshot_caps = cleaned.groupBy("fetched_at").agg(
        F.sum("market_cap").alias("snapshot_cap")
    )
    dominance = F.when(in_mart(rules), F.try_divide("market_cap", "snapshot_cap") * 100)
    price = F.col("current_price")
    category = F.col("market_cap_category")
    opening_row = F.struct("fetched_at", (-price).alias("negated"), price)
    return (
        cleaned.filter(F.col("id").isNotNull())
        .join(broadcast_if_small(snapshot_caps), "fetched_at")
        .withColumn("dominance", dominance)
        .groupBy("id", market_date())
        .agg(
            F.count("*").alias("records"),
            F.count_if(in_mart(rules)).alias("mart_records"),
            *(
                F.sum(column).alias(f"{metric}_sum")
                for metric, column in _MEAN_SOURCE_COLUMNS.items()
            ),
            *(
                F.count(column).alias(f"{metric}_count")
                for metric, column in _MEAN_SOURCE_COLUMNS.items()
            ),
            *(F.count_if(category == name).alias(name) for name in _CATEGORIES),
            F.min(F.when(price > 0, opening_row)).alias("first"),
            F.max(F.when(price > 0, F.struct("fetched_at", price))).alias("last"),
        )
    )


def _range_aggregates() -> list[Column]:
    category_sort_keys = (
        F.struct((-F.sum(name)).alias("negated"), F.lit(name).alias("name"))
        for name in _CATEGORIES
    )
    price_change_pct = percent_above(
        F.max("last")["current_price"], F.min("first")["current_price"]
    )
    return [
        F.sum("records").alias("records"),
        F.sum("mart_records").alias("mart_records"),
        *(
            F.try_divide(F.sum(f"{metric}_sum"), F.sum(f"{metric}_count")).alias(metric)
            for metric in _MEAN_SOURCE_COLUMNS
        ),
        F.least(*category_sort_keys)["name"].alias("usual_category"),
        price_change_pct.alias("price_change_pct"),
    ]


def report_range(
    cleaned: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    rules: MarketRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one summary row per asset with data in the date range (default: the full history).

    On a stored history, partition pruning limits the scan to those dates.
    """
    return (
        _daily_partial_aggregates(
            filter_date_range(cleaned, start_date, end_date), rules
        )
        .groupBy("id")
        .agg(*_range_aggregates())
    )


def report_standard_ranges(
    cleaned: DataFrame, rules: MarketRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``report_range`` for the full history, each month and the last 7 days in one pass."""
    latest_fetch = latest_fetch_time(cleaned)
    day = F.col("market_date")
    is_recent = F.datediff(F.lit(latest_fetch and latest_fetch.date()), day) < 7
    labels = F.array(F.lit("all"), month_label(day), F.when(is_recent, "last_7_days"))
    partials_by_range = _daily_partial_aggregates(cleaned, rules).withColumn(
        "range_label", F.explode(F.array_compact(labels))
    )
    return partials_by_range.groupBy("range_label", "id").agg(*_range_aggregates())


def history_range_report(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report on each asset over the standard ranges, backfilling the history if none is stored."""
    if (stored_history := read_stored_history(data_dir)) is None:
        warehouse = Warehouse.scratch(spark)
        backfill_history(warehouse, read_snapshots(spark, data_dir), run_time)
        stored_history = read_cleaned_history(warehouse)
    return report_standard_ranges(stored_history)
