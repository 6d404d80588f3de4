"""Partition and sort the mart history so that common lookups scan little data.

Parquet has no indexes, so lookups rely on data skipping. The table is partitioned by month, trend
and liquidity, so filters on them prune whole files. Within a partition, rows are sorted by rank,
which also orders a snapshot by dominance, so filters on either skip row groups and pages using
their statistics.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.functions.times import month_label, time_literal
from coinstrata.operators.cleaning import load_cleaned_history
from coinstrata.operators.gold import SNAPSHOT_KEY, build_mart
from coinstrata.plans.gold import MART
from coinstrata.plans.stages import StageTimer, StageResult
from coinstrata.runtime import materialize
from coinstrata.sources.warehouse import TableSpec, Warehouse

MART_HISTORY = TableSpec(
    "mart_history",
    "The mart of every snapshot",
    partition_by=("snapshot_month", "price_trend_category", "liquidity_category"),
    column_notes=MART.column_notes,
)


def store_mart_history(warehouse: Warehouse, marts: DataFrame) -> StageResult:
    """Replace the stored history with the marts of all snapshots."""
    timer = StageTimer("mart_history")
    sort_columns = [*MART_HISTORY.partition_by, "market_cap_rank", "fetched_at", "id"]
    # Materialize so that the sampling pass for range partitioning does not recompute the marts.
    history = materialize(
        marts.withColumn("snapshot_month", month_label(F.col("fetched_at")))
    )
    return timer.succeeded(
        warehouse.publish(MART_HISTORY, history.orderBy(*sort_columns)),
        target=MART_HISTORY.name,
    )


def in_time_range(start: datetime, end: datetime) -> Column:
    """Return an inclusive ``fetched_at`` range filter that also prunes month partitions."""
    bounds = time_literal(start), time_literal(end)
    in_months = F.col("snapshot_month").between(*map(month_label, bounds))
    return in_months & F.col("fetched_at").between(*bounds)


def standard_filters() -> dict[str, Column]:
    """Return the most common dashboard filters, keyed by name."""
    return {
        "rank": F.col("market_cap_rank") <= 5,
        "trend": F.col("price_trend_category") == "strong_gain",
        "liquidity": F.col("liquidity_category") == "high_liquidity",
        "dominance": F.col("market_dominance_pct") > 10,
    }


def mart_clustered_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the mart history and run each standard lookup as a separate pruned scan."""
    warehouse = Warehouse.scratch(spark)
    store_mart_history(
        warehouse, build_mart(load_cleaned_history(spark, data_dir), SNAPSHOT_KEY)
    )
    history = warehouse.read(MART_HISTORY).select(
        "fetched_at",
        "id",
        "market_cap_rank",
        "market_dominance_pct",
        "price_trend_category",
        "liquidity_category",
    )
    lookup_results = [
        history.filter(condition).select(F.lit(name).alias("lookup"), "*")
        for name, condition in standard_filters().items()
    ]
    return reduce(DataFrame.unionByName, lookup_results)
