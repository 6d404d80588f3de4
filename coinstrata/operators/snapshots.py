"""Select snapshots from the history and deduplicate assets within a snapshot."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.functions.times import time_literal
from coinstrata.operators.ordered import bucket_by_day, with_previous_row
from coinstrata.sources.tables import (
    Inputs,
    latest_partition_date,
    read_snapshots,
    table_path,
)

# Deduplication keeps the greatest cleaned row per asset and snapshot, ordered by these columns.
DEDUP_ORDER = (
    "current_price",
    "market_cap",
    "total_volume",
    "market_cap_rank",
    "symbol",
    "name",
)


def latest_fetch_time(
    rows: DataFrame, as_of: datetime | None = None
) -> datetime | None:
    """Return the latest ``fetched_at``, optionally up to ``as_of``; ``None`` if there are no rows."""
    if as_of is not None:
        rows = rows.filter(F.col("fetched_at") <= time_literal(as_of))
    return rows.agg(F.max("fetched_at")).first()[0]


def snapshot_at(rows: DataFrame, fetched_at: datetime | None) -> DataFrame:
    """Return the rows of one snapshot. Filtering on a literal enables predicate pushdown."""
    return rows.filter(F.col("fetched_at") == time_literal(fetched_at))


def latest_snapshot(rows: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the rows of the latest snapshot, optionally at or before ``as_of``."""
    return snapshot_at(rows, latest_fetch_time(rows, as_of))


def read_latest_snapshot(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Read the latest raw snapshot, scanning only the last partition of a date-partitioned table."""
    inputs = Inputs.of(data_dir)
    path = table_path(inputs, "market_snapshots")
    if latest_date := latest_partition_date(spark, path, inputs.last_date):
        inputs = replace(
            inputs, first_date=max(latest_date, inputs.first_date or latest_date)
        )
    return latest_snapshot(read_snapshots(spark, inputs))


def consecutive_snapshots(rows: DataFrame) -> DataFrame:
    """Return ``fetched_at`` and ``previous_fetched_at`` for every snapshot except the first."""
    fetch_times = bucket_by_day(rows.select("fetched_at").distinct(), rows)
    return (
        with_previous_row(fetch_times, [], ["fetched_at"])
        .filter(F.col("previous").isNotNull())
        .select("fetched_at", F.col("previous.fetched_at").alias("previous_fetched_at"))
    )


def deduplicate_assets(cleaned: DataFrame, *columns: str) -> DataFrame:
    """Keep one row per ``fetched_at`` and non-null ``id``, with ``columns`` and a ``copies`` count.

    ``columns`` must come from ``DEDUP_ORDER`` or be ``market_cap_category``. Rows are compared only
    on the prefix of ``DEDUP_ORDER`` that those columns require. An aggregate selects the row, so
    duplicates are reduced before the shuffle.
    """
    source_columns = [
        "market_cap_rank" if name == "market_cap_category" else name for name in columns
    ]
    order_columns = DEDUP_ORDER[: max(map(DEDUP_ORDER.index, source_columns)) + 1]
    max_row = F.max(
        F.struct(
            *order_columns, *(name for name in columns if name not in order_columns)
        )
    )
    return (
        cleaned.filter(F.col("id").isNotNull())
        .groupBy("fetched_at", "id")
        .agg(max_row.alias("winner"), F.count("*").alias("copies"))
        .select("fetched_at", "id", *(f"winner.{name}" for name in columns), "copies")
    )
