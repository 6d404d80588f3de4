"""Backfill the raw history into a cleaned table partitioned by month and date."""

from __future__ import annotations

from datetime import datetime
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.functions.times import month_label, time_literal
from coinstrata.operators.cleaning import clean, to_staging
from coinstrata.operators.gold import in_segment
from coinstrata.plans.stages import StageTimer, StageResult
from coinstrata.runtime import empty_dataframe
from coinstrata.schemas import INPUT_SCHEMAS
from coinstrata.settings import DEFAULT_RULES, DEFAULT_RUN_TIME, MarketRules
from coinstrata.sources import filesystem
from coinstrata.sources.tables import (
    DATE_PARTITION_COLUMN,
    read_if_present,
    read_snapshots,
    replace_partitions,
)
from coinstrata.sources.warehouse import Warehouse

HISTORY_FOLDER = "cleaned_history"
_PARTITION_COLUMNS = ("snapshot_month", DATE_PARTITION_COLUMN)


def _with_partition_columns(raw: DataFrame) -> DataFrame:
    fetch_date = F.col("fetched_at").cast("date")
    return raw.withColumns(
        {"snapshot_month": month_label(fetch_date), DATE_PARTITION_COLUMN: fetch_date}
    )


def _to_history_rows(
    raw: DataFrame, run_time: datetime, rules: MarketRules
) -> DataFrame:
    return to_staging(clean(raw, run_time, rules), "fetched_at", *_PARTITION_COLUMNS)


def in_months(first_month: str | None, last_month: str | None) -> Column:
    """Build a filter for rows fetched in an inclusive month range; ``None`` leaves that end open.

    The filter compares ``fetched_at`` directly, so the scan can skip files from other months.
    """

    def month_start(month: str) -> Column:
        return time_literal(datetime.strptime(month, "%Y-%m"))

    condition = F.lit(True)
    if first_month is not None:
        condition &= F.col("fetched_at") >= month_start(first_month)
    if last_month is not None:
        condition &= F.col("fetched_at") < month_start(last_month) + F.make_ym_interval(
            months=F.lit(1)
        )
    return condition


def backfill_history(
    warehouse: Warehouse,
    raw: DataFrame,
    run_time: datetime,
    rules: MarketRules = DEFAULT_RULES,
    *,
    first_month: str | None = None,
    last_month: str | None = None,
    redo: bool = False,
    months_per_pass: int = 3,
) -> StageResult:
    """Backfill the months from ``first_month`` to ``last_month`` (``yyyy-MM``; all by default).

    Each completed month gets a marker file with its row count. The month is skipped unless new rows
    have arrived or ``redo`` is set, in which case only its date partitions are overwritten. An
    interrupted run loses at most the pass in progress.
    """
    timer = StageTimer("backfill")
    spark = warehouse.spark
    path = warehouse.path(HISTORY_FOLDER)
    month_column = F.col("snapshot_month")
    raw = _with_partition_columns(raw.filter(in_months(first_month, last_month)))

    row_counts = dict(raw.groupBy(month_column).count().collect())
    marker_paths = {
        month: f"{path}/snapshot_month={month}/_FINISHED_{row_counts[month]}"
        for month in row_counts
    }
    pending_months = [
        month
        for month in sorted(row_counts)
        if redo or not filesystem.exists(spark, marker_paths[month])
    ]
    for months in batched(pending_months, months_per_pass):
        rows = raw.filter(in_months(months[0], months[-1]) & month_column.isin(*months))
        replace_partitions(
            _to_history_rows(rows, run_time, rules), path, *_PARTITION_COLUMNS
        )
        for month in months:
            filesystem.touch(spark, marker_paths[month])
    return timer.succeeded(
        sum(map(row_counts.get, pending_months)), target=path, months=pending_months
    )


def read_cleaned_history(warehouse: Warehouse) -> DataFrame:
    """Read all backfilled months."""
    empty_raw = _with_partition_columns(
        empty_dataframe(warehouse.spark, INPUT_SCHEMAS["market_snapshots"])
    )
    schema = _to_history_rows(empty_raw, DEFAULT_RUN_TIME, DEFAULT_RULES).schema
    return read_if_present(warehouse.spark, warehouse.path(HISTORY_FOLDER), schema)


def history_backfill(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Backfill every month and return control totals for each snapshot in the stored table."""
    warehouse = Warehouse.scratch(spark)
    backfill_history(warehouse, read_snapshots(spark, data_dir), run_time)
    return (
        read_cleaned_history(warehouse)
        .groupBy("fetched_at", "snapshot_month")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_if(~in_segment()).alias("unranked_records"),
            F.sum("market_cap").alias("total_market_cap"),
        )
    )
