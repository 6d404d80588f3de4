"""Incremental load of bronze snapshots into the raw history that the reports read."""

from __future__ import annotations

from pyspark.sql import functions as F

from coinstrata.operators.joins import broadcast_if_small
from coinstrata.plans.bronze import BronzeStore, snapshot_from_path
from coinstrata.plans.stages import StageTimer, StageResult
from coinstrata.runtime import materialize
from coinstrata.schemas import INPUT_SCHEMAS
from coinstrata.settings import BASE_CURRENCY
from coinstrata.sources.dated import distinct_dates
from coinstrata.sources.pages import with_history_types
from coinstrata.sources.tables import (
    DATE_PARTITION_COLUMN,
    append_fetches,
    read_if_present,
    table_path,
)
from coinstrata.sources.warehouse import Warehouse


def extend_history(
    warehouse: Warehouse, data_dir: str, vs_currency: str = BASE_CURRENCY
) -> StageResult:
    """Append the rows of bronze Parquet snapshots that are missing from ``market_snapshots``.

    Incomplete snapshots are detected by row count and then compared row by row, so a run after an
    interrupted append or a late-arriving page adds exactly the missing rows. Existing history rows
    are never deleted.
    """
    timer = StageTimer("history")
    store = BronzeStore(warehouse)
    path = table_path(data_dir, "market_snapshots")
    history_df = read_if_present(
        warehouse.spark, path, INPUT_SCHEMAS["market_snapshots"]
    )
    incomplete_df = broadcast_if_small(
        store.manifest()
        .filter(F.col("is_primary") & (F.col("vs_currency") == vs_currency))
        .join(history_df.groupBy("fetched_at").count(), "fetched_at", "left")
        .filter(F.coalesce("count", F.lit(0)) < F.col("records_count"))
        .select("fetched_at", snapshot_from_path("path"))
    )
    bronze_df = store.copies().read(distinct_dates(incomplete_df, "fetched_at"))
    expected_df = with_history_types(
        bronze_df.join(incomplete_df, "snapshot", "left_semi")
    )
    existing_df = history_df.join(incomplete_df, "fetched_at", "left_semi").drop(
        DATE_PARTITION_COLUMN
    )
    missing_df = materialize(
        expected_df.select(existing_df.columns).exceptAll(existing_df)
    )
    append_fetches(missing_df.hint("rebalance", "fetched_at"), path)
    return timer.succeeded(
        missing_df.count(), source=warehouse.path("bronze"), target=path
    )
