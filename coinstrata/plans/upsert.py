"""Incremental staging: each asset's latest cleaned row, retained even after it is delisted."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.functions.times import time_literal
from coinstrata.operators.cleaning import clean, to_staging
from coinstrata.operators.joins import broadcast_if_small
from coinstrata.operators.snapshots import DEDUP_ORDER, latest_fetch_time
from coinstrata.plans.stages import StageTimer, StageResult
from coinstrata.runtime import materialize
from coinstrata.settings import DEFAULT_RULES, DEFAULT_RUN_TIME, MarketRules
from coinstrata.sources.tables import read_snapshots, replace_partitions
from coinstrata.sources.warehouse import TableSpec, Warehouse

LATEST_ROWS = TableSpec(
    "staging_latest",
    "The latest cleaned row of every asset that was ever listed",
    column_notes={"first_fetched_at": "The first snapshot in which the asset was seen"},
)
UNKEYED_FOLDER = "staging_unkeyed"

# Staging table columns displayed in reports.
DISPLAY_COLUMNS = ("id", "fetched_at", *DEDUP_ORDER, "market_cap_category")


def _select_merge_candidates(raw_df: DataFrame) -> DataFrame:
    """Select each id's latest snapshot rows and all null-id rows, adding ``first_fetched_at``.

    Older rows cannot survive the merge, so they are dropped before cleaning and shuffling. The
    lookup only needs ids found in multiple snapshots, which are few compared with the long tail of
    a full listing.
    """
    fetched_at = F.col("fetched_at")
    fetch_ranges_df = raw_df.groupBy("id").agg(
        F.min(fetched_at).alias("first"), F.max(fetched_at).alias("last")
    )
    recurring_ids_df = broadcast_if_small(
        fetch_ranges_df.filter(F.col("first") < F.col("last"))
    )
    return (
        raw_df.join(recurring_ids_df, "id", "left")
        .filter(fetched_at == F.coalesce("last", fetched_at))
        .select(
            *raw_df.columns, F.coalesce("first", fetched_at).alias("first_fetched_at")
        )
    )


def latest_per_asset(rows: DataFrame) -> DataFrame:
    """Return the latest row per id, breaking ties deterministically on all remaining columns."""
    order_columns = ("fetched_at", *DEDUP_ORDER)
    value_columns = [
        name for name in rows.columns if name not in ("id", "first_fetched_at")
    ]
    latest_row = F.max(
        F.struct(
            *order_columns,
            *(name for name in value_columns if name not in order_columns),
        )
    )
    return (
        rows.groupBy("id")
        .agg(
            latest_row.alias("winner"),
            F.min("first_fetched_at").alias("first_fetched_at"),
        )
        .select("id", *(f"winner.{name}" for name in value_columns), "first_fetched_at")
    )


def to_latest_columns(
    candidates_df: DataFrame, run_time: datetime, rules: MarketRules
) -> DataFrame:
    """Clean raw rows that include ``first_fetched_at`` and project them to the table schema."""
    return to_staging(
        clean(candidates_df, run_time, rules), "fetched_at", "first_fetched_at"
    )


def prepare_merge_source(
    warehouse: Warehouse,
    raw_df: DataFrame,
    load_id: str,
    run_time: datetime,
    rules: MarketRules,
) -> DataFrame:
    """Return cleaned merge candidates, quarantining null-id rows in a partition for ``load_id``."""
    candidates_df = materialize(_select_merge_candidates(raw_df))
    has_id = F.col("id").isNotNull()
    null_id_df = candidates_df.filter(~has_id).select(
        *raw_df.columns, F.lit(load_id).alias("load")
    )
    replace_partitions(null_id_df, warehouse.path(UNKEYED_FOLDER), "load")
    return to_latest_columns(candidates_df.filter(has_id), run_time, rules)


def upsert_staging(
    warehouse: Warehouse,
    raw_df: DataFrame,
    load_id: str,
    run_time: datetime,
    rules: MarketRules = DEFAULT_RULES,
) -> StageResult:
    """Upsert raw rows from any number of snapshots into the staging table by id.

    The latest row is kept regardless of arrival order, so upserts are idempotent and can run in
    any order. The previous table version stays current until the merged one is complete. Rows with
    a null id are quarantined in a partition for ``load_id``.
    """
    timer = StageTimer("upsert")
    candidates_df = prepare_merge_source(warehouse, raw_df, load_id, run_time, rules)
    if warehouse.has(LATEST_ROWS):
        candidates_df = candidates_df.unionByName(
            warehouse.read(LATEST_ROWS), allowMissingColumns=True
        )
    record_count = warehouse.publish(LATEST_ROWS, latest_per_asset(candidates_df))
    return timer.succeeded(record_count, source=load_id, target=LATEST_ROWS.name)


def staging_upsert(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load all older snapshots, upsert the latest one, and return each asset's merge action."""
    warehouse = Warehouse.scratch(spark)
    raw_df = read_snapshots(spark, data_dir)
    fetched_at = F.col("fetched_at")
    latest_fetched_at = time_literal(latest_fetch_time(raw_df))
    upsert_staging(
        warehouse, raw_df.filter(fetched_at < latest_fetched_at), "older", run_time
    )
    upsert_staging(
        warehouse, raw_df.filter(fetched_at == latest_fetched_at), "newest", run_time
    )
    merge_action = (
        F.when(fetched_at < latest_fetched_at, "kept")
        .when(F.col("first_fetched_at") == latest_fetched_at, "inserted")
        .otherwise("updated")
    )
    return warehouse.read(LATEST_ROWS).select(
        *DISPLAY_COLUMNS, merge_action.alias("merge_action")
    )
