"""Run one fetch through bronze, silver and gold. Each stage reads the previous stage's output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.functions.times import hours, time_literal
from coinstrata.operators.cleaning import clean
from coinstrata.operators.gold import SNAPSHOT_KEY, build_mart
from coinstrata.operators.snapshots import latest_fetch_time, snapshot_at
from coinstrata.plans.bronze import BronzeStore
from coinstrata.plans.gold import MART, refresh_gold
from coinstrata.plans.run_log import RunLog
from coinstrata.plans.silver import refresh_staging
from coinstrata.plans.stages import StageTimer, StageResult, run_in_order
from coinstrata.runtime import empty_dataframe
from coinstrata.schemas import INPUT_SCHEMAS
from coinstrata.settings import (
    BASE_CURRENCY,
    DEFAULT_RULES,
    DEFAULT_RUN_TIME,
    MarketRules,
)
from coinstrata.sources.pages import select_responses, summarize_fetches
from coinstrata.sources.raw_files import SnapshotNotFoundError
from coinstrata.sources.tables import read_table
from coinstrata.sources.warehouse import KeyViolationError, Warehouse


def _latest_landable_fetch_time(responses: DataFrame) -> datetime | None:
    def find_latest(candidates: DataFrame) -> datetime | None:
        return latest_fetch_time(
            summarize_fetches(select_responses(candidates)).filter("landable")
        )

    # The last day nearly always has a complete fetch, so try it first to avoid reading older bodies.
    in_last_day = F.col("fetched_at") >= time_literal(
        latest_fetch_time(responses)
    ) - hours(24)
    return find_latest(responses.filter(in_last_day)) or find_latest(responses)


def land_latest_fetch(
    warehouse: Warehouse, responses: DataFrame, vs_currency: str = BASE_CURRENCY
) -> StageResult:
    """Land the latest complete fetch in one currency as JSON and Parquet."""
    timer = StageTimer("bronze")
    in_currency = F.col("vs_currency") == vs_currency
    fetched_at = _latest_landable_fetch_time(responses.filter(in_currency))
    if fetched_at is None:
        raise SnapshotNotFoundError(
            f"no {vs_currency} fetch is complete and has records"
        )

    store = BronzeStore(warehouse)
    store.land(snapshot_at(responses.filter(in_currency), fetched_at))
    entries = sorted(
        snapshot_at(store.entries().filter(in_currency), fetched_at).collect()
    )
    latest = [
        entry for entry in entries if entry.revision == max(e.revision for e in entries)
    ]
    files = [
        {"format": entry.storage_format, "path": entry.path, "size_kb": entry.size_kb}
        for entry in latest
    ]
    record_count = latest[0].records_count
    return timer.succeeded(
        record_count, fetched_at=fetched_at, records_count=record_count, files=files
    )


def run_market(
    warehouse: Warehouse,
    responses: DataFrame,
    run_time: datetime,
    rules: MarketRules = DEFAULT_RULES,
    vs_currency: str = BASE_CURRENCY,
) -> list[StageResult]:
    """Run the three stages, stopping at the first failure, and write the results to the run log.

    The run succeeded if the last result has no ``error``. It is always safe to rerun.
    """

    def run_silver() -> StageResult:
        snapshot, source_path = BronzeStore(warehouse).newest(vs_currency)
        return refresh_staging(warehouse, snapshot, source_path, run_time, rules)

    results = run_in_order(
        {
            "bronze": lambda: land_latest_fetch(warehouse, responses, vs_currency),
            "silver": run_silver,
            "gold": lambda: refresh_gold(warehouse, run_time, rules),
        }
    )
    RunLog(warehouse).log_results(results)
    return results


def market_end_to_end(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the latest complete fetch through all layers and return the published mart.

    Returns an empty DataFrame if no fetch is complete or the mart's key constraint is violated.
    """
    warehouse = Warehouse.scratch(spark)
    results = run_market(warehouse, read_table(spark, data_dir, "api_pages"), run_time)
    error = results[-1].error
    if isinstance(error, SnapshotNotFoundError | KeyViolationError):
        return build_mart(
            clean(empty_dataframe(spark, INPUT_SCHEMAS["market_snapshots"])),
            SNAPSHOT_KEY,
        )
    if error is not None:
        raise error
    fetched_at = time_literal(results[0].details["fetched_at"])
    return warehouse.read(MART).select(fetched_at.alias("fetched_at"), "*")
