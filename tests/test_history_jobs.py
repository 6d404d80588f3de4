"""Tests for the jobs that persist history: backfill, upsert, quarantine, archive and mart layout."""

import re

import pytest

from coinstrata.analytics.market import mart_history
from coinstrata.plans import mart_layout
from coinstrata.plans.backfill import backfill_history, in_months, read_cleaned_history
from coinstrata.plans.quarantine import ACCEPTED, QUARANTINE, load_with_quarantine
from coinstrata.plans.raw_archive import ARCHIVE_SCHEMA, archive_history
from coinstrata.plans.upsert import LATEST_ROWS, UNKEYED_FOLDER, upsert_staging
from coinstrata.schemas import STAGING_COLUMNS
from coinstrata.sources import filesystem
from coinstrata.sources.raw_files import read_raw
from coinstrata.sources.tables import read_snapshots
from tests.comparing import get_physical_plan
from tests.faults import SimulatedCrash, stop_at
from tests.tables import at, make_df, record, make_snapshot, values

THREE_MONTH_SNAPSHOTS = [
    *make_snapshot(at(0), record("a")),
    *make_snapshot(at(9), record("b")),
    *make_snapshot(at(40), record("c")),
]


def make_snapshots_df(warehouse, rows):
    return make_df(warehouse.spark, "market_snapshots", rows)


def run_backfill(warehouse, run_day, rows=THREE_MONTH_SNAPSHOTS, **options):
    """Run a backfill and return the months it wrote."""
    result = backfill_history(
        warehouse, make_snapshots_df(warehouse, rows), at(run_day), **options
    )
    return result.details["months"]


def test_restarted_backfill_skips_completed_months(warehouse):
    with stop_at(filesystem, "touch", call=2), pytest.raises(SimulatedCrash):
        run_backfill(warehouse, 50, months_per_pass=1)
    assert run_backfill(warehouse, 51) == ["2025-02", "2025-03"]
    assert run_backfill(warehouse, 52) == []
    stored_rows = values(read_cleaned_history(warehouse), "id", "processed_at")
    assert stored_rows == [("a", at(50)), ("b", at(51)), ("c", at(51))]


def test_reprocessing_or_late_data_overwrites_only_affected_month(warehouse):
    run_backfill(warehouse, 50)
    reprocessed_months = run_backfill(
        warehouse, 51, first_month="2025-2", last_month="2025-02", redo=True
    )
    assert reprocessed_months == ["2025-02"]
    assert run_backfill(
        warehouse, 52, THREE_MONTH_SNAPSHOTS + make_snapshot(at(0), record("late"))
    ) == ["2025-01"]
    stored_rows = values(read_cleaned_history(warehouse), "id", "processed_at")
    assert stored_rows == [
        ("a", at(52)),
        ("b", at(51)),
        ("c", at(50)),
        ("late", at(52)),
    ]


def test_month_range_filter_is_pushed_down(spark, sample_dir):
    plan = get_physical_plan(
        read_snapshots(spark, sample_dir).filter(in_months("2024-11", "2024-12"))
    )
    assert "GreaterThanOrEqual(fetched_at,2024-11-01T00:00)" in plan
    assert "LessThan(fetched_at,2025-01-01T00:00)" in plan


def test_upsert_is_atomic_and_idempotent(spark, warehouse):
    older_df = make_snapshots_df(
        warehouse, make_snapshot(at(0), record("kept"), record("updated"))
    )
    newer_df = make_snapshots_df(
        warehouse,
        make_snapshot(
            at(1), record("updated", price=None), record("new"), record(None)
        ),
    )
    upsert_staging(warehouse, older_df, "older", at(2))
    with stop_at(filesystem, "touch"), pytest.raises(SimulatedCrash):
        upsert_staging(warehouse, newer_df, "newer", at(2))
    assert values(warehouse.read(LATEST_ROWS), "id", "current_price") == [
        ("kept", 10),
        ("updated", 10),
    ]

    for batch_df, load_id in (
        (newer_df, "newer"),
        (newer_df, "newer"),
        (older_df, "older"),
    ):
        upsert_staging(warehouse, batch_df, load_id, at(2))
        assert values(
            warehouse.read(LATEST_ROWS), "id", "current_price", "first_fetched_at"
        ) == [
            ("kept", 10, at(0)),
            ("new", 10, at(1)),
            ("updated", None, at(0)),
        ]
    assert set(STAGING_COLUMNS) <= set(warehouse.read(LATEST_ROWS).columns)
    null_key_df = spark.read.parquet(warehouse.path(UNKEYED_FOLDER))
    assert values(null_key_df, "id", "load") == [(None, "newer")]


def test_quarantine_preserves_raw_values_and_rerun_overwrites_both_outputs(warehouse):
    load_with_quarantine(
        warehouse,
        make_snapshots_df(warehouse, make_snapshot(at(), record("gone"), record(None))),
        at(),
    )
    rows = make_snapshot(
        at(), record("fine"), record("zero", rank=" 0.0 "), record("dear", price="1e12")
    )
    load_with_quarantine(warehouse, make_snapshots_df(warehouse, rows), at())
    assert warehouse.read_view(ACCEPTED).columns == ["fetched_at", *STAGING_COLUMNS]
    assert values(warehouse.read_view(ACCEPTED), "id") == ["fine"]
    quarantined_df = warehouse.read_view(QUARANTINE)
    assert values(
        quarantined_df, "verdict", "raw.market_cap_rank", "raw.current_price"
    ) == [
        ("invalid_rank", " 0.0 ", "10"),
        ("out_of_bounds", "1", "1e12"),
    ]


@pytest.mark.parametrize("storage_format", ["json", "parquet"])
def test_rearchiving_one_day_preserves_other_days(spark, warehouse, storage_format):
    archive_history(
        warehouse, make_snapshots_df(warehouse, THREE_MONTH_SNAPSHOTS), storage_format
    )
    path = archive_history(
        warehouse,
        make_snapshots_df(warehouse, THREE_MONTH_SNAPSHOTS[:1]),
        storage_format,
    )
    assert values(read_raw(spark, path, ARCHIVE_SCHEMA), "id") == ["a", "b", "c"]


def test_mart_history_filters_use_pushdown_or_partition_pruning(
    spark, warehouse, sample_dir
):
    mart_layout.store_mart_history(warehouse, mart_history(spark, sample_dir))
    history_df = warehouse.read(mart_layout.MART_HISTORY)
    filters = mart_layout.standard_filters() | {
        "time": mart_layout.in_time_range(at(6), at(8))
    }
    plan_patterns = {
        "rank": r"PushedFilters: .*LessThanOrEqual\(market_cap_rank,5\)",
        "dominance": r"PushedFilters: .*GreaterThan\(market_dominance_pct,10",
        "trend": "PartitionFilters: .*strong_gain",
        "liquidity": "PartitionFilters: .*high_liquidity",
        "time": "PartitionFilters: .*snapshot_month.*2025-02",
    }
    for name, condition in filters.items():
        assert re.search(
            plan_patterns[name], get_physical_plan(history_df.filter(condition))
        ), name
    timestamps = values(history_df, "fetched_at")
    assert values(history_df.filter(filters["time"]), "fetched_at") == [
        t for t in timestamps if at(6) <= t <= at(8)
    ]
