"""Test quality checks and monitors against hand-computed results, covering ties, nulls and boundaries."""

import math
from datetime import date
from decimal import Decimal

from pytest import approx

from tests.tables import at, day, record, make_response, make_snapshot


def landed(path, size=1, minutes=0):
    root = path.partition("/")[0]
    modified_at = at(minutes=minutes)
    return {
        "file_path": path,
        "landing_root": root,
        "size_bytes": size,
        "modified_at": modified_at,
    }


def test_freshness_threshold_is_one_hour_inclusive(report):
    times = [
        "09:00:00Z",
        "08:00:00.0Z",
        "07:59:59.5Z",
        "09:00:00.000001Z",
        "08:30:00",
        "25:00:00Z",
    ]
    rows = make_snapshot(
        at(), *(record("a", last_updated=f"2025-01-27T{time}") for time in times)
    )
    rows += make_snapshot(at(1), record("a"))
    rows += make_snapshot(at(2), record("a", last_updated="2025-01-29T08:59:00Z"))
    assert report("check_freshness", rows) == [
        (at(), 2, 1, 1, 2, 3600.5, False),
        (at(1), 0, 0, 0, 1, None, False),
        (at(2), 1, 0, 0, 0, 60, True),
    ]


def test_price_range_is_inclusive_and_reports_only_first_violation(report):
    tracked_assets = [
        {"asset_id": "a", "min_price": 5.0, "max_price": 20.0},
        {"asset_id": "free", "min_price": math.nan},
    ]
    records = [
        record("a", price=price, high_24h="19")
        for price in ("n/a", 0, 4, 5, 19, 20, 21)
    ]
    rows = make_snapshot(at(), *records, record("free"), record("A", price=1))
    columns = ("current_price", "problem")
    assert report(
        "check_price_range", rows, *columns, tracked_assets=tracked_assets
    ) == [
        (None, "missing"),
        (0, "not_positive"),
        (4, "below_bound"),
        (20, "outside_24h_range"),
        (21, "above_bound"),
    ]


def test_primary_key_check_reports_null_and_duplicate_keys_per_layer(report):
    rows = make_snapshot(
        at(), record(None, cap=None), record("a", 50), record("a", 50), record("a", 51)
    )
    rows += make_snapshot(at(), record("b"), record("B")) + make_snapshot(
        at(1), record("b")
    )
    assert report("check_primary_key", rows) == [
        (at(), "mart", "a", "repeated_key", 2),
        (at(), "staging", None, "null_key", 1),
        (at(), "staging", "a", "repeated_key", 3),
    ]


def test_rank_order_allows_gaps_but_flags_tied_market_caps(report):
    listings = [
        ("a", 1, 90),
        ("b", 7, 50),
        ("c", 8, 50),
        ("d", 30, 10),
        ("e", 999, 99),
        ("f", 2, 0),
    ]
    rows = make_snapshot(
        at(), *(record(asset, rank, cap=cap) for asset, rank, cap in listings)
    )
    assert report("check_rank_order", rows) == [(at(), "c", 8, 50, 3, 2)]


def test_only_integer_ranks_below_one_are_invalid(report):
    rows = make_snapshot(
        at(), *(record("a", rank) for rank in (1, " 0 ", "-2.0", "-0.5", "n/a", None))
    )
    assert report("check_rank_valid", rows, "market_cap_rank", "raw_rank") == [
        (-2, "-2.0"),
        (0, " 0 "),
    ]


def test_type_bounds_detect_rounding_overflow_and_count_code_points(report):
    rows = make_snapshot(
        at(),
        record("fits", symbol="😀" * 20, price_change_percentage_24h="999999.99994"),
        record("over", symbol="x" * 21, price_change_percentage_24h="-999999.99996"),
    )
    assert report("check_type_bounds", rows, "id", "column_name", "declared_type") == [
        ("over", "price_change_percentage_24h", "NUMERIC(10,4)"),
        ("over", "symbol", "VARCHAR(20)"),
    ]


def test_missing_parsed_and_rejected_counts_sum_to_row_count(report):
    prices = [None, " 1e3\n", "-.5", "", "NaN", "1,000", "1d", "1e999"]
    results = report(
        "numeric_coercion", make_snapshot(at(), *(record("a", price=p) for p in prices))
    )
    stats_by_column = {row[1]: row[2:] for row in results}
    assert len(stats_by_column) == 15
    assert stats_by_column["current_price"] == (1, 2, 5, -0.5, 1000)
    assert stats_by_column["max_supply"] == (8, 0, 0, None, None)


def test_symbol_collisions_ignore_case_but_not_whitespace(report):
    listings = [
        ("b", 3, "x"),
        ("b", 3, "x"),
        ("a", 3, "X"),
        ("c", 1, "x "),
        (None, 1, "x"),
    ]
    rows = make_snapshot(
        at(), *(record(asset, rank, symbol=symbol) for asset, rank, symbol in listings)
    )
    assert report("symbol_collisions", rows) == [(at(), "X", 2, "a", 3)]


def test_failed_page_is_recovered_only_by_response_in_same_currency(report):
    rows = [make_response(1, at(), []), make_response(2, at(), None, status=None)]
    rows += [
        make_response(3, at(), [], page=2, status=500),
        make_response(4, at(), [1], page=2),
    ]
    rows += [
        make_response(5, at(), "[{", 2, currency="eur"),
        make_response(6, at(), [{}], 2, currency="eur"),
    ]
    columns = ("request_id", "reason", "recovered", "fetch_complete")
    assert report("failed_page_report", rows, *columns, table="api_pages") == [
        (2, "timeout", True, False),
        (3, "http_error", False, False),
        (4, "bad_body", False, False),
        (5, "bad_body", True, True),
    ]


def test_retention_archives_partitions_older_than_30_days_except_latest(report):
    paths = [
        "a/2025-02-03/x.json",
        "a/2025-02-03/x.tmp",
        "a/2025-02-04/x",
        "a/2025-03-07/x",
    ]
    paths += ["b/2024-03-06/x", "b/2025-02-30/x", "b/2025-03-01/deeper/x"]
    assert report("bronze_retention", map(landed, paths), table="landed_files") == [
        ("a", date(2025, 2, 3), 2, 2, 31, "archive"),
        ("a", date(2025, 2, 4), 1, 1, 30, "keep"),
        ("a", date(2025, 3, 7), 1, 1, -1, "keep"),
        ("b", date(2024, 3, 6), 1, 1, 365, "keep"),
    ]


def test_missing_format_takes_precedence_over_empty_file(report):
    sizes = {
        "1.json": 100,
        "1.parquet": 150,
        "2.json": 0,
        "2.PARQUET": 5,
        "3.parquet": 5,
    }
    sizes |= {"4.json": 5, "4.parquet": 0}
    rows = [landed(f"a/{name}", size) for name, size in sizes.items()]
    assert report("check_bronze_formats", rows, table="landed_files") == [
        ("a", "a/1", 100, 150, "ok", -50),
        ("a", "a/2", 0, None, "parquet_missing", None),
        ("a", "a/3", None, 5, "json_missing", None),
        ("a", "a/4", 5, 0, "empty_file", None),
    ]


def test_latest_raw_file_prefers_parquet_over_newer_json_and_breaks_ties_by_path(
    report,
):
    rows = [landed("a/1.parquet"), landed("a/2.parquet", 0), landed("a/3.json")]
    rows += [
        landed("a/4.json", minutes=1),
        landed("b/1.json", minutes=1),
        landed("b/2.json"),
    ]
    assert report(
        "latest_raw_file", [*rows, landed("c/1.PARQUET")], table="landed_files"
    ) == [
        ("a", "a/2.parquet", "parquet", at(), 0, 1),
        ("b", "b/1.json", "json", at(minutes=1), 1, 0),
        ("c", None, None, None, None, None),
    ]


def test_fetch_schedule_slot_start_is_inclusive(report):
    times = [
        at(seconds=1.5),
        at(seconds=1.5),
        at(hours=3, microseconds=-1),
        at(hours=9),
    ]
    rows = [row for time in times for row in make_snapshot(time, record("a"))]
    assert report("fetch_schedule_gaps", rows) == [
        (at(), 2, 3, False, 1.5),
        (at(hours=3), 0, 0, True, None),
        (at(hours=9), 1, 1, False, 0),
    ]


def test_throughput_uses_only_successful_runs_with_record_count_and_duration(report):
    entries = [
        ("gold", "SUCCESS", 10, Decimal(2)),
        ("gold", "success", 90, None),
        ("gold", "success", None, Decimal(5)),
        ("gold", "Failed", 7, Decimal(99)),
        ("Gold", "running", 1, Decimal(1)),
    ]
    columns = ("stage", "status", "records_processed", "duration_seconds")
    rows = [
        {"run_id": run_id, "run_timestamp": at(), **dict(zip(columns, entry))}
        for run_id, entry in enumerate(entries)
    ]
    assert report("stage_reliability", rows, table="run_log") == [
        (day(0), "Gold", 1, 0, 0, None, None, None, None, None),
        (day(0), "gold", 4, 3, 1, 0.25, 100, 3.5, 5, approx(5)),
    ]
