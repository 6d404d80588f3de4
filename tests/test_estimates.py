"""Tests that approximate counts and quantiles stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from coinstrata.analytics.market import approx_active_assets
from coinstrata.monitoring.feeds import approx_feed_latency
from tests.tables import at, record, make_snapshot, read_table_rows, write_table


def assert_quantiles(row, prefix, percentiles, sample, error):
    sorted_values = sorted(value for value in sample if value is not None)
    estimates = [row[f"{prefix}_p{percentile:02d}"] for percentile in percentiles]
    if not sorted_values:
        assert set(estimates) == {None}
        return
    assert estimates == sorted(estimates)
    for percentile, estimate in zip(percentiles, estimates):
        ranks = range(
            bisect_left(sorted_values, estimate) + 1,
            bisect_right(sorted_values, estimate) + 1,
        )
        rank_errors = [
            abs(rank - percentile / 100 * len(sorted_values)) for rank in ranks
        ]
        assert min(rank_errors) <= error * len(sorted_values) + 1


def assert_active_assets(spark, data_dir):
    rows_by_period = defaultdict(list)
    for row in read_table_rows(data_dir, "market_snapshots"):
        day = f"{row['fetched_at']:%Y-%m-%d}"
        for period in (("day", day), ("month", day[:7]), ("all", "all")):
            rows_by_period[period].append(row)
    actual = approx_active_assets(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(rows_by_period)
    for row in actual:
        source_rows = rows_by_period[row[:2]]
        asset_count = len({source["id"] for source in source_rows} - {None})
        symbol_count = len(
            {
                source["symbol"].upper()
                for source in source_rows
                if source["symbol"] is not None
            }
        )
        assert row.records == len(source_rows)
        assert abs(row.approx_assets - asset_count) <= 0.04 * asset_count
        assert abs(row.approx_symbols - symbol_count) <= 0.04 * symbol_count


def test_active_assets(spark, any_dir):
    assert_active_assets(spark, any_dir)


def test_active_assets_beyond_sketch_exact_range(spark, tmp_path):
    for day in (0, 1, 9):
        assets = (
            record(f"{index:x}") for index in range(3000 * day, 3000 * day + 20_000)
        )
        write_table(tmp_path, "market_snapshots", make_snapshot(at(day), *assets))
    write_table(tmp_path, "market_snapshots", make_snapshot(at(3), {"id": None}))
    assert_active_assets(spark, str(tmp_path))


def test_feed_latency(spark, any_dir):
    latencies_by_day_venue = defaultdict(list)
    for tick in {
        row["tick_id"]: row for row in read_table_rows(any_dir, "exchange_ticks")
    }.values():
        latency = tick["received_at"] - tick["traded_at"]
        latencies_by_day_venue[tick["received_at"].date(), tick["venue"]].append(
            latency.total_seconds()
        )
    actual = approx_feed_latency(spark, any_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(latencies_by_day_venue)
    for row in actual:
        latencies = latencies_by_day_venue[row[:2]]
        assert (row.ticks, row.late_ticks) == (
            len(latencies),
            sum(latency >= 5 for latency in latencies),
        )
        assert_quantiles(row, "latency", (50, 95, 99), latencies, error=0.0005)
