"""Test history reports against hand-calculated results, covering ties, nulls and boundaries."""

from datetime import datetime
from statistics import stdev

from pytest import approx

from tests.tables import at, make_daily_snapshots, day, record, make_snapshot


def test_max_drawdown_ties_use_earliest_trough_and_latest_peak(report):
    rows = make_daily_snapshots(
        twice=[10, 10, 5, 10, 5], never=[1, 1, 2], sunk=[4, "n/a", 0, 3], none=[-1]
    )
    assert report("max_drawdown", rows) == [
        ("never", 0, None, None, None),
        ("sunk", -25, day(0), day(3), None),
        ("twice", -50, day(1), day(2), day(3)),
    ]


def test_index_weight_cap_is_reapplied_after_redistribution(report):
    small_caps = [record(f"small-{i}", cap=10) for i in range(10)]
    other_records = [
        record("a", cap=880),
        record("b", cap=20),
        record("zero", cap=0),
        record(None),
    ]
    rows = make_snapshot(at(0), *other_records, *small_caps)
    rows += make_snapshot(
        at(1), record("a", cap=3), record("a", cap=3), record("b", cap=1)
    )
    assert report("capped_index_weights", rows) == [
        (at(0), "a", approx(0.88), approx(0.1)),
        (at(0), "b", approx(0.02), approx(0.1)),
        *((at(0), asset["id"], approx(0.01), approx(0.08)) for asset in small_caps),
        (at(1), "a", 0.75, 0.5),
        (at(1), "b", 0.25, 0.5),
    ]


def test_beta_requires_twenty_days_and_correlation_requires_variance(report):
    # Index returns alternate between +100% and -50%, and "double" between +300% and -75%.
    rows = make_daily_snapshots(
        double=[1, 4] * 10 + [1], flat=[7] * 21, short=[1, 2] * 10
    )
    rows = [row | {"market_cap_rank": "51"} for row in rows] + make_daily_snapshots(
        index=[1, 2] * 10 + [1]
    )
    assert report("asset_beta", rows) == [
        ("double", 20, approx(2.5), approx(0.5), approx(1)),
        ("flat", 20, 0, 0, None),
        ("index", 20, approx(1), approx(0), approx(1)),
    ]


def test_index_uses_previous_day_weights_and_skips_days_without_constituents(report):
    rows = make_snapshot(
        at(0), record("a", 1, 10, 300), record("b", 50, 10, 100), record("c", 51)
    )
    rows += make_snapshot(
        at(1), record("a", 60, 11, 1), record("b", 1, 5, 1), record("c", 1, 99)
    )
    rows += make_daily_snapshots(a=[None, None, None, 1, 2])
    assert report("cap_weighted_index", rows) == [
        (day(1), 2, approx(-0.05), approx(950)),
        (day(4), 1, 1, approx(1900)),
    ]


def test_market_as_of_includes_midnight_snapshot_and_forward_fills(report):
    midnights = [datetime(2025, 1, 28 + offset) for offset in range(3)]
    rows = make_snapshot(at(0), record("replaced")) + make_snapshot(
        midnights[0], record(None), record(None)
    )
    rows += make_snapshot(midnights[1].replace(microsecond=1), record("late"))
    assert report("market_as_of", rows, "as_of", "id") == [
        *[(midnights[0], None)] * 2,
        *[(midnights[1], None)] * 2,
        (midnights[2], "late"),
    ]


def test_snapshot_changes_use_null_safe_comparison(report):
    rows = make_snapshot(
        at(0), *map(record, ("gone", "lost", "same")), record("nulls", price="n/a")
    )
    rows += make_snapshot(
        at(1), record("new"), record("nulls", price=None), record("lost", price=None)
    )
    rows += make_snapshot(
        at(1), record("same", price="1e1"), record("same", price=9), record(None)
    )
    assert report(
        "snapshot_changes", rows, "id", "change_type", "old_price", "new_price"
    ) == [
        ("gone", "removed", 10, None),
        ("lost", "changed", 10, None),
        ("new", "added", None, 10),
    ]


def test_mart_membership_requires_market_cap_and_top_fifty_rank(report):
    rows = make_snapshot(
        at(0), record("slips", 50), record("capless", 3), record("climbs", 51)
    )
    rows += make_snapshot(
        at(1), record("slips", 51), record("capless", 3, cap=None), record(None)
    )
    rows += make_snapshot(at(1), record("climbs", 40), record("climbs", 30))
    rows += make_snapshot(at(1), record("climbs", 2, cap=None))
    assert report("mart_turnover", rows, "id", "movement", "member_rank") == [
        ("capless", "left", 3),
        ("climbs", "entered", 30),
        ("slips", "left", 50),
    ]


def test_sentiment_streak_continues_when_segment_is_missing_from_snapshot(report):
    changes = [(1, "0.001"), (999, "-5"), (1, "3"), (1, None), (1, "0"), (1, "-1")]
    rows = [
        row
        for offset, (rank, change) in enumerate(changes)
        for row in make_snapshot(
            at(offset), record("a", rank, price_change_percentage_24h=change)
        )
    ]
    assert report("sentiment_streaks", rows) == [
        ("large_cap", at(0), at(2), "bullish", 2, False),
        ("large_cap", at(3), at(4), "neutral", 2, False),
        ("large_cap", at(5), at(5), "bearish", 1, True),
    ]


def test_period_return_requires_close_on_exact_lookback_date(report):
    rows = make_daily_snapshots(a=[10, 15, None, None, None, None, None, 20])
    rows += make_snapshot(at(7), record("a", price=40)) + make_snapshot(
        at(7, hours=1), record("a", price=0)
    )
    assert report("period_returns", rows) == [
        ("a", day(0), 10, None, None, None),
        ("a", day(1), 15, 0.5, None, None),
        ("a", day(7), 40, None, 3, None),
    ]


def test_daily_prices_are_forward_filled_up_to_last_close(report):
    assert report(
        "filled_daily_prices", make_daily_snapshots(a=[0, 5, "n/a", None, 6, -1])
    ) == [
        ("a", day(1), 5, day(1), 0),
        ("a", day(2), 5, day(1), 1),
        ("a", day(3), 5, day(1), 2),
        ("a", day(4), 6, day(4), 0),
    ]


def test_new_all_time_high_must_exceed_prior_prices_and_reported_highs(report):
    quotes = [(10, "20"), (20, None), (25, "100"), (99, "1")]
    rows = [
        row
        for offset, (price, high) in enumerate(quotes)
        for row in make_snapshot(at(offset), record("a", price=price, ath=high))
    ]
    assert report("new_all_time_highs", rows) == [("a", at(2), 25, 20, 25)]


def test_concentration_ninety_percent_threshold_is_inclusive(report):
    caps = {"a": 50, "b": 20, "c": 20, "d": 10, "zero": 0, "junk": "n/a", None: 900}
    rows = make_snapshot(at(), *(record(asset, cap=cap) for asset, cap in caps.items()))
    ((_, *metrics),) = report("market_concentration", rows)
    assert metrics == approx([4, 50, 100, 100, 3400, 3])


def test_top_movers_break_ties_by_id_and_exclude_unchanged_prices(report):
    rows = make_daily_snapshots(
        flat=[1, 1], down=[2, 1], **{asset: [1, 2] for asset in "kjihgfedcbZ"}
    )
    assert report("daily_top_movers", rows, "mover_side", "list_position", "id") == [
        *(
            ("gainer", position, asset)
            for position, asset in enumerate("Zbcdefghij", 1)
        ),
        ("loser", 1, "down"),
    ]


def test_reverting_to_previous_identity_creates_new_version(report):
    identities = [("old", "A"), ("OLD", " A "), (None, "B"), ("new", "A"), ("old", "A")]
    rows = [
        row
        for offset, (symbol, name) in enumerate(identities)
        for row in make_snapshot(at(offset), record("a", symbol=symbol, name=name))
    ]
    assert report("asset_identity_history", rows) == [
        ("a", 1, "OLD", "A", at(0), at(3), 2),
        ("a", 2, "NEW", "A", at(3), at(4), 1),
        ("a", 3, "OLD", "A", at(4), None, 1),
    ]


def test_failure_episodes_end_only_on_success_and_break_timestamp_ties_by_run_id(
    report,
):
    entries = [
        (0, "FAILED", None),
        (0, "failed", "b"),
        (1, "running", None),
        (2, "Success", None),
    ]
    rows = [
        {"run_id": run_id, "run_timestamp": at(minutes=minute), "stage": "gold"}
        | {"status": status, "error_message": error}
        for run_id, (minute, status, error) in enumerate([*entries, (2, "failed", "c")])
    ]
    assert report("failure_episodes", rows, table="run_log") == [
        (0, "gold", at(), at(), 2, None, at(minutes=2), 120),
        (4, "gold", at(minutes=2), at(minutes=2), 1, "c", None, None),
    ]


def test_range_report_aggregates_only_rows_within_each_range(report):
    # Day 4 is January 31, and days 4 to 10 form the trailing seven-day window.
    rows = make_snapshot(
        at(3), record("a", 1, 10, 25), record("a", 60, 20, 25), record(None, cap=50)
    )
    rows += make_snapshot(at(4), record("a", 20, 30, 10)) + make_snapshot(
        at(10), record("a", 60, "n/a")
    )
    columns = (
        "records",
        "mart_records",
        "avg_dominance_pct",
        "usual_category",
        "price_change_pct",
    )
    assert report("history_range_report", rows, "range_label", *columns) == [
        ("2025-01", 3, 2, 62.5, "large_cap", 50),
        ("2025-02", 1, 0, None, "small_cap", None),
        ("all", 4, 2, 62.5, "small_cap", 50),
        ("last_7_days", 2, 1, 100, "mid_cap", 0),
    ]


def test_daily_bar_closes_on_last_valid_price_even_with_null_market_cap(report):
    rows = make_snapshot(at(), record("a", price=1), record("a", price=6))
    rows += make_snapshot(at(hours=1), record("a", price=9))
    rows += make_snapshot(at(hours=2), record("a", None, 4, None))
    rows += make_snapshot(at(hours=3), record("a", price=0), record(None))
    assert report("daily_asset_bars", rows) == [
        ("a", day(0), 3, 6, 9, 4, 4, None, None, 999)
    ]


def test_rolling_volatility_uses_calendar_days_and_requires_two_returns(report):
    actual = report(
        "rolling_volatility",
        make_daily_snapshots(a=[4, 8, 4, None, None, None, None, 6, 6]),
    )
    assert [row[1] for row in actual] == [day(offset) for offset in (0, 1, 2, 7, 8)]
    assert actual[1][2:] == (6, 6, 1, 1, None, None)
    assert actual[3][2:] == approx((6, 5.5, 2, 2, stdev([1, -0.5]), stdev([1, -0.5])))
    assert actual[4][2:] == approx(
        (16 / 3, 5.6, 2, 3, stdev([-0.5, 0]), stdev([1, -0.5, 0]))
    )


def test_smoothing_updates_once_per_quote_regardless_of_time_gaps(report):
    rows = make_daily_snapshots(a=[100, 0, None, 451], b=[1000, 649])
    assert report("smoothed_trend_signals", rows) == [
        ("a", at(0), 100, 100, 100, "flat"),
        ("a", at(3), 451, approx(154), approx(126), "up"),
        ("b", at(0), 1000, 1000, 1000, "flat"),
        ("b", at(1), 649, approx(946), approx(974), "down"),
    ]


def test_asset_is_counted_once_per_normalized_category(report):
    categories = {
        "a": [" Gaming", "gaming", "lending"],
        "b": ["GAMING", None],
        "c": ["", " "],
    }
    tracked = [
        {"asset_id": asset, "categories": names} for asset, names in categories.items()
    ]
    rows = make_daily_snapshots(a=[1, 2], b=[1, 1], c=[2, 1], d=[1, 1], e=[1, 3])
    assert report("category_performance", rows, tracked_assets=tracked) == [
        (day(1), "gaming", 2, 1, 0.5, 0.5),
        (day(1), "lending", 1, 1, 1, 1),
        (day(1), "uncategorized", 3, 1, 0.5, 0),
    ]


def test_segment_transitions_are_grouped_by_end_month(report):
    ranks = {0: 10, 1: 10, 2: 10, 4: 11, 9: None}
    rows = [
        row
        for offset, rank in ranks.items()
        for row in make_snapshot(at(offset), record("a", rank))
    ]
    assert report("segment_transitions", rows * 2) == [
        ("2025-01", "large_cap", "large_cap", 2, 1, approx(2 / 3)),
        ("2025-01", "large_cap", "mid_cap", 1, 1, approx(1 / 3)),
        ("2025-02", "mid_cap", "unranked", 1, 1, 1),
    ]


def test_segment_digest_is_empty_when_all_rows_are_unranked(report):
    bearish = record("a", 51, price_change_percentage_24h="-0.001")
    rows = make_snapshot(at(0), bearish, bearish, record("b", 10)) + make_snapshot(
        at(1), record("a", 999)
    )
    digest = (
        '[{"name":"large_cap","count":1,"sentiment":"neutral"},'
        '{"name":"small_cap","count":2,"sentiment":"bearish"}]'
    )
    assert report("segment_digest", rows) == [
        (at(0), 2, 3, digest),
        (at(1), 0, 0, "[]"),
    ]


def test_top_lists_keep_duplicates_and_sort_null_ids_last(report):
    assets = [(None, 1, 10), ("a", 1, None), ("Z", 1, 10), ("Z", 1, 10), ("b", 50, 70)]
    records = [record(asset, rank, cap=cap) for asset, rank, cap in assets]
    rows = make_snapshot(at(), *records, record("c", 51, cap=200))
    positions = report("top_assets", rows, "list_position", "id")
    assert positions == list(enumerate(["Z", "Z", "a", None, "b"], 1))
    shares = report("top_dominance", rows, "list_position", "id", "dominance")
    assert shares == [(1, "Z", 3.33), (2, "Z", 3.33), (3, None, 3.33), (4, "b", 23.33)]


def test_rollup_subtotals_count_distinct_assets(report):
    boundary_values = {"price_change_percentage_24h": "10", "total_volume": "500"}
    boundary_record = record("a", high_24h="12", low_24h="9", **boundary_values)
    actual = report(
        "trend_liquidity_rollup",
        make_snapshot(at(), boundary_record, record("a"), record(None)),
    )
    metrics_by_group = {row[1:4]: row[4:] for row in actual}
    assert len(metrics_by_group) == 14
    assert metrics_by_group["large_cap", "moderate_gain", "medium_liquidity"] == (
        1,
        1,
        approx(30),
    )
    assert metrics_by_group["all", "strong_loss", "low_liquidity"] == (2, 1, None)
    assert metrics_by_group["all", "all", "all"] == (3, 1, approx(30))
