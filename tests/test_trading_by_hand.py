"""Test venue and portfolio reports on hand-calculated cases covering ties, nulls and boundaries."""

import math
from decimal import Decimal

from pytest import approx

from tests.tables import at, make_daily_snapshots, day, record, make_snapshot, make_tick


def make_trade(trade_id, asset, quantity, days=0, price=10.0, fee=None, portfolio=1):
    return {
        "trade_id": trade_id,
        "portfolio_id": portfolio,
        "asset_id": asset,
        "traded_at": at(days),
        "booked_at": at(30),
        "quantity": Decimal(quantity),
        "price": price,
        "fee": fee,
    }


def test_spread_uses_latest_tick_per_venue_and_minute(report):
    rows = [
        make_tick(1, at(seconds=59), 99.0),
        make_tick(2, at(seconds=59), 12.0),
        make_tick(9, at(), 1.0),
    ]
    rows += [make_tick(3, at(), venue="south"), make_tick(4, at(), venue="east")]
    rows += [
        make_tick(5, at(), math.inf, venue="west"),
        make_tick(6, at(minutes=1), venue="west"),
    ]
    rows += [make_tick(7, at(minutes=2)), make_tick(8, at(minutes=2), venue="West")]
    assert report("venue_spreads", rows, table="exchange_ticks") == [
        ("alpha", at(), 3, "east", 10, "north", 12, approx(20)),
        ("alpha", at(minutes=2), 2, "West", 10, "West", 10, 0),
    ]


def test_liquidity_deduplicates_ticks_and_groups_late_ticks_by_trade_date(report):
    late_tick = make_tick(2, at(), 20.0, 1.0) | {"received_at": at(2)}
    rows = [make_tick(1, at(), 10.0, 4.0), make_tick(1, at(), 10.0, 4.0), late_tick]
    rows += [
        make_tick(3, at(), 4.0, 5.0, venue="North"),
        make_tick(4, at(), quantity=-1.0),
    ]
    rows += [make_tick(5, at(), asset=None), make_tick(6, at(), math.nan)]
    assert report("venue_liquidity", rows, table="exchange_ticks") == [
        (day(0), "alpha", "North", 1, 5, 20, 4, 8, 0.25),
        (day(0), "alpha", "north", 2, 5, 60, 12, 8, 0.75),
    ]


def test_quote_is_valid_for_one_day_with_inclusive_bounds(report):
    quotes = make_snapshot(at(), record("alpha", price=4), record("alpha", price=8))
    quotes += make_snapshot(at(hours=1), record("alpha", price=0))
    timestamps = [at(microseconds=-1), at(), at(1), at(1, microseconds=1)]
    ticks = [
        make_tick(tick_id, timestamp) for tick_id, timestamp in enumerate(timestamps)
    ]
    columns = ("tick_id", "quote_at", "quote_price", "deviation_pct")
    assert report(
        "tick_snapshot_deviation", quotes, *columns, exchange_ticks=ticks * 2
    ) == [
        (0, None, None, None),
        (1, at(), 8, 25),
        (2, at(), 8, 25),
        (3, None, None, None),
    ]


def test_holdings_use_latest_close_and_offsetting_trades_net_to_zero(report):
    trades = [
        make_trade(1, "a", "0.1"),
        make_trade(2, "a", "0.2"),
        make_trade(2, "a", "0.2"),
    ]
    trades += [make_trade(3, "b", "-2"), make_trade(4, "a", "-0.3", days=2)]
    trades.append(make_trade(5, "a", "1", days=3, portfolio=2))
    rows = make_daily_snapshots(a=[100], b=[None, 5, 6])
    assert report("portfolio_daily_value", rows, portfolio_trades=trades) == [
        (1, day(0), 2, 1, approx(30)),
        (1, day(1), 2, 0, approx(20)),
        (1, day(2), 1, 0, approx(-12)),
    ]


def test_closed_position_reports_profit_without_market_price(report):
    trades = [
        make_trade(1, "a", "6", fee=2.0),
        make_trade(2, "a", "9", price=0.0),
        make_trade(3, "open", "1"),
    ]
    trades += [
        make_trade(4, "closed", "3", fee=math.nan),
        make_trade(5, "closed", "-3", price=15.0),
    ]
    trades.append(make_trade(6, "a", "-1", portfolio=2))
    assert report(
        "portfolio_attribution",
        make_daily_snapshots(a=[99, 12, 0]),
        portfolio_trades=trades * 2,
    ) == [
        (1, "a", 6, 62, 12, 10, approx(10)),
        (1, "closed", 0, -15, None, 15, approx(15)),
        (1, "open", 1, 10, None, None, None),
        (2, "a", -1, -10, 12, -2, None),
    ]
