"""Tests for portfolio metrics, using cases small enough to verify by hand."""

from decimal import Decimal

import pytest

from coinstrata.analytics.portfolios import (
    compute_realized_gains,
    compute_historical_var,
    compute_daily_valuations,
)
from tests.tables import at, make_df, record, make_snapshot, values


def make_trades_df(spark, *quantities_and_prices):
    """Build one trade per day for a single portfolio and asset, with every row duplicated."""
    rows = [
        {
            "trade_id": -day,
            "portfolio_id": 1,
            "asset_id": "alpha",
            "traded_at": at(day),
            "quantity": Decimal(quantity),
            "price": float(price),
        }
        for day, (quantity, price) in enumerate(quantities_and_prices)
    ]
    return make_df(spark, "portfolio_trades", rows * 2)


def make_closing_prices_df(spark, prices_by_day):
    snapshots = [
        make_snapshot(at(day), record("alpha", price=price))
        for day, price in prices_by_day
    ]
    return make_df(
        spark, "market_snapshots", [row for rows in snapshots for row in rows]
    )


@pytest.mark.parametrize(
    "traded, closed, gain, still_open, open_cost",
    [
        ([(2, 10), (2, 20), (-3, 30)], 3, 50, 1, 20),
        ([(-2, 30), (1, 10)], 1, 20, -1, -30),
        ([(1, 10), (-3, 20), (4, 15)], 3, 20, 2, 30),
        ([(5, 10)], 0, 0, 5, 50),
        (
            [(1, price) for price in range(1, 41)] + [(-30, 100)],
            30,
            3000 - 465,
            10,
            355,
        ),
    ],
    ids=[
        "oldest lot first",
        "short sale",
        "through zero and back",
        "never sold",
        "busy position",
    ],
)
def test_realized_gains_use_fifo_lot_matching(
    spread_out, traded, closed, gain, still_open, open_cost
):
    result_df = compute_realized_gains(make_trades_df(spread_out, *traded)).drop(
        "portfolio_id", "asset_id"
    )
    assert values(result_df, *result_df.columns) == [
        (closed, gain, still_open, open_cost)
    ]


def test_historical_var_applies_past_returns_to_current_holdings(spark):
    history = make_closing_prices_df(spark, enumerate([100, 50, 100, 80]))
    (risk,) = compute_historical_var(
        make_trades_df(spark, (3, 1), (-1, 1)), history, confidence=0.5
    ).collect()
    assert (risk.days, risk.value_at_risk, risk.worst_loss) == pytest.approx(
        (3, 32, 80)
    )
    assert risk.worst_date == at(1).date()


def test_historical_var_uses_all_market_days_for_every_portfolio(spark):
    constant_price_rows = [
        row for day in range(11) for row in make_snapshot(at(day), record("steady"))
    ]
    history = make_closing_prices_df(spark, [(0, 100), (1, 50)]).union(
        make_df(spark, "market_snapshots", constant_price_rows)
    )
    holdings = [
        (1, "alpha", "100"),
        (2, "alpha", "100"),
        (2, "steady", "1e-8"),
        (3, "unknown", "1"),
    ]
    rows = [
        {
            "trade_id": trade_id,
            "portfolio_id": portfolio,
            "asset_id": asset,
            "quantity": Decimal(quantity),
        }
        for trade_id, (portfolio, asset, quantity) in enumerate(holdings)
    ]
    result_df = compute_historical_var(
        make_df(spark, "portfolio_trades", rows), history
    )
    # Nine of ten days have no loss, so the 95th percentile interpolates to 55% of the worst loss.
    assert values(
        result_df, "portfolio_id", "unpriced_holdings", "days", "value_at_risk"
    ) == [
        (1, 0, 10, pytest.approx(1375)),
        (2, 0, 10, pytest.approx(1375)),
        (3, 1, 10, 0),
    ]


def test_daily_valuations_forward_fill_latest_close(spark):
    result_df = compute_daily_valuations(
        make_trades_df(spark, (2, 1)), make_closing_prices_df(spark, [(1, 10), (3, 30)])
    )
    assert values(result_df, "market_date", "unpriced_holdings", "market_value") == [
        (at(0).date(), 1, 0),
        (at(1).date(), 0, 20),
        (at(2).date(), 0, 20),
        (at(3).date(), 0, 60),
    ]
