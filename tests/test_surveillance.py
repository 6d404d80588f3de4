"""Test that manipulation detection flags injected patterns and ignores similar benign activity."""

import pytest

from coinstrata.analytics.surveillance import (
    detect_venue_price_outliers,
    manipulation_warnings,
    detect_pump_and_dumps,
)
from coinstrata.operators.cleaning import clean
from tests.tables import (
    at,
    make_df,
    record,
    make_snapshot,
    read_table_rows,
    make_tick,
    values,
)


def test_pump_and_dump_requires_high_volume_rally_and_collapse(spark):
    baseline = [(10, 100)] * 9
    series_by_asset = {
        "pumped": [*baseline, (13, 500), (18, 1200), (11, 300), (10, 100)],
        "repriced": [*baseline, (13, 500), (18, 1200), (17, 300), (18, 100)],
        "thinly-traded": [*baseline, (13, 100), (18, 120), (11, 100), (10, 100)],
        "busy": [*baseline, (10, 500), (11, 1200), (10, 300), (10, 100)],
        "misprinted": [*baseline, (10, 500), (1000, 1200), (10, 300), (10, 100)],
    }
    rows = [
        row
        for asset, series in series_by_asset.items()
        for day, (price, volume) in enumerate(series)
        for row in make_snapshot(
            at(day), record(asset, price=price, total_volume=str(volume), high_24h="18")
        )
    ]
    result_df = detect_pump_and_dumps(
        clean(make_df(spark, "market_snapshots", rows * 2))
    )
    assert values(result_df, "asset_id", "observed_at", "deviation_pct") == [
        ("pumped", at(10), 80)
    ]


def test_price_is_outlier_only_when_no_other_venue_confirms_it(spark):
    prices_by_asset = {
        "lone": [100, 100.2, 99.9, 90],
        "confirmed": [100, 100.2, 110, 110.1],
        "fast-market": [100, 105, 110, 115],
        "one-witness": [100, 150],
        "invalid": [100, 100, 100, 0],
    }
    ticks = [
        make_tick(i, at(minutes=i), price, asset=asset, venue=f"venue-{i}")
        for asset, prices in prices_by_asset.items()
        for i, price in enumerate(prices)
    ]
    result_df = detect_venue_price_outliers(make_df(spark, "exchange_ticks", ticks * 2))
    assert values(result_df, "asset_id", "venue", "price", "expected_price") == [
        ("lone", "venue-3", 90, 99.9)
    ]


def test_warnings_are_rare_unique_and_include_evidence(spark, any_dir):
    warnings = manipulation_warnings(spark, any_dir).collect()
    assert (
        0
        < len(warnings)
        == len(set(warnings))
        < 0.15 * len(read_table_rows(any_dir, "exchange_ticks"))
    )
    for warning in warnings:
        assert warning.deviation_pct == pytest.approx(
            (warning.price / warning.expected_price - 1) * 100
        )
        assert warning.evidence
