"""Tests that the data quality checks pass on valid data and detect injected errors."""

import pytest

from coinstrata.analytics.currencies import infer_rates
from coinstrata.monitoring.runs import group_errors
from coinstrata.quality.consistency import count_inconsistencies, find_lost_attributes
from coinstrata.quality.listing import validate_fetches
from coinstrata.quality.scorecard import score_snapshot
from tests.tables import at, make_df, record, make_response, make_snapshot, values


def history(spark, *snapshots):
    """Build a DataFrame of daily snapshots from one list of records per day."""
    rows = [
        row
        for day, records in enumerate(snapshots)
        for row in make_snapshot(at(day), *records)
    ]
    return make_df(spark, "market_snapshots", rows)


def make_valid_record(asset_id, **overrides):
    last_updated = f"{at().isoformat()}Z"
    return (
        record(
            asset_id,
            price=10,
            cap=1000,
            circulating_supply="100",
            last_updated=last_updated,
        )
        | overrides
    )


def test_scorecard_counts_each_violation_under_matching_check(spark):
    invalid_records = [
        *[make_valid_record("twin")] * 2,
        make_valid_record("nameless", name=None),
        make_valid_record("zero", market_cap_rank="0"),
        make_valid_record("wordy", symbol="s" * 21),
        make_valid_record("junk", atl="n/a"),
        make_valid_record("stale", last_updated="2020-01-01T00:00:00Z"),
        make_valid_record("dear"),
        make_valid_record("inflated", market_cap="5000"),
    ]
    tracked_df = make_df(
        spark, "tracked_assets", [{"asset_id": "dear", "max_price": 5.0}]
    )
    assert (
        values(
            score_snapshot(history(spark, [make_valid_record("fine")]), tracked_df),
            "passed",
        )
        == [True] * 8
    )
    assert (
        values(score_snapshot(history(spark, invalid_records), tracked_df), "findings")
        == [1] * 8
    )


def test_consistency_check_skips_nulls_and_allows_tolerance(spark):
    records = [
        make_valid_record("a", total_supply=total) for total in (None, "99.5", "90")
    ]
    result_df = count_inconsistencies(history(spark, records))
    supply_rule_df = result_df.filter("rule_name = 'circulating_within_total'")
    assert values(supply_rule_df, "checked_rows", "violations") == [(2, 1)]


def test_missing_attribute_is_reported_only_if_usually_populated(spark):
    snapshots = (
        [make_valid_record("a")],
        [make_valid_record("a", market_cap="0")],
        [make_valid_record("a", market_cap_rank=None)],
    )
    actual = values(
        find_lost_attributes(history(spark, *snapshots)), "fetched_at", "column_name"
    )
    assert actual == [(at(1), "market_cap"), (at(2), "market_cap_rank")]


def test_fetch_validation_accepts_custom_expected_counts(spark):
    pages_df = make_df(
        spark,
        "api_pages",
        [make_response(1, at(), [record("a"), record(None, rank=70)])],
    )
    result_df = validate_fetches(pages_df, staging_rows=3, mart_rows=1, segment_rows=2)
    assert values(result_df, "check_name", "actual", "passed") == [
        ("mart_rows", 1, True),
        ("required_nulls", 1, False),
        ("segment_rows", 2, True),
        ("staging_rows", 2, False),
    ]


def test_outlier_price_does_not_affect_exchange_rate(spark):
    eur_records = [
        record("a", price=8),
        record("b", price=8),
        record("c", price=800),
        record("new"),
    ]
    pages_df = make_df(
        spark, "api_pages", [make_response(1, at(hours=1), eur_records, currency="eur")]
    )
    rates = infer_rates(
        pages_df, history(spark, [record(asset, price=10) for asset in "abc"])
    )
    assert values(rates, "assets", "base_per_unit") == [(3, pytest.approx(1.25))]


def test_error_grouping_ignores_numbers_and_stack_traces(spark):
    # These error messages are synthetic.
    messages = [
        "page 7 refused",
        "page 812 refused\n  in step 3\n  in step 4",
        "disk full",
        None,
    ]
    failures = [
        {"stage": "bronze", "status": "Failed", "error_message": text}
        for text in messages
    ]
    actual = values(
        group_errors(make_df(spark, "run_log", failures)), "cause", "failures"
    )
    assert actual == [(None, 1), ("disk full", 1), ("page # refused", 2)]
