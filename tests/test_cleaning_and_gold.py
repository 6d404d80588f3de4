"""Tests for cleaning and the gold models, using ten rows that cover each rule's boundary values."""

import pytest
from pyspark.sql import functions as F

from coinstrata.operators.cleaning import (
    MissingColumnsError,
    clean,
    load_cleaned_history,
    to_staging,
)
from coinstrata.operators.gold import build_mart, build_segments, build_summary
from coinstrata.schemas import STAGING_COLUMNS
from coinstrata.settings import MarketRules
from tests.comparing import get_physical_plan
from tests.tables import at, make_df, record, make_snapshot, values

# id, rank, price, high, low, all-time high, market cap, volume, percent change
BOUNDARY_CASES = [
    ("alpha", 1, 100, 110, 90, 200, 4000, 2400, 12.5),
    ("bravo", 10, 50, 55, 50, 50, 2000, 1000, 10),
    ("charlie", 11, 20, 21, 20, 80, 1000, 100, 0),
    ("delta", 50, 10, None, 9, 40, 800, 200, -10),
    ("echo", 50, 0, 1, 0, 5, 700, None, None),
    ("foxtrot", 20, "n/a", 2, 1, 4, None, 50, -2),
    ("golf", 51, 2.5, 3, 2, 0, 600, 30, 0.004),
    ("hotel", 998, 1, 1, 1, "NaN", 400, 100, -0.002),
    ("india", 999, 4, 5, 4, 8, 300, 30, 3),
    ("juliet", None, 8, 8, 6, 4, 200, 0, -1),
]
NUMERIC_COLUMNS = (
    *("market_cap_rank", "current_price", "high_24h", "low_24h", "ath", "market_cap"),
    *("total_volume", "price_change_percentage_24h"),
)


def make_snapshot_df(spark, *records):
    return make_df(spark, "market_snapshots", make_snapshot(at(), *records))


@pytest.fixture(scope="module")
def raw(spark):
    def make_raw_record(asset_id, *numbers):
        raw_values = [None if number is None else str(number) for number in numbers]
        return record(asset_id) | dict(zip(NUMERIC_COLUMNS, raw_values))

    return make_snapshot_df(spark, *(make_raw_record(*case) for case in BOUNDARY_CASES))


def approx_rows(rows):
    return [pytest.approx(row) for row in rows]


def test_derived_metrics(raw):
    metric_columns = (
        "price_volatility_24h",
        "distance_from_ath_pct",
        "volume_to_mcap_ratio",
    )
    actual = values(
        clean(raw), "id", "market_cap_rank", "market_cap_category", *metric_columns
    )
    assert actual == approx_rows(
        [
            ("alpha", 1, "large_cap", 20, -50, 0.6),
            ("bravo", 10, "large_cap", 10, 0, 0.5),
            ("charlie", 11, "mid_cap", 5, -75, 0.1),
            ("delta", 50, "mid_cap", None, -75, 0.25),
            ("echo", 50, "mid_cap", 0, -100, None),
            ("foxtrot", 20, "mid_cap", 0, None, 0),
            ("golf", 51, "small_cap", 40, 0, 0.05),
            ("hotel", 998, "small_cap", 0, 0, 0.25),
            ("india", 999, "unranked", 25, -50, 0.1),
            ("juliet", 999, "unranked", 25, 100, 0),
        ]
    )


def test_text_normalization_defaults_and_record_hash(raw):
    first_row = values(
        clean(raw), "symbol", "name", "total_supply", "max_supply", "record_hash"
    )[0]
    assert first_row == ("ALP", "alpha", 0, 0, 409175521800042903)


def test_mart_dominance_is_relative_to_full_snapshot(raw):
    mart_df = build_mart(clean(raw))
    category_columns = ("price_trend_category", "liquidity_category")
    assert values(
        mart_df, "id", "market_dominance_pct", *category_columns
    ) == approx_rows(
        [
            ("alpha", 40, "strong_gain", "high_liquidity"),
            ("bravo", 20, "moderate_gain", "medium_liquidity"),
            ("charlie", 10, "moderate_loss", "low_liquidity"),
            ("delta", 8, "strong_loss", "medium_liquidity"),
            ("echo", 7, "strong_loss", "low_liquidity"),
        ]
    )


def test_segments_round_averages_but_use_unrounded_value_for_sentiment(raw):
    segments_df = build_segments(clean(raw))
    assert values(segments_df, *segments_df.columns) == [
        ("large_cap", 2, 6000, 75, 11.25, 15, 0.55, 3400, 1, 10, "bullish"),
        ("mid_cap", 4, 2500, 10, -4, 1.67, 0.1167, 350, 11, 50, "bearish"),
        ("small_cap", 2, 1000, 1.75, 0, 20, 0.15, 130, 51, 998, "bullish"),
    ]


def test_summary_counts_every_row(raw):
    assert tuple(build_summary(clean(raw)).first()) == pytest.approx(
        (10, 10000, 1.3891111, 4, 4)
    )


@pytest.mark.parametrize(
    "changes, mean, mood",
    [
        ([None], None, "neutral"),
        (["1", "-1"], 0, "neutral"),
        (["-1.005"], -1.01, "bearish"),
    ],
)
def test_segment_sentiment_and_half_up_rounding(spark, changes, mean, mood):
    df = make_snapshot_df(
        spark, *(record("a", price_change_percentage_24h=change) for change in changes)
    )
    segments_df = build_segments(clean(df))
    assert values(segments_df, "avg_price_change_24h", "segment_sentiment") == [
        (mean, mood)
    ]


def test_dominance_is_null_when_total_market_cap_is_zero(spark):
    mart_df = build_mart(
        clean(make_snapshot_df(spark, record("a", cap=0), record("b", cap=0)))
    )
    assert values(mart_df, "market_dominance_pct") == [None, None]


def test_negative_divisors_give_zero(spark):
    df = make_snapshot_df(
        spark, record("a", price=-1, cap=-1, ath="-1", high_24h="2", low_24h="1")
    )
    metric_columns = (
        "price_volatility_24h",
        "distance_from_ath_pct",
        "volume_to_mcap_ratio",
    )
    assert values(clean(df), *metric_columns) == [(0, 0, 0)]


def test_clean_accepts_numeric_input_types(raw):
    typed_df = raw.withColumns(
        {name: F.col(name).try_cast("double") for name in NUMERIC_COLUMNS}
    )
    assert values(clean(typed_df), *STAGING_COLUMNS) == values(
        clean(raw), *STAGING_COLUMNS
    )


def test_clean_raises_only_for_missing_required_columns(raw):
    expected_columns = [name for name in STAGING_COLUMNS if name not in ("atl", "id")]
    assert to_staging(clean(raw.drop("atl", "id"))).columns == expected_columns
    with pytest.raises(MissingColumnsError, match="ath"):
        clean(raw.drop("ath"))


def test_market_rules_are_configurable(raw, tmp_path):
    (tmp_path / "rules.toml").write_text(
        "last_large_cap_rank = 1\nlast_mart_rank = 10\nstrong_move_pct = 5"
    )
    rules = MarketRules.from_toml(tmp_path / "rules.toml")
    mart_df = build_mart(clean(raw, rules=rules), rules=rules)
    assert values(mart_df, "id", "market_cap_category", "price_trend_category") == [
        ("alpha", "large_cap", "strong_gain"),
        ("bravo", "mid_cap", "strong_gain"),
    ]
    with pytest.raises(ValueError):
        MarketRules(last_large_cap_rank=60)


def test_cleaning_avoids_shuffle_and_prunes_columns(spark, sample_dir):
    cleaned_df = load_cleaned_history(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(cleaned_df)
    plan = get_physical_plan(cleaned_df.select("volume_to_mcap_ratio"))
    assert "ReadSchema: struct<market_cap:string,total_volume:string>" in plan
