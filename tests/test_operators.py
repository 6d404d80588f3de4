"""Tests comparing the skew-aware operators with brute-force results on data with a hot key."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from coinstrata.operators import ordered, skew
from coinstrata.operators.as_of import join_as_of
from coinstrata.operators.components import connected_components
from coinstrata.operators.crossings import find_first_crossings
from coinstrata.operators.joins import broadcast_if_small
from coinstrata.operators.medians import aggregate_with_medians
from coinstrata.operators.skew import join_salted
from coinstrata.operators.smoothing import with_exponential_averages
from coinstrata.sources.tables import read_table
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.tables import at, values


@pytest.fixture(scope="module")
def series():
    """Return ordered values by key, with long and short runs of equal values."""
    rng = random.Random(0)

    def generate_runs(count):
        lengths = rng.choices([1, 2, 300], [20, 20, 1], k=count)
        return [
            value for length in lengths for value in [float(rng.randint(1, 3))] * length
        ]

    return {
        "hot": generate_runs(200),
        "flat": [5.0] * 700,
        "short": generate_runs(3),
        "single": [1.0],
    }


@pytest.fixture(scope="module")
def rows(spread_out, series):
    data = [
        (key, step, value) for key in series for step, value in enumerate(series[key])
    ]
    random.Random(0).shuffle(data)
    return spread_out.createDataFrame(data, "key string, step int, value double")


@pytest.fixture(scope="module", params=["cut", "whole"])
def pieces(request, rows):
    return (
        ordered.bucket_by_range(rows, ["key"], ["step"])
        if request.param == "cut"
        else rows
    )


@pytest.mark.parametrize(
    "limit, large", [(699, {"hot", "flat"}), (700, {"hot"}), (10**6, set())]
)
def test_only_groups_above_size_limit_are_treated_as_large(
    rows, series, monkeypatch, limit, large
):
    monkeypatch.setattr(skew, "group_limit", lambda _: limit)
    result_df = skew.transform_by_group_size(
        rows,
        ["key"],
        ordinary=lambda df: df.withColumn("is_large", F.lit(False)),
        large=lambda df: df.withColumn("is_large", F.lit(True)),
    )
    expected = {(key, key in large): len(group) for key, group in series.items()}
    assert Counter(values(result_df, "key", "is_large")) == expected


def test_series_are_bucketed_only_for_long_histories(spark, spread_out, odd_dir):
    for session, is_bucketed in ((spark, False), (spread_out, True)):
        history = read_table(session, odd_dir, "market_snapshots")
        assert (
            ordered.BUCKET_COLUMN in ordered.bucket_by_day(history, history).columns
        ) == is_bucketed


def test_hot_key_is_split_into_balanced_buckets(rows):
    bucket_sizes = Counter(
        values(ordered.bucket_by_range(rows, ["key"], ["step"]), ordered.BUCKET_COLUMN)
    )
    assert len(bucket_sizes) == 8
    assert max(bucket_sizes.values()) < 0.25 * sum(bucket_sizes.values())


def test_running_aggregates_span_bucket_boundaries(pieces, series):
    aggregates = {"total": (F.sum, F.col("value")), "high": (F.max, F.col("value"))}
    result_df = ordered.with_preceding_aggregates(
        pieces, ["key"], ["step"], **aggregates
    )
    assert values(result_df, "key", "step", "total", "high") == [
        (
            key,
            step,
            sum(group[:step]) if step else None,
            max(group[:step], default=None),
        )
        for key, group in sorted(series.items())
        for step in range(len(group))
    ]


def test_runs_of_equal_values_are_merged_across_buckets(pieces, series):
    expected = []
    for key, group in sorted(series.items()):
        start = 0
        for run_number, (value, run) in enumerate(itertools.groupby(group), 1):
            end = start + len(list(run))
            next_start = end if end < len(group) else None
            expected.append(
                (key, run_number, value, end - start, start, end - 1, next_start)
            )
            start = end
    result_df = ordered.stretches(pieces, ["key"], ["step"], ["value"])
    boundary_columns = ("first.step", "last.step", "next.step")
    assert (
        values(result_df, "key", "number", "value", "length", *boundary_columns)
        == expected
    )


def test_large_groups_of_tied_values_share_a_rank(rows, series):
    result_df = ordered.with_ranks(
        rows, ["key"], up=F.col("value"), down=-F.col("step")
    )
    assert values(result_df, "key", "step", "up", "down") == [
        (key, step, 1 + sum(other < value for other in group), len(group) - step)
        for key, group in sorted(series.items())
        for step, value in enumerate(group)
    ]


def test_top_n_applies_partial_limit_before_shuffle(rows):
    plan = get_physical_plan(ordered.top_n_per_group(rows, ["key"], ["step"], 3))
    assert "row_number(), 3, Partial" in plan


@pytest.mark.parametrize("weights", [(2 / 13, 2 / 27), (0.9, 0.001)])
def test_exponential_averages_match_recursive_formula(pieces, series, weights):
    weights_by_name = dict(zip(("fast", "slow"), weights))
    result_df = with_exponential_averages(
        pieces, ["key"], ["step"], "value", weights_by_name
    )
    for name, weight in weights_by_name.items():
        expected = [
            average
            for _, group in sorted(series.items())
            for average in itertools.accumulate(
                group, lambda ema, x: ema + weight * (x - ema)
            )
        ]
        averages = [average for *_, average in values(result_df, "key", "step", name)]
        assert averages == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("limit", [0, 1000, 10**6])
def test_medians_are_exact_for_any_group_size_limit(spread_out, monkeypatch, limit):
    monkeypatch.setattr(skew, "group_limit", lambda _: limit)
    rng = random.Random(0)
    groups = {
        size: [rng.lognormvariate(0, 3) for _ in range(size)]
        for size in (1, 2, 5, 30_000, 30_001)
    }
    groups |= {0: [], 2000: [1.0, 2.0] * 1000}
    data = [(size, value) for size, group in groups.items() for value in [*group, None]]
    result_df = aggregate_with_medians(
        spread_out.createDataFrame(data, "size int, value double"),
        ["size"],
        {"middle": F.col("value")},
        F.max("value").alias("greatest"),
    )
    assert values(result_df, "size", "middle", "greatest") == [
        (size, statistics.median(group) if group else None, max(group, default=None))
        for size, group in sorted(groups.items())
    ]


def test_lookup_is_broadcast_only_within_size_limit(spread_out):
    large_df = spread_out.range(1000)
    lookup_df = spread_out.range(100)
    assert "BroadcastHashJoin" in get_physical_plan(
        large_df.join(broadcast_if_small(lookup_df), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        large_df.join(broadcast_if_small(lookup_df, 1000), "id")
    )


@pytest.mark.parametrize("max_age_hours", [0, 2, 24, 50])
def test_as_of_join_matches_latest_state_within_max_age(spread_out, max_age_hours):
    rng = random.Random(max_age_hours)
    state_minutes = {
        *rng.sample(range(0, 600, 5), 50),
        *rng.sample(range(0, 20_000, 60), 9),
    }
    states = [("a", at(minutes=minute), minute) for minute in state_minutes]
    events = [
        (key, at(minutes=minute), minute)
        for key in "ab"
        for minute in range(-30, 24_000, 15)
    ]
    result_df = join_as_of(
        spread_out.createDataFrame(events, "key string, at timestamp_ntz, event int"),
        spread_out.createDataFrame(
            states, "key string, since timestamp_ntz, state int"
        ),
        "key",
        "at",
        "since",
        max_age_hours,
    )

    def get_latest_state(key, event):
        return max(
            (
                m
                for m in state_minutes
                if key == "a" and 0 <= event - m <= 60 * max_age_hours
            ),
            default=None,
        )

    expected = [(key, event, get_latest_state(key, event)) for key, _, event in events]
    assert values(result_df, "key", "event", "state") == expected


@pytest.mark.parametrize("block_bits", [2, 4, 20])
def test_crossings_are_independent_of_block_size(spread_out, odd_dir, block_bits):
    ticks, rules = (
        read_table(spread_out, odd_dir, name)
        for name in ("exchange_ticks", "alert_rules")
    )
    assert_matches_sql(
        find_first_crossings(ticks, rules, block_bits), "stream_price_alerts", odd_dir
    )


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(0)
    shuffled_chain = itertools.pairwise(rng.sample(range(300), 300))
    edges = [*shuffled_chain, *itertools.pairwise(range(300, 500)), (7, 7), (999, 999)]
    edges += [(600, leaf) for leaf in range(500, 700)]
    edges += [tuple(rng.sample(range(700, 900), 2)) for _ in range(120)]

    components = defaultdict(set)
    for src, dst in edges:
        component = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(component, component))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    result_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert values(result_df, "node", "root") == expected


@pytest.mark.parametrize("how, fan_out", [("inner", 1), ("left", 10**9)])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spread_out, how, fan_out
):
    left_df = spread_out.range(600).selectExpr(
        "id", "if(id < 400, 0, nullif(id, 599)) AS key"
    )
    right_df = spread_out.range(1000).selectExpr("id AS partner", "id DIV 2 AS key")
    joined_df = join_salted(left_df, right_df, ["key"], how, fan_out)
    columns = ("key", "id", "partner")
    assert values(joined_df, *columns) == values(
        left_df.join(right_df, "key", how), *columns
    )
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert max(values(partition_counts_df, "count")) < 400
