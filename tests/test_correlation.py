"""Tests for blockwise correlation and peer search against a brute-force pairwise baseline."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coinstrata.analytics.comovement import approx_similar_assets
from coinstrata.operators import peers
from coinstrata.operators.components import connected_components
from coinstrata.operators.correlation import (
    find_correlation_links,
    find_correlated_pairs,
)
from coinstrata.runtime import materialize
from tests.comparing import run_sql
from tests.tables import values

ASSETS, DAYS = 1500, 38


def name(index):
    return f"asset-{index:04d}"


def make_series_df(spark, matrix):
    days = [np.flatnonzero(~np.isnan(row)) for row in matrix]
    columns = {
        "id": [name(index) for index in range(len(matrix))],
        "days": pa.array(days, pa.list_(pa.int32())),
        "returns": [row[observed_days] for row, observed_days in zip(matrix, days)],
    }
    return materialize(spark.createDataFrame(pa.table(columns)))


@pytest.fixture(scope="module")
def returns():
    """Generate sector-correlated returns with missing days, late listings and a few outliers."""
    rng = np.random.default_rng(0)
    sector_returns = rng.normal(0, 0.03, (40, DAYS)) + rng.normal(0, 0.02, DAYS)
    noise = rng.normal(0, rng.uniform(0.01, 0.06, (ASSETS, 1)), (ASSETS, DAYS))
    matrix = sector_returns[rng.integers(40, size=ASSETS)] + noise
    matrix[rng.random(matrix.shape) < 0.0005] = 99
    matrix[rng.random(matrix.shape) < 0.03] = np.nan
    matrix[:40, :15] = matrix[40:80, -15:] = np.nan
    return matrix


@pytest.fixture(scope="module")
def truth(returns):
    """Return the exact correlation between each asset and each of its candidate peers."""
    matrix = pd.DataFrame(returns.T).corr(min_periods=20).to_numpy()
    np.fill_diagonal(matrix, np.nan)
    asset_ids = np.array([name(index) for index in range(ASSETS)])
    valid_mask = ~np.isnan(matrix)
    return {
        name(row): dict(
            zip(
                asset_ids[valid_mask[row]].tolist(),
                matrix[row, valid_mask[row]].tolist(),
            )
        )
        for row in range(ASSETS)
    }


@pytest.fixture(scope="module")
def strong(truth):
    return {(a, b): r for a in truth for b, r in truth[a].items() if a < b and r >= 0.8}


@pytest.fixture(scope="module")
def series(spark, returns):
    return make_series_df(spark, returns)


def validate_and_compute_recall(peers_df, ground_truth):
    """Validate each asset's top five peers and return the recall against the exact top five."""
    peers_by_asset = defaultdict(list)
    for asset, rank, peer, correlation in values(peers_df, *peers_df.columns):
        assert correlation == pytest.approx(ground_truth[asset][peer], abs=1e-9)
        peers_by_asset[asset].append(peer)
        assert rank == len(peers_by_asset[asset])
    hits = []
    for asset, candidates in ground_truth.items():
        expected = sorted(candidates.values(), reverse=True)[:5]
        actual = [candidates[peer] for peer in peers_by_asset[asset]]
        assert len(set(peers_by_asset[asset])) == len(actual) == len(expected)
        assert actual == pytest.approx(sorted(actual, reverse=True), abs=1e-9)
        hits += [correlation >= expected[-1] - 1e-6 for correlation in actual]
    return np.mean(hits)


@pytest.mark.parametrize("blocks", [1, 4, None])
def test_correlated_pairs_are_independent_of_block_count(series, strong, blocks):
    actual = values(
        find_correlated_pairs(series, 0.8, blocks=blocks), "id_a", "id_b", "correlation"
    )
    assert [(a, b) for a, b, _ in actual] == sorted(strong)
    assert {(a, b): correlation for a, b, correlation in actual} == pytest.approx(
        strong, abs=1e-9
    )


def test_fast_path_for_aligned_series_matches_baseline(spark, returns):
    filled_returns = np.nan_to_num(returns[:700])
    filled_returns[0], filled_returns[600:, :5] = 0.1, np.nan
    expected = pd.DataFrame(filled_returns.T).corr().to_numpy()
    actual = values(
        find_correlated_pairs(make_series_df(spark, filled_returns), 0.8),
        "id_a",
        "id_b",
        "correlation",
    )
    pairs = np.argwhere(np.triu(expected >= 0.8, 1))
    assert actual == [
        (name(a), name(b), pytest.approx(expected[a, b], abs=1e-9)) for a, b in pairs
    ]


def test_links_preserve_connected_components_with_fewer_rows(series, strong):
    links_df = materialize(find_correlation_links(series, 0.8, blocks=3))
    degrees_df = links_df.groupBy("id").agg(F.sum("links").alias("links"))
    assert dict(values(degrees_df, "id", "links")) == Counter(
        node for pair in strong for node in pair
    )
    assert links_df.count() < len(strong)
    pair_components_df = connected_components(
        find_correlated_pairs(series, 0.8), "id_a", "id_b"
    )
    link_components_df = connected_components(links_df, "id", "fellow")
    assert values(link_components_df, "node", "root") == values(
        pair_components_df, "node", "root"
    )


def test_series_constant_on_common_days_has_no_correlation(spark):
    wave = np.sin(np.arange(60))
    early_only = np.where(np.arange(60) < 20, wave, np.nan)
    constant_prefix = np.where(np.arange(60) < 20, 0.3, wave / 10)
    near_constant_prefix = np.where(np.arange(60) < 20, 0.3 + wave * 1e-9, wave / 10)
    series_df = make_series_df(
        spark,
        np.array([early_only, constant_prefix, near_constant_prefix, np.full(60, 0.1)]),
    )
    pairs_df = find_correlated_pairs(series_df, -1).where(
        (F.col("id_a") == name(0)) | (F.col("id_b") == name(3))
    )
    assert values(pairs_df, "id_b", "common_days", "correlation") == [
        (name(2), 20, pytest.approx(1))
    ]


def test_exact_search_has_full_recall(series, truth):
    assert (
        validate_and_compute_recall(peers.exact_peers(series, 5, blocks=3), truth) == 1
    )


def test_approximate_search_has_high_recall_and_probes_few_cells(
    series, truth, monkeypatch
):
    monkeypatch.setattr(peers, "AUDITED_ASSETS", 300)
    monkeypatch.setattr(peers, "_SHARD_ASSETS", 60)
    assert (
        validate_and_compute_recall(peers.approximate_peers(series, 5, cells=60), truth)
        >= 0.9
    )
    assert peers.CellIndex(series, 60).cells_needed(series, 5, 0.95) < 30


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "larger_dir"])
def test_similar_assets_recall_is_at_least_90_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ground_truth = defaultdict(dict)
    for pair in run_sql("pair_correlations", data_dir).to_pylist():
        ground_truth[pair["id_a"]][pair["id_b"]] = ground_truth[pair["id_b"]][
            pair["id_a"]
        ] = pair["correlation"]
    assert (
        validate_and_compute_recall(
            approx_similar_assets(spark, data_dir), ground_truth
        )
        >= 0.9
    )
