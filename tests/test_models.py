"""Tests for the ML models: holdout accuracy, absence of look-ahead bias, and reproducibility."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinstrata.catalog import QUERIES
from coinstrata.models.anomalies import quote_anomalies
from coinstrata.models.clusters import asset_clusters
from coinstrata.models.factors import market_factors
from coinstrata.models.fitting import training_cutoff
from coinstrata.models.forecast import forecast_closes, forecast_errors, price_forecast
from coinstrata.models.risk import score_moves, compute_roc_auc, strong_move_risk
from coinstrata.sources.tables import Inputs, read_snapshots
from tests.comparing import run_sql
from tests.tables import at, record, make_snapshot, read_table_rows, values, write_table


def held_out_returns(data_dir):
    latest_fetched_at = max(
        row["fetched_at"] for row in read_table_rows(data_dir, "market_snapshots")
    )
    returns = run_sql("daily_returns", data_dir).to_pylist()
    return [
        row
        for row in returns
        if row["market_date"] > latest_fetched_at.date() - timedelta(days=10)
    ]


def write_prices(data_dir, num_days, **price_fns):
    """Write daily snapshots, given a function from day index to price for each asset."""
    rows = [
        row
        for day in range(num_days)
        for row in make_snapshot(
            at(day),
            *(
                record(asset_id, price=price_fn(day))
                for asset_id, price_fn in price_fns.items()
            )
        )
    ]
    return write_table(data_dir, "market_snapshots", rows)


def test_forecast_error_is_within_tolerance_of_naive_baseline(spark, any_dir):
    forecasts = price_forecast(spark, any_dir)
    expected = [
        (row["id"], row["market_date"], row["close_price"])
        for row in held_out_returns(any_dir)
    ]
    assert values(forecasts, "id", "market_date", "actual_close") == sorted(expected)

    result_pdf = forecasts.toPandas()
    errors = [
        np.abs(np.log(result_pdf[name] / result_pdf.actual_close)).mean()
        for name in ("forecast_close", "previous_close")
    ]
    assert np.isfinite(np.log(result_pdf.forecast_close)).all()
    assert (result_pdf.forecast_close != result_pdf.previous_close).mean() > 0.8
    assert errors[0] <= 1.05 * errors[1]
    assert tuple(forecast_errors(forecasts).first()) == pytest.approx(
        (len(result_pdf), *errors)
    )


def test_every_held_out_return_gets_a_probability(spark, any_dir):
    scores = strong_move_risk(spark, any_dir)
    expected = [
        (row["id"], row["market_date"], abs(row["daily_return"]) > 0.1)
        for row in held_out_returns(any_dir)
    ]
    assert values(scores, "id", "market_date", "strong_move") == sorted(expected)
    assert all(0 <= score <= 1 for score in values(scores, "risk_score"))


def test_risk_scores_meet_minimum_roc_auc(spark, sample_dir):
    scores = strong_move_risk(spark, sample_dir)
    positives, negatives = (
        values(scores.where(condition), "risk_score")
        for condition in ("strong_move", "NOT strong_move")
    )
    auc = (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
    assert auc >= 0.65
    assert tuple(compute_roc_auc(scores).first()) == pytest.approx(
        (len(positives), len(negatives), auc)
    )


@pytest.mark.parametrize(
    "predict, column",
    [(forecast_closes, "forecast_close"), (score_moves, "risk_score")],
)
def test_predictions_do_not_use_same_day_or_future_data(
    spark, sample_dir, predict, column
):
    raw_df = read_snapshots(spark, sample_dir)
    cutoff = training_cutoff(raw_df)
    prediction_date = cutoff + timedelta(days=3)
    should_perturb = F.col("fetched_at").cast("date") >= prediction_date
    perturbed_df = raw_df.withColumns(
        {
            name: F.when(should_perturb, F.translate(name, "123", "789")).otherwise(
                F.col(name)
            )
            for name in ("current_price", "high_24h", "market_cap_rank")
        }
    )
    before, after = (
        predict(df, cutoff).where(F.col("market_date") <= prediction_date)
        for df in (raw_df, perturbed_df)
    )
    assert values(before, "id", "market_date", column) == values(
        after, "id", "market_date", column
    )


def test_flags_top_one_percent_of_quotes_by_anomaly_score(spark, any_dir):
    result_pdf = (
        quote_anomalies(spark, any_dir).toPandas().sort_values(["id", "fetched_at"])
    )
    quotes = run_sql("quotes", any_dir).to_pandas().sort_values(["id", "fetched_at"])
    expected = quotes.assign(previous_price=quotes.groupby("id").price.shift()).dropna()
    assert (
        result_pdf[expected.columns].to_numpy().tolist() == expected.to_numpy().tolist()
    )
    assert np.isfinite(result_pdf.anomaly_score).all()
    assert result_pdf.flagged.sum() == round(len(result_pdf) / 100)
    assert (
        result_pdf[result_pdf.flagged].anomaly_score.min()
        >= result_pdf[~result_pdf.flagged].anomaly_score.max()
    )


def test_flags_misplaced_decimal_points(spark, sample_dir):
    jumps = quote_anomalies(spark, sample_dir).where(
        "abs(ln(price / previous_price)) >= ln(5)"
    )
    assert set(values(jumps, "flagged")) == {True}


def test_tied_scores_do_not_flag_every_quote(spark, tmp_path):
    data_dir = write_prices(tmp_path, 201, steady=lambda _: 1, other=lambda _: 2)
    assert sum(values(quote_anomalies(spark, data_dir), "flagged")) == 4


def test_assets_with_identical_features_form_one_cluster(spark, tmp_path):
    records = [
        record(asset_id, high_24h="11", low_24h="9", total_volume="1")
        for asset_id in "abc"
    ]
    data_dir = write_table(
        tmp_path, "market_snapshots", make_snapshot(at(), *records * 10)
    )
    assert values(asset_clusters(spark, data_dir), "cluster_id") == [0, 0, 0]


def test_factors_match_numpy_svd(spread_out, any_dir):
    returns = run_sql("daily_returns", any_dir).to_pandas()
    matrix = returns.pivot(index="id", columns="market_date", values="daily_return")
    matrix = matrix[matrix.count(axis=1) >= 20].clip(-0.5, 0.5).fillna(0)
    _, singular_values, factors = np.linalg.svd(matrix.to_numpy())
    factors = [
        factor * np.sign(factor[np.abs(factor).argmax()]) for factor in factors[:3]
    ]
    expected = [
        (
            asset,
            i + 1,
            row @ factors[i],
            singular_values[i] ** 2 / (singular_values**2).sum(),
        )
        for asset, row in zip(matrix.index, matrix.to_numpy())
        for i in range(3)
    ]
    result_df = market_factors(spread_out, any_dir)
    assert values(result_df, *result_df.columns) == [
        pytest.approx(row, abs=1e-10) for row in expected
    ]


def test_drops_factors_with_zero_explained_variance(spark, tmp_path):
    def sine_price(day):
        return 10 + math.sin(day)

    single_factor_dir = write_prices(
        tmp_path / "one", 25, a=sine_price, b=sine_price, steady=lambda _: 1
    )
    assert values(market_factors(spark, single_factor_dir), "factor_number") == [
        1,
        1,
        1,
    ]
    assert market_factors(
        spark, write_prices(tmp_path / "none", 25, steady=lambda _: 1)
    ).isEmpty()


@pytest.mark.parametrize(
    "name", ["price_forecast", "strong_move_risk", "quote_anomalies", "asset_clusters"]
)
def test_results_are_independent_of_partitioning(spark, spread_out, sample_dir, name):
    first, second = (
        QUERIES[name](session, sample_dir) for session in (spark, spread_out)
    )
    assert values(first, *first.columns) == values(second, *second.columns)


def test_forecast_works_with_eleven_days_of_history(spark, larger_dir):
    cutoff = training_cutoff(read_snapshots(spark, larger_dir))
    forecasts = price_forecast(spark, Inputs(larger_dir, first_date=cutoff))
    count, model_error, baseline_error = forecast_errors(forecasts).first()
    assert (
        forecasts.where("forecast_close != previous_close").count() > 0.8 * count > 500
    )
    assert model_error <= 1.05 * baseline_error
