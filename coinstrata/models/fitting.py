"""Shared model helpers: time-based train/test split, feature vectors and parameter rounding."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.operators.snapshots import latest_fetch_time

TEST_DAYS = 10


def training_cutoff(raw: DataFrame, test_days: int = TEST_DAYS) -> date | None:
    """Return the last training date; the following ``test_days`` days are held out."""
    latest_fetch = latest_fetch_time(raw)
    return latest_fetch and latest_fetch.date() - timedelta(days=test_days)


def settled(number: float) -> float:
    """Round to seven significant digits to remove floating-point noise from summation order."""
    return float(f"{number:.7g}")


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def feature_vector(features: Iterable[str | Column]) -> Column:
    """Assemble the ``features`` vector column expected by Spark ML estimators."""
    return array_to_vector(F.array(*features)).alias("features")


def weighted_sum(
    features: Sequence[str], weights: Iterable[float], intercept: float = 0
) -> Column:
    """Build a column expression that applies a fitted linear model."""
    terms = (
        F.col(name) * settled(weight)
        for name, weight in zip(features, weights, strict=True)
    )
    return sum(terms, F.lit(settled(intercept)))
