"""Estimate the probability that an asset moves more than 10% in a day.

Volatility is persistent, so the model is a logistic regression on the asset's recent close-to-close
moves, intraday ranges and market cap rank.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstrata.models.fitting import (
    clip,
    feature_vector,
    training_cutoff,
    weighted_sum,
)
from coinstrata.operators import prices
from coinstrata.operators.cleaning import clean
from coinstrata.operators.prices import calendar_window
from coinstrata.runtime import materialize
from coinstrata.sources.tables import read_snapshots

log = logging.getLogger(__name__)

STRONG_MOVE = 0.1
FEATURES = ("month_move", "recent_move", "month_range", "recent_range", "log_rank")

# Rolling means include one pseudo-observation of this size to smooth short histories.
_TYPICAL_MOVE = 0.04
_MAX_MOVE = 0.3
_RIDGE_PENALTY = 0.01

# Scores are rounded to this many decimals, which also bounds the number of ROC curve points.
_SCORE_DECIMALS = 5


def _build_features(raw: DataFrame) -> DataFrame:
    """Build one row per daily return, with features from earlier days only."""
    price = F.col("current_price")
    closing_row = F.struct(
        "fetched_at", price, "price_volatility_24h", "market_cap_rank"
    )
    closes = (
        clean(raw)
        .filter(F.col("id").isNotNull())
        .groupBy("id", prices.market_date())
        .agg(F.max(F.when(price > 0, closing_row)).alias("last"))
        .filter(F.col("last").isNotNull())
        .withColumn("close_price", F.col("last.current_price"))
    )

    def log_smoothed_mean(value: Column, days: int) -> Column:
        value = clip(value, 0, _MAX_MOVE)
        lookback = calendar_window(-days, -1)
        total = F.coalesce(F.sum(value).over(lookback), F.lit(0.0)) + _TYPICAL_MOVE
        return F.log(total / (F.count(value).over(lookback) + 1))

    abs_return = F.abs("daily_return")
    day_range = F.col("last.price_volatility_24h") / 100
    rank = prices.previous_day_value("last.market_cap_rank")
    return (
        prices.with_daily_return(closes)
        .select(
            "id",
            "market_date",
            (abs_return > STRONG_MOVE).alias("strong_move"),
            log_smoothed_mean(abs_return, 30).alias("month_move"),
            log_smoothed_mean(abs_return, 3).alias("recent_move"),
            log_smoothed_mean(day_range, 30).alias("month_range"),
            log_smoothed_mean(day_range, 3).alias("recent_range"),
            F.log(F.greatest(rank, F.lit(1))).alias("log_rank"),
        )
        .filter(F.col("strong_move").isNotNull())
    )


def _fit(training: DataFrame) -> Column:
    """Fit the model and return the strong-move probability as an expression over the features."""
    n_rows, n_positives = training.agg(F.count("*"), F.count_if("strong_move")).first()
    if n_positives in (0, n_rows):
        return F.lit((n_positives + 1) / (n_rows + 2))
    label = F.col("strong_move").cast("double").alias("label")
    regression = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-5)
    model = regression.fit(training.select(feature_vector(FEATURES), label))
    return 1 / (1 + F.exp(-weighted_sum(FEATURES, model.coefficients, model.intercept)))


def score_moves(raw: DataFrame, cutoff: date | None) -> DataFrame:
    """Train on returns up to ``cutoff`` and score each later return from the preceding days."""
    examples = materialize(_build_features(raw))
    risk = _fit(examples.filter(F.col("market_date") <= cutoff))
    return examples.filter(F.col("market_date") > cutoff).select(
        "id",
        "market_date",
        "strong_move",
        F.round(risk, _SCORE_DECIMALS).alias("risk_score"),
    )


def compute_roc_auc(scores: DataFrame) -> DataFrame:
    """Return one row with the class counts and the exact ROC AUC, counting ties as half."""
    positives = F.col("strong")
    negatives = F.col("calm")
    counts_by_score = scores.groupBy("risk_score").agg(
        F.count_if("strong_move").alias("strong"),
        F.count_if(~F.col("strong_move")).alias("calm"),
    )
    negatives_below = (
        F.sum(negatives).over(Window.orderBy("risk_score")) - negatives / 2
    )
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return counts_by_score.withColumn("calm_below", negatives_below).agg(
        F.sum(positives).alias("strong_moves"),
        F.sum(negatives).alias("calm_days"),
        F.try_divide(F.sum(positives * F.col("calm_below")), n_pairs).alias("roc_area"),
    )


def strong_move_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last ten days, which are held out from training, and log the ROC AUC."""
    raw = read_snapshots(spark, data_dir)
    scores = score_moves(raw, training_cutoff(raw))
    log.info(
        "strong-move risk on held-out days: %s",
        compute_roc_auc(scores).first().asDict(),
    )
    return scores
