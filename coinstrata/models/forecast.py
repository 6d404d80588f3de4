"""Forecast each asset's next daily close.

Prices are close to a random walk, so the model starts from the previous close and learns two
corrections. A ridge regression estimates a small drift from recent returns. A mean reversion term
handles a previous close that is many times above or below its rolling median, usually a bad tick,
by estimating how much of the jump reverses the next day.

The regression is shrunk towards the momentum estimated from intraday snapshots, so a history that
is too short for daily training examples still produces a forecast.
"""

from __future__ import annotations

import logging
import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstrata.models.fitting import (
    clip,
    feature_vector,
    settled,
    training_cutoff,
    weighted_sum,
)
from coinstrata.operators import prices
from coinstrata.operators.prices import calendar_window
from coinstrata.runtime import materialize
from coinstrata.sources.tables import filter_date_range, read_prices

log = logging.getLogger(__name__)

FEATURES = ("last_move", "week_move", "stretch")

# Moves are log returns. Larger moves are clipped so that bad ticks cannot dominate the fit.
_TYPICAL_MOVE = 0.1
_JUMP_THRESHOLD = math.log(5)
_RIDGE_PENALTY = 0.05

# The momentum prior assumes slight mean reversion, as quote noise would cause, and has the weight
# of one large move. The estimate is capped because intraday momentum transfers weakly to daily moves.
_PRIOR_CARRY_OVER = -0.01
_PRIOR_MOVES = 1
_MAX_CARRY_OVER = 0.05


def _build_features(raw: DataFrame) -> DataFrame:
    """Build one row per close that has a previous close, with features from earlier days only."""

    def rolling_mean_move(days: int) -> Column:
        clipped_move = clip(F.col("move"), -_TYPICAL_MOVE, _TYPICAL_MOVE)
        return F.avg(clipped_move).over(calendar_window(-days, -1))

    has_min_history = F.count("*").over(calendar_window(-7, -1)) >= 3
    log_deviation = F.log("previous_close") - F.log(
        prices.rolling_median("close_price", -7, -1)
    )
    is_jump = F.abs("off_level") >= _JUMP_THRESHOLD
    return (
        prices.with_daily_return(prices.daily_closes(raw))
        .withColumn("move", F.log("close_price") - F.log("previous_close"))
        .withColumns(
            {
                "last_move": rolling_mean_move(1),
                "week_move": rolling_mean_move(7),
                "off_level": F.when(has_min_history, log_deviation),
            }
        )
        .filter(F.col("move").isNotNull())
        .withColumn("jump", F.when(is_jump, F.col("off_level")))
        .withColumn("stretch", F.when(~is_jump, F.col("off_level")))
        .fillna(0.0, list(FEATURES))
        .drop("daily_return", "off_level")
    )


def _estimate_momentum(raw: DataFrame) -> float:
    """Estimate the AR(1) coefficient of log returns between intraday snapshots."""
    intraday = Window.partitionBy("id", F.col("fetched_at").cast("date")).orderBy(
        "fetched_at"
    )
    log_return = F.log("price") - F.log(F.lag("price").over(intraday))
    moves = prices.get_quotes(raw).withColumn(
        "move", clip(log_return, -_TYPICAL_MOVE, _TYPICAL_MOVE)
    )
    lagged = moves.withColumn("before", F.lag("move").over(intraday))
    sum_xy, sum_xx = lagged.selectExpr(
        "sum(before * move)", "sum(before * before)"
    ).first()
    prior_weight = _PRIOR_MOVES * _TYPICAL_MOVE**2
    momentum = ((sum_xy or 0) + prior_weight * _PRIOR_CARRY_OVER) / (
        (sum_xx or 0) + prior_weight
    )
    return settled(min(max(momentum, -_MAX_CARRY_OVER), _MAX_CARRY_OVER))


def _fit(training: DataFrame, momentum: float) -> Column:
    """Fit the model and return the expected log return as an expression over the features."""
    jump, move = F.col("jump"), F.col("move")
    n_regular_moves, reversion_rate = training.agg(
        F.count_if(jump.isNull() & (move != 0)), F.avg(clip(-move / jump, 0, 1))
    ).first()
    drift = momentum * F.col("last_move")
    if n_regular_moves:
        label = (clip(move, -_TYPICAL_MOVE, _TYPICAL_MOVE) - drift).alias("label")
        ridge = LinearRegression(
            solver="normal", fitIntercept=False, regParam=_RIDGE_PENALTY
        )
        model = ridge.fit(
            training.filter(jump.isNull()).select(feature_vector(FEATURES), label)
        )
        drift += weighted_sum(FEATURES, model.coefficients)
    return F.coalesce(-jump * settled(reversion_rate or 0), drift)


def forecast_closes(raw: DataFrame, cutoff: date | None) -> DataFrame:
    """Train on closes up to ``cutoff`` and forecast each later close from the preceding days."""
    examples = materialize(_build_features(raw))
    momentum = _estimate_momentum(filter_date_range(raw, None, cutoff))
    expected_move = _fit(examples.filter(F.col("market_date") <= cutoff), momentum)
    return examples.filter(F.col("market_date") > cutoff).select(
        "id",
        "market_date",
        "previous_close",
        F.col("close_price").alias("actual_close"),
        (F.col("previous_close") * F.exp(expected_move)).alias("forecast_close"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the model and of a no-change baseline."""

    def mean_abs_log_error(prediction_col: str) -> Column:
        return F.avg(F.abs(F.log(prediction_col) - F.log("actual_close")))

    return forecasts.agg(
        F.count("*").alias("forecasts"),
        mean_abs_log_error("forecast_close").alias("model_error"),
        mean_abs_log_error("previous_close").alias("unchanged_price_error"),
    )


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last ten days, which are held out from training, and log the error."""
    raw = read_prices(spark, data_dir)
    forecasts = forecast_closes(raw, training_cutoff(raw))
    log.info(
        "price forecast on held-out days: %s",
        forecast_errors(forecasts).first().asDict(),
    )
    return forecasts
