"""Unsupervised anomaly detection for quotes.

The expected size of the move between consecutive quotes is the product of two estimates: the
market-wide mean move over an interval of that length, and the asset's volatility relative to the
market. A quote's score is its actual move divided by the expected move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.functions.times import seconds_between, time_literal
from coinstrata.models.fitting import clip
from coinstrata.operators.joins import broadcast_if_small
from coinstrata.operators.ordered import (
    bucket_by_range,
    bucket_by_day,
    with_row_number,
    with_previous_row,
)
from coinstrata.operators.prices import get_quotes
from coinstrata.runtime import materialize
from coinstrata.sources.tables import read_snapshots

FLAGGED_FRACTION = 0.01

# Moves are absolute log returns. The expected move is capped at this value regardless of history.
_MAX_TYPICAL_MOVE = 0.15
_PRIOR_MOVE = 0.02
_PRIOR_ROWS = 5


def _robust_mean(value: Column, most: float, prior: float) -> Column:
    """Return the mean of ``value`` capped at ``most``, shrunk towards ``prior`` for small groups.
    Values are summed as integer millionths so the result does not depend on row order.
    """
    total = F.sum((F.least(value, F.lit(most)) * 1e6).cast("long")) / 1e6
    return (total + _PRIOR_ROWS * prior) / (F.count("*") + _PRIOR_ROWS)


def score_quotes(raw: DataFrame) -> DataFrame:
    """Return every quote after an asset's first, with ``previous_price`` and ``anomaly_score``."""
    gap_seconds = seconds_between(F.col("previous.fetched_at"), F.col("fetched_at"))
    moves = materialize(
        with_previous_row(
            bucket_by_day(get_quotes(raw), raw), ["id"], ["fetched_at"], "price"
        )
        .filter(F.col("previous").isNotNull())
        .select(
            "id",
            "fetched_at",
            "price",
            F.col("previous.price").alias("previous_price"),
            F.floor(F.log2(gap_seconds)).alias("pause_class"),
        )
    )
    move = F.abs(F.log("price") - F.log("previous_price"))
    market_baseline = moves.groupBy("pause_class").agg(
        _robust_mean(move, 2 * _MAX_TYPICAL_MOVE, _PRIOR_MOVE).alias("market_move")
    )
    moves = moves.join(broadcast_if_small(market_baseline), "pause_class")
    asset_volatility = moves.groupBy("id").agg(
        _robust_mean(move / F.col("market_move"), most=6, prior=1).alias("liveliness")
    )
    expected_move = F.col("market_move") * clip(F.col("liveliness"), 0.25, 4)
    score = move / F.least(expected_move, F.lit(_MAX_TYPICAL_MOVE))
    return moves.join(broadcast_if_small(asset_volatility), "id").select(
        "id", "fetched_at", "price", "previous_price", score.alias("anomaly_score")
    )


def flag_top_scores(scored: DataFrame, fraction: float = FLAGGED_FRACTION) -> DataFrame:
    """Add ``flagged``, true for exactly the top ``fraction`` of scores; id and time break ties.

    An approximate percentile gives a safe lower bound on the cutoff, so only rows at or above that
    bound need to be ranked.
    """
    score = F.col("anomaly_score")
    lower_bound_expr = F.percentile_approx(score, max(0.0, 1 - fraction - 0.002), 1000)
    n_rows, lower_bound = scored.agg(F.count("*"), lower_bound_expr).first()
    order = [score.desc(), F.desc("id"), F.desc("fetched_at")]
    ranked = with_row_number(
        bucket_by_range(scored.filter(score >= lower_bound), [], order), [], order
    )
    last_row = ranked.filter(F.col("position") == round(n_rows * fraction)).first()
    if last_row is None:
        return scored.withColumn("flagged", F.lit(False))
    cutoff = F.struct(
        F.lit(last_row.anomaly_score),
        F.lit(last_row.id),
        time_literal(last_row.fetched_at),
    )
    return scored.withColumn("flagged", F.struct(score, "id", "fetched_at") >= cutoff)


def quote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each quote's price move and flag the top 1%."""
    return flag_top_scores(score_quotes(read_snapshots(spark, data_dir)))
