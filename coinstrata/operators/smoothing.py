"""Exponential moving averages (EMA) over series of any length, without iterating over rows.

With decay d = 1 - w, the EMA at row i is the sum of ``w * x[j] * d ** (i - j)`` over all j <= i,
except that the first row is not scaled by w. Within a short block of rows this is a running sum
once the powers of d are factored out. Each block is seeded from the totals of preceding blocks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.operators.ordered import BUCKET_COLUMN, with_row_number
from coinstrata.runtime import materialize

# Blocks are sized so that the powers of a decay span at most this many orders of magnitude.
_DIGITS_PER_BLOCK = 12

# Doubles span at most this many orders of magnitude. Terms that decay further contribute exactly 0.
_DOUBLE_RANGE_DIGITS = 650


def with_exponential_averages(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_column: str,
    weights: Mapping[str, float],
) -> DataFrame:
    """Add an EMA of the non-null ``value_column`` for each named weight between 0 and 1."""
    if not all(0 < weight < 1 for weight in weights.values()):
        raise ValueError("the weight of an exponential average lies between 0 and 1")
    block_size = max(1, int(_DIGITS_PER_BLOCK / -math.log10(1 - max(weights.values()))))
    block_keys = [*keys, "_block"]
    step = F.col("_step")

    def weighted_term(weight: float) -> Column:
        row_weight = F.when(F.col("position") == 1, 1.0).otherwise(weight)
        return F.col(value_column) * row_weight * F.pow(F.lit(1 - weight), -step)

    rows = materialize(
        with_row_number(df, keys, order)
        .withColumn("_block", F.floor((F.col("position") - 1) / block_size))
        .withColumn("_step", (F.col("position") - 1) % block_size)
        .withColumns({name: weighted_term(weight) for name, weight in weights.items()})
    )

    def compute_seed(name: str, decay: float) -> Column:
        """Return the EMA at the end of the previous block."""
        lookback_blocks = math.ceil(
            _DOUBLE_RANGE_DIGITS / -math.log10(decay) / block_size
        )
        preceding = (
            Window.partitionBy(*keys)
            .orderBy("_block")
            .rowsBetween(-lookback_blocks, -1)
        )
        return F.aggregate(
            F.collect_list(F.col(name) * decay ** (block_size - 1)).over(preceding),
            F.lit(0.0),
            lambda acc, block_total: acc * decay**block_size + block_total,
        )

    block_seeds = (
        rows.groupBy(*block_keys)
        .agg(*(F.sum(name).alias(name) for name in weights))
        .select(
            *block_keys,
            *(
                compute_seed(name, 1 - weights[name]).alias(f"_{name}")
                for name in weights
            ),
        )
    )

    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(step)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def compute_ema(name: str, decay: float) -> Column:
        return (F.col(f"_{name}") * decay + F.sum(name).over(running_window)) * F.pow(
            F.lit(decay), step
        )

    return rows.join(block_seeds, block_keys).select(
        *(name for name in df.columns if name != BUCKET_COLUMN),
        *(
            compute_ema(name, 1 - weight).alias(name)
            for name, weight in weights.items()
        ),
    )
