"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.operators.joins import broadcast_if_small
from coinstrata.operators.skew import find_skewed_keys

# The sketch's relative rank error is at most 1 / accuracy; the bounds allow twice that margin.
_SKETCH_ACCURACY = 10_000
_MEDIAN_QUANTILE_BOUNDS = [0.5 - 2 / _SKETCH_ACCURACY, 0.5 + 2 / _SKETCH_ACCURACY]


def aggregate_with_medians(
    df: DataFrame,
    keys: Sequence[str],
    medians: Mapping[str, Column],
    *aggregates: Column,
) -> DataFrame:
    """Group by non-null ``keys`` and return ``aggregates`` and the named exact medians.

    Spark's median buffers every distinct value of a group in one task. For skewed groups, a
    quantile sketch first bounds the median, and values are clamped to those bounds. This preserves
    the median while leaving only a few ten-thousandths of the group's distinct values.
    """
    keys = list(keys)
    df = df.withColumns({name: value.cast("double") for name, value in medians.items()})
    if (skewed_keys := find_skewed_keys(df, keys)) is not None:
        df = _clamp_to_median_bounds(df, keys, list(medians), skewed_keys)
    return df.groupBy(*keys).agg(
        *aggregates, *(F.median(name).alias(name) for name in medians)
    )


def _clamp_to_median_bounds(
    df: DataFrame, keys: list[str], columns: list[str], skewed_keys: DataFrame
) -> DataFrame:
    sketches = [
        F.percentile_approx(name, _MEDIAN_QUANTILE_BOUNDS, _SKETCH_ACCURACY).alias(name)
        for name in columns
    ]
    group_bounds = (
        df.join(skewed_keys, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.struct(*sketches).alias("_brackets"))
    )

    def clamp(name: str) -> Column:
        value = F.col(name)
        bounds = F.col("_brackets")[name]
        low, high = F.get(bounds, 0), F.get(bounds, 1)
        return F.when(value < low, low).when(value > high, high).otherwise(value)

    with_bounds = df.join(broadcast_if_small(group_bounds), keys, "left")
    return with_bounds.withColumns({name: clamp(name) for name in columns})
