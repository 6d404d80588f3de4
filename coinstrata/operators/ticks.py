"""Validate and deduplicate trade ticks from the venue feed, which has at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.numbers import is_positive_finite


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with an asset id and a positive, finite price and quantity. Duplicates are kept."""
    return ticks.filter(
        F.col("asset_id").isNotNull()
        & is_positive_finite(F.col("price"))
        & is_positive_finite(F.col("quantity"))
    )


def deduplicate_ticks(ticks: DataFrame, *columns: str) -> DataFrame:
    """Select ``tick_id`` and ``columns``, dropping duplicate deliveries.

    Duplicates are identical, so a hash aggregate over whole rows drops them without a sort.
    """
    return ticks.select("tick_id", *columns).distinct()
