"""Approximate quantiles as named aggregate columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quantile_columns(
    value: Column, prefix: str, percentiles: Sequence[int], accuracy: int
) -> list[Column]:
    """Build aggregates such as ``<prefix>_p05`` that share one mergeable sketch of ``value``.

    Each estimate is an input value with a relative rank error of at most 1 / ``accuracy``.
    """
    estimates = F.percentile_approx(value, [pct / 100 for pct in percentiles], accuracy)
    return [
        estimates[i].alias(f"{prefix}_p{pct:02d}") for i, pct in enumerate(percentiles)
    ]
