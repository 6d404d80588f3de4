"""Broadcast join helpers that check the lookup table's actual size first."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.runtime import materialize_with_metrics

MAX_BROADCAST_BYTES = 64 * 1024**2


def prepare_lookup_with_metrics(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``broadcast_if_small``, but also return metrics: ``bytes`` and any ``aggregates``."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + 8 * (
        len(lookup.columns) + 2
    )
    lookup, metrics = materialize_with_metrics(
        lookup, bytes=F.coalesce(F.sum(row_bytes), F.lit(0)), **aggregates
    )
    return (
        F.broadcast(lookup) if metrics["bytes"] <= max_bytes else lookup.hint("merge")
    ), metrics


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``lookup`` and add a broadcast hint if its measured size is within ``max_bytes``.

    Spark only knows an aggregate's size after it has started shuffling the other side of the join.
    Measuring first avoids shuffling the large side. Larger lookups fall back to a sort-merge join,
    where adaptive query execution handles skewed keys.
    """
    return prepare_lookup_with_metrics(lookup, max_bytes)[0]


def prepare_lookup_if_nonempty(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame | None:
    """Like ``broadcast_if_small``, but return ``None`` if empty so callers can skip the join."""
    lookup, metrics = prepare_lookup_with_metrics(lookup, max_bytes)
    return lookup if metrics["bytes"] else None
