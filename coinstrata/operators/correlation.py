"""Pairwise correlations of daily asset returns, computed over each pair's common days.

The full set of pairs is never materialized as rows. Each asset is one row holding its series,
assets are hash-partitioned into blocks of bounded size, and each task compares two blocks using
matrix multiplication. Tasks return only the requested output, such as highly correlated pairs.
Results are exact. The computation is quadratic in the number of assets with enough history and
independent of the number of snapshots or trades.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_COMMON_DAYS = 20

# Approximate maximum returns per block, and minimum assets per block to justify a separate task.
_MAX_BLOCK_RETURNS = 1_000_000
_MIN_BLOCK_ASSETS = 500

# Assets per tile dimension, chosen so that intermediate sums fit in the CPU cache.
_TILE_SIZE = 256

# A variance below this fraction of its sum of squares has lost precision and is recomputed.
_STABILITY_THRESHOLD = 1e-4


def build_return_series(
    returns: DataFrame, min_days: int = MIN_COMMON_DAYS
) -> DataFrame:
    """Build one (``id``, ``days``, ``returns``) row per asset with at least ``min_days`` returns.

    Both arrays are sorted by date, and their length is bounded by the number of calendar days.
    """
    day = F.unix_date("market_date")
    entry = F.struct(day.alias("days"), F.col("daily_return").alias("returns"))
    return (
        returns.groupBy("id")
        .agg(F.sort_array(F.collect_list(entry)).alias("series"))
        .filter(F.size("series") >= min_days)
        .select("id", "series.days", "series.returns")
    )


def to_matrix(series: pa.Table | pa.RecordBatch, calendar: np.ndarray) -> np.ndarray:
    """Pivot series into an asset-by-day matrix over the sorted ``calendar``, with NaN for gaps."""
    days = pc.list_flatten(series["days"]).to_numpy()
    lengths = pc.list_value_length(series["days"]).to_numpy()
    matrix = np.full((len(series), len(calendar)), np.nan)
    indices = np.repeat(np.arange(len(series)), lengths), np.searchsorted(
        calendar, days
    )
    matrix[indices] = pc.list_flatten(series["returns"]).to_numpy()
    return matrix


def _unit_vectors(returns: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Centre and L2-normalize each row over ``mask`` so that dot products are correlations.

    Constant rows become NaN.
    """
    shifted = returns - returns.min(axis=1, keepdims=True, where=mask, initial=np.inf)
    centred = np.where(
        mask, shifted - shifted.mean(axis=1, keepdims=True, where=mask), 0.0
    )
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


class _CorrelationOperand:
    """Precomputed matrices for correlating the returns of a batch of assets."""

    def __init__(self, returns: np.ndarray):
        self.returns = returns
        self.present = (~np.isnan(returns)).astype(float)
        # Centring on the median keeps sums small and is robust to outliers.
        centred = returns - np.nanmedian(returns, axis=1, keepdims=True)
        self.values = np.where(self.present, centred, 0.0)
        self.squares = self.values**2
        have_same_days = (self.present == self.present[0]).all()
        self.units = (
            _unit_vectors(returns, self.present > 0) if have_same_days else None
        )


def _correlate(
    left: _CorrelationOperand, right: _CorrelationOperand, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    if left.units is not None and right.units is not None:
        common_days = left.present[0].sum()
        if common_days >= min_days and np.array_equal(
            left.present[0], right.present[0]
        ):
            result = left.units @ right.units.T
            return result.clip(-1, 1, out=result), np.broadcast_to(
                common_days, result.shape
            )

    day_counts = left.present @ right.present.T
    sum_x = left.values @ right.present.T
    sum_y = left.present @ right.values.T
    sum_sq_x = left.squares @ right.present.T
    sum_sq_y = left.present @ right.squares.T
    mean_x = sum_x / day_counts
    sq_dev_x = sum_sq_x - sum_x * mean_x
    sq_dev_y = sum_sq_y - sum_y**2 / day_counts
    result = (left.values @ right.values.T - mean_x * sum_y) / np.sqrt(
        sq_dev_x * sq_dev_y
    )

    is_defined = (day_counts >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    is_stable = (sq_dev_x > _STABILITY_THRESHOLD * sum_sq_x) & (
        sq_dev_y > _STABILITY_THRESHOLD * sum_sq_y
    )
    rows, columns = np.nonzero(is_defined & ~is_stable)
    if len(rows):
        result[rows, columns] = _correlate_rows(
            left.returns[rows], right.returns[columns]
        )
    return np.where(is_defined, np.clip(result, -1, 1), np.nan), day_counts


def _correlate_rows(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Correlate row pairs with a slower, numerically stable method; NaN if either is constant."""
    common_mask = ~(np.isnan(left) | np.isnan(right))
    return (_unit_vectors(left, common_mask) * _unit_vectors(right, common_mask)).sum(
        axis=1
    )


def iter_correlation_tiles(
    left: pa.Table, right: pa.Table, min_days: int
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Compute the correlation matrix of two series tables one tile at a time.

    Yields each tile's offsets into ``left`` and ``right``, its correlations (NaN where undefined)
    and its common-day counts. When a table is compared with itself, each pair appears once, with
    the lower row index on the left.
    """
    all_days = [pc.list_flatten(table["days"]).to_numpy() for table in (left, right)]
    calendar = np.union1d(*all_days)

    def build_operands(table: pa.Table) -> list[tuple[int, _CorrelationOperand]]:
        offsets = range(0, len(table), _TILE_SIZE)
        return [
            (
                offset,
                _CorrelationOperand(
                    to_matrix(table.slice(offset, _TILE_SIZE), calendar)
                ),
            )
            for offset in offsets
        ]

    with np.errstate(all="ignore"):
        right_operands = build_operands(right)
        for row_offset, left_operand in (
            right_operands if left is right else build_operands(left)
        ):
            for col_offset, right_operand in right_operands:
                if left is right and col_offset < row_offset:
                    continue
                correlations, day_counts = _correlate(
                    left_operand, right_operand, min_days
                )
                if left is right and col_offset == row_offset:
                    correlations[np.tril_indices(len(correlations))] = np.nan
                yield row_offset, col_offset, correlations, day_counts


def compare_blocks(
    series: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    blocks: int | None = None,
) -> DataFrame:
    """Call ``compare`` once per unordered pair of blocks, including each block with itself.

    ``series`` is read twice and should be materialized. If ``blocks`` is omitted, the block count
    is chosen to bound task memory and, given enough assets, to use every core.
    """
    parallelism = series.sparkSession.sparkContext.defaultParallelism
    if blocks is None:
        asset_count, return_count = series.agg(
            F.count("*"), F.sum(F.size("days"))
        ).first()
        blocks_for_parallelism = min(
            math.ceil(math.sqrt(8 * parallelism)), asset_count // _MIN_BLOCK_ASSETS
        )
        blocks = max(
            1,
            blocks_for_parallelism,
            math.ceil((return_count or 0) / _MAX_BLOCK_RETURNS),
        )

    def compare_block_pair(key: tuple, table: pa.Table) -> pa.Table:
        # Tiles whose assets all share the same days need one matrix multiplication instead of six.
        table = table.sort_by("calendar")
        low_block, high_block = (
            table.filter(pc.equal(table["block"], block)) for block in key
        )
        return compare(low_block, low_block if key[0] == key[1] else high_block)

    pair_key = [
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    ]
    return (
        series.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .select(
            *pair_key,
            "block",
            "id",
            "days",
            "returns",
            F.xxhash64("days").alias("calendar"),
        )
        # Block pairs are small but CPU-intensive, so base the partition count on the pair count.
        .repartition(min(blocks * (blocks + 1) // 2, 16 * parallelism), "low", "high")
        .groupBy("low", "high")
        .applyInArrow(compare_block_pair, schema)
    )


def find_correlated_pairs(
    series: DataFrame,
    threshold: float,
    min_days: int = MIN_COMMON_DAYS,
    blocks: int | None = None,
) -> DataFrame:
    """Find asset pairs whose correlation is at least ``threshold``.

    Returns ``id_a``, ``id_b``, ``common_days`` and ``correlation``, with ``id_a`` < ``id_b``.
    """
    arrow_schema = pa.schema(
        {
            "x": pa.string(),
            "y": pa.string(),
            "common_days": pa.int64(),
            "correlation": pa.float64(),
        }
    )

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        results = [arrow_schema.empty_table()]
        for row_offset, col_offset, correlations, day_counts in iter_correlation_tiles(
            left, right, min_days
        ):
            rows, columns = matches = np.nonzero(correlations >= threshold)
            ids = left["id"].take(rows + row_offset), right["id"].take(
                columns + col_offset
            )
            results.append(
                pa.table(
                    [*ids, day_counts[matches].astype(int), correlations[matches]],
                    arrow_schema,
                )
            )
        return pa.concat_tables(results)

    schema = "x string, y string, common_days bigint, correlation double"
    return compare_blocks(series, compare, schema, blocks).select(
        F.least("x", "y").alias("id_a"),
        F.greatest("x", "y").alias("id_b"),
        "common_days",
        "correlation",
    )


def _merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union components along the edges, updating ``roots`` in place to each component's minimum."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def find_correlation_links(
    series: DataFrame,
    threshold: float,
    min_days: int = MIN_COMMON_DAYS,
    blocks: int | None = None,
) -> DataFrame:
    """Return a compact edge list with the same connectivity as ``find_correlated_pairs``.

    Each block pair emits one row per connected asset: its ``id``, the minimum id in its local
    component (``fellow``) and its local degree (``links``). A dense cluster of n assets therefore
    produces O(n) rows instead of O(n^2).
    """

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = (left if left is right else pa.concat_tables([left, right]))["id"]
        sort_indices = pc.sort_indices(ids).to_numpy()
        ids = ids.take(sort_indices)
        id_ranks = np.argsort(sort_indices)
        right_offset = len(ids) - len(right)
        roots = np.arange(len(ids))
        degrees = np.zeros(len(ids), dtype=np.int64)
        for row_offset, col_offset, correlations, _ in iter_correlation_tiles(
            left, right, min_days
        ):
            rows, columns = np.nonzero(correlations >= threshold)
            endpoints = (
                id_ranks[rows + row_offset],
                id_ranks[columns + col_offset + right_offset],
            )
            np.add.at(degrees, np.concatenate(endpoints), 1)
            _merge_components(roots, *endpoints)
        return pa.table(
            {"id": ids, "fellow": ids.take(roots), "links": degrees}
        ).filter(degrees > 0)

    return compare_blocks(
        series, compare, "id string, fellow string, links bigint", blocks
    )
