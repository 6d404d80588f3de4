"""Approximate nearest-neighbor search for each asset's most correlated peers.

A sample of sqrt(n) *pivot* assets partitions the n assets into cells, as in an inverted file (IVF)
index: each asset is assigned to the cell of its most correlated pivot and probes only its nearest
cells for peers. The number of cells to probe is calibrated by running an exhaustive search for a
sample of assets to find which cells hold their true peers. The same algorithm runs at every scale.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.operators.correlation import (
    MIN_COMMON_DAYS,
    compare_blocks,
    iter_correlation_tiles,
)
from coinstrata.operators.joins import MAX_BROADCAST_BYTES, broadcast_if_small
from coinstrata.operators.ordered import top_n_per_group
from coinstrata.runtime import materialize, materialize_with_metrics

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AUDITED_ASSETS = 1000
TARGET_RECALL = 0.95

# A task compares at most this many query assets with this many indexed assets of a cell.
_SHARD_ASSETS = 8192
_ROUTING_BATCH_SIZE = 1024
_BYTES_PER_RETURN = 12

_CANDIDATE_SCHEMA = "id string, peer_id string, correlation double"


class _TopKPeers:
    """Tracks the top ``count`` peers by correlation for each row of a table."""

    def __init__(self, rows: int, count: int):
        self.scores = np.full((rows, count), -np.inf)
        self.partners = np.zeros((rows, count), dtype=int)

    def offer(self, row: int, column: int, correlations: np.ndarray) -> None:
        min_scores = self.scores[row : row + len(correlations), -1:]
        (improved_rows,) = np.nonzero((correlations > min_scores).any(axis=1))
        rows = row + improved_rows
        new_scores = correlations[improved_rows]
        new_indices = np.broadcast_to(
            column + np.arange(new_scores.shape[1]), new_scores.shape
        )
        scores = np.hstack([self.scores[rows], new_scores])
        peer_indices = np.hstack([self.partners[rows], new_indices])
        top_indices = np.argsort(-scores, axis=1)[:, : self.scores.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, top_indices, axis=1)
        self.partners[rows] = np.take_along_axis(peer_indices, top_indices, axis=1)

    def table(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        valid_indices = np.nonzero(self.scores > -np.inf)
        ids = queries["id"].take(valid_indices[0]), candidates["id"].take(
            self.partners[valid_indices]
        )
        return pa.table(
            [*ids, self.scores[valid_indices]], ["id", "peer_id", "correlation"]
        )


def _keep_top_k(candidates: DataFrame, count: int) -> DataFrame:
    non_self_pairs = candidates.filter(F.col("id") != F.col("peer_id"))
    top_k = top_n_per_group(
        non_self_pairs, ["id"], [F.desc("correlation"), "peer_id"], count
    )
    return top_k.select("id", "list_position", "peer_id", "correlation")


def exact_peers(
    series: DataFrame,
    count: int,
    min_days: int = MIN_COMMON_DAYS,
    blocks: int | None = None,
) -> DataFrame:
    """Return exact top peers per asset: ``id``, ``list_position``, ``peer_id``, ``correlation``."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        left_top_k = _TopKPeers(len(left), count)
        right_top_k = _TopKPeers(len(right), count)
        for row, column, correlations, _ in iter_correlation_tiles(
            left, right, min_days
        ):
            left_top_k.offer(row, column, correlations)
            right_top_k.offer(column, row, correlations.T)
        return pa.concat_tables(
            [left_top_k.table(left, right), right_top_k.table(right, left)]
        )

    return _keep_top_k(
        compare_blocks(series, compare, _CANDIDATE_SCHEMA, blocks), count
    )


def _sample(series: DataFrame, size: int, seed: str) -> DataFrame:
    """Return a deterministic pseudo-random sample of assets."""
    return series.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(size)


class CellIndex:
    """Materialized return series, partitioned into ``cells`` by pivots that fit in one broadcast."""

    def __init__(self, series: DataFrame, cells: int, min_days: int = MIN_COMMON_DAYS):
        max_length = series.agg(F.max(F.size("days"))).first()[0] or 1
        cells = min(cells, MAX_BROADCAST_BYTES // (_BYTES_PER_RETURN * max_length))
        pivots = _sample(series, cells, "pivot").drop("id").toArrow()
        self.cells = len(pivots)
        self._pivots = series.sparkSession.sparkContext.broadcast(pivots)
        self._min_days = min_days
        self.residents = materialize(self.visits(series, 1))

    def visits(self, series: DataFrame, cells: int) -> DataFrame:
        """Replicate each series for each of its nearest ``cells``, ranked in ``nearness``."""
        pivots = self._pivots

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sub_batches = (
                pa.table(batch).to_batches(_ROUTING_BATCH_SIZE) for batch in batches
            )
            for batch in chain.from_iterable(sub_batches):
                scores = np.empty((len(batch), len(pivots.value)), dtype=np.float32)
                for row, column, tile, days in iter_correlation_tiles(
                    batch, pivots.value, 2
                ):
                    height, width = tile.shape
                    # Correlations over few days are unreliable, so shrink them towards zero.
                    scores[row : row + height, column : column + width] = (
                        tile * days / (days + 2)
                    )
                nearest = np.argsort(-scores, axis=1)[:, :cells].astype(np.int32)
                yield batch.append_column(
                    "cells", pa.array(list(nearest), pa.list_(pa.int32()))
                )

        schema = "id string, days array<int>, returns array<double>, cells array<int>"
        assigned = series.mapInArrow(assign_cells, schema)
        return assigned.select(
            *series.columns, F.posexplode("cells").alias("nearness", "cell")
        )

    def search(self, series: DataFrame, cells: int, count: int) -> DataFrame:
        """Return the top ``count`` peers of each series among the assets in its nearest ``cells``.

        Cells with many assets or many queries are sharded on both sides to bound the task size.
        """
        min_days = self._min_days
        probes = materialize(self.visits(series, cells))

        def count_shards(rows: DataFrame, name: str) -> DataFrame:
            return rows.groupBy("cell").agg(
                F.ceil(F.count("*") / _SHARD_ASSETS).alias(name)
            )

        shard_counts = count_shards(probes, "visit_shards").join(
            count_shards(self.residents, "home_shards"), "cell"
        )
        shard_counts = broadcast_if_small(shard_counts)

        def group_by_shard_pair(
            rows: DataFrame, hashed_column: str, replicated_column: str
        ):
            return (
                rows.join(shard_counts, "cell")
                .withColumn(
                    hashed_column, F.pmod(F.xxhash64("id"), F.col(hashed_column))
                )
                .withColumn(
                    replicated_column,
                    F.explode(
                        F.sequence(F.lit(0).cast("long"), F.col(replicated_column) - 1)
                    ),
                )
                .groupBy("cell", "visit_shards", "home_shards")
            )

        def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            # Keep one extra peer, since a query asset may match itself.
            top_k = _TopKPeers(len(queries), count + 1)
            for row, column, correlations, _ in iter_correlation_tiles(
                queries, candidates, min_days
            ):
                top_k.offer(row, column, correlations)
            return top_k.table(queries, candidates)

        queries = group_by_shard_pair(probes, "visit_shards", "home_shards")
        candidates = group_by_shard_pair(self.residents, "home_shards", "visit_shards")
        return _keep_top_k(
            queries.cogroup(candidates).applyInArrow(compare, _CANDIDATE_SCHEMA), count
        )

    def cells_needed(self, audit_sample: DataFrame, count: int, recall: float) -> int:
        """Return the number of cells to probe to reach ``recall`` on ``audit_sample``."""
        true_peers = self.search(audit_sample, self.cells, count)
        peer_cells = self.residents.select(F.col("id").alias("peer_id"), "cell")
        probes = self.visits(audit_sample, self.cells)
        matches = true_peers.join(peer_cells, "peer_id").join(probes, ["id", "cell"])
        return (
            math.ceil(matches.agg(F.percentile("nearness", recall)).first()[0] or 0) + 1
        )


def approximate_peers(
    series: DataFrame, count: int, cells: int, min_days: int = MIN_COMMON_DAYS
) -> DataFrame:
    """Like ``exact_peers``, but a few peers may be missed. Reported correlations are exact."""
    index = CellIndex(series, cells, min_days)
    audit_sample = materialize(_sample(series, AUDITED_ASSETS, "audit"))
    num_probes = index.cells_needed(audit_sample, count, TARGET_RECALL)
    peers = materialize(index.search(series, num_probes, count))

    # Fall back to searching every cell for assets with too few peers, to fill lists where possible.
    complete_ids = peers.filter(F.col("list_position") == count).select("id")
    incomplete, metrics = materialize_with_metrics(
        series.join(complete_ids, "id", "left_anti"), assets=F.count("*")
    )
    if not metrics["assets"]:
        return peers
    fallback_peers = index.search(incomplete, index.cells, count)
    return peers.join(complete_ids, "id", "left_semi").unionByName(fallback_peers)


def nearest_peers(
    series: DataFrame, count: int, min_days: int = MIN_COMMON_DAYS
) -> DataFrame:
    """Return the approximate top ``count`` peers of each asset with non-constant returns."""
    has_variance = F.array_min("returns") < F.array_max("returns")
    series, metrics = materialize_with_metrics(
        series.filter(has_variance), assets=F.count("*")
    )
    return approximate_peers(series, count, math.isqrt(metrics["assets"]), min_days)
