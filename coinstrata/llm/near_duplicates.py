"""SimHash near-duplicate detection using meet-in-the-middle Hamming ball hashing.

Two fingerprints within the maximum distance share a variant that is within half that distance of
both. Each distinct fingerprint therefore emits all its variants, the variants are shuffled, and
fingerprints that collide on a variant are verified and connected by an edge.

A ball of radius 2 has 2,081 variants, too many to shuffle individually. Variants are partitioned by
their bit prefix, the *cell*, and a fingerprint's variants in one cell are shuffled as a single row,
which the receiving task expands. Oversized cells are split on a longer prefix, so neither a large
corpus nor a dense cluster of near duplicates overloads a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.llm.arrays import concat_ranges, run_offsets, string_bytes
from coinstrata.llm.corpus import (
    null_to_empty,
    read_documents,
    filter_by_ids,
    exclude_ids,
)
from coinstrata.llm.fingerprints import to_hex
from coinstrata.llm.tasks import map_texts
from coinstrata.llm.words import WHITE_SPACE, split_words
from coinstrata.operators.components import connected_components
from coinstrata.operators.joins import prepare_lookup_if_nonempty
from coinstrata.operators.skew import join_salted
from coinstrata.runtime import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_CELL_VARIANTS = 2_000_000

_SEED = 42
_CELL_BITS = 12
# At this depth a cell has 16 distinct variants, each emitted by at most one ball of fingerprints.
_MAX_DEPTH = 60


def _fingerprint_texts(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts), WHITE_SPACE)
    data, offsets = string_bytes(pc.binary_join_element_wise(words.values, "", " "))
    text_bytes = data.tobytes()

    n_words = np.diff(words.offsets)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], n_shingles)
    starts = offsets[first_words]
    ends = offsets[first_words + np.repeat(widths, n_shingles)] - 1
    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(text_bytes[start:end], _SEED)
        for start, end in zip(starts.data, ends.data)
    )
    hash_bytes = (
        np.fromiter(hashes, "<u8", len(first_words)).view(np.uint8).reshape(-1, 8)
    )

    # Tally the votes for eight bits at a time from each text's histogram of hash byte values.
    byte_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    fingerprints = np.empty((len(texts), 8), np.uint8)
    for byte_idx in range(8):
        counts = np.bincount(
            bin_offsets + hash_bytes[:, byte_idx], minlength=256 * len(texts)
        )
        votes = counts.reshape(-1, 256) @ byte_bits
        fingerprints[:, byte_idx] = np.packbits(2 * votes > n_shingles[:, None])
    return pa.array(fingerprints.view("<i8").ravel())


def shingle_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size
    forms a single shingle. Null and blank texts have the fingerprint 0.
    """
    return map_texts(
        text, partial(_fingerprint_texts, shingle_words=shingle_words), "bigint"
    )


def _bit_flip_masks(bits: range, radius: int) -> np.ndarray:
    """Return all masks that flip at most ``radius`` of ``bits``, in ascending order."""
    subsets = (
        subset for count in range(radius + 1) for subset in combinations(bits, count)
    )
    return np.sort(
        np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)
    )


def _spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to one per non-root node, preserving the connected components."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


class _HammingBall:
    """Enumerates variants within half of ``max_distance`` and finds collisions among them."""

    def __init__(self, max_distance: int):
        self.max_distance = max_distance
        self.radius = math.ceil(max_distance / 2)
        self.masks = _bit_flip_masks(range(64), self.radius)
        nearest_first = np.argsort(np.bitwise_count(self.masks), kind="stable")
        self.ranked_masks = self.masks[nearest_first]
        self.ranks = np.argsort(nearest_first).astype(np.uint64)

    def _sorted_variants(self, fingerprints: np.ndarray, flips: np.ndarray, depth: int):
        """Return a cell's sorted variants, with the prefix shifted out and mask rank packed in."""
        starts = np.searchsorted(self.masks, flips)
        ends = np.searchsorted(
            self.masks, flips | np.uint64((1 << 64 - depth) - 1), side="right"
        )
        variants = np.repeat(fingerprints << depth, ends - starts)
        variants ^= (self.masks << depth | self.ranks)[
            concat_ranges(starts, ends - starts)
        ]
        variants.sort()
        return variants

    def links(self, fingerprints: np.ndarray, flips: np.ndarray, depth: int):
        """Return verified edges between fingerprints that collide on a variant in one cell.

        Each fingerprint is linked only to the one nearest the variant, and only if the variant is
        their midpoint. This preserves connectivity: in any other case the two are closer to each
        other than the pair with this variant as its midpoint, and collide at their own midpoint.
        """
        variants = self._sorted_variants(fingerprints, flips, depth)
        suffixes = variants >> depth
        collisions = np.flatnonzero(suffixes[1:] == suffixes[:-1]) + 1
        pairs = np.stack([np.searchsorted(suffixes, suffixes[collisions]), collisions])
        masks = self.ranked_masks[variants[pairs] & np.uint64((1 << depth) - 1)]
        prefix = (fingerprints[0] ^ flips[0]) >> 64 - depth << 64 - depth
        src, dst = (prefix | suffixes[pairs]) ^ masks

        distance, (near, far) = np.bitwise_count(src ^ dst), np.bitwise_count(masks)
        is_valid = (
            (distance <= self.max_distance)
            & (distance == near + far)
            & (far - near <= 1)
        )
        return _spanning_stars(src[is_valid], dst[is_valid])


def _link_cells(
    batches: Iterator[pa.RecordBatch], ball: _HammingBall
) -> Iterator[pa.RecordBatch]:
    def iter_cell_runs():
        for batch in batches:
            depths, cells, *rows = (column.to_numpy() for column in batch.columns)
            rows = np.stack(rows).view(np.uint64)
            for start, end in pairwise(run_offsets(depths, cells)):
                yield (int(depths[start]), cells[start]), rows[:, start:end]

    for (depth, _), runs in groupby(iter_cell_runs(), key=lambda run: run[0]):
        src, dst = ball.links(*np.hstack([rows for _, rows in runs]), depth)
        if len(src):
            yield pa.record_batch(
                {"first": src.view(np.int64), "second": dst.view(np.int64)}
            )


def _variant_cells(
    distinct_df: DataFrame, ball: _HammingBall, max_cell_variants: int
) -> DataFrame:
    """Return one row per fingerprint and cell its ball intersects, with the prefix ``flips``."""
    step = max(_CELL_BITS, len(ball.masks).bit_length())
    flips_left = ball.radius - F.bit_count("flips")
    radii = range(ball.radius + 1)
    df = distinct_df.select("fingerprint", F.lit(0).cast("bigint").alias("flips"))
    finalized_dfs = []
    for parent_depth, depth in pairwise([*range(0, _MAX_DEPTH, step), _MAX_DEPTH]):
        bits = range(64 - depth, 64 - parent_depth)
        masks = F.array(
            *(F.lit(_bit_flip_masks(bits, radius).view(np.int64)) for radius in radii)
        )
        flips = F.col("flips").bitwiseOR(F.col("more"))
        df = df.withColumn("more", F.explode(F.get(masks, flips_left))).select(
            F.lit(depth).alias("depth"),
            F.shiftrightunsigned(
                F.col("fingerprint").bitwiseXOR(flips), 64 - depth
            ).alias("cell"),
            "fingerprint",
            flips.alias("flips"),
        )
        sizes = [
            sum(math.comb(64 - depth, k) for k in range(radius + 1)) for radius in radii
        ]
        counts = df.groupBy("cell").agg(
            F.sum(F.get(F.lit(sizes), flips_left)).alias("variants")
        )
        oversized = prepare_lookup_if_nonempty(
            counts.filter(F.col("variants") > max_cell_variants).select("cell")
        )
        if depth == _MAX_DEPTH or oversized is None:
            break
        finalized_dfs.append(df.join(oversized, "cell", "left_anti"))
        df = df.join(oversized, "cell", "left_semi")
    return reduce(DataFrame.unionByName, finalized_dfs, df)


def link_fingerprints(
    distinct_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_cell_variants: int = MAX_CELL_VARIANTS,
) -> DataFrame:
    """Return edges (``first``, ``second``) between distinct values of ``fingerprint``.

    Every edge spans at most ``max_distance`` bits, and a path connects any two fingerprints within
    that distance. ``max_cell_variants`` bounds task memory and does not affect connectivity.
    """
    ball = _HammingBall(max_distance)
    cells = _variant_cells(distinct_df, ball, max_cell_variants).repartition("cell")
    link = partial(_link_cells, ball=ball)
    return cells.sortWithinPartitions("cell", "depth").mapInArrow(
        link, "first long, second long"
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_cell_variants: int = MAX_CELL_VARIANTS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the component's minimum id.

    ``root``, the component's minimum fingerprint, distinguishes groups even when ids collide.
    """
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    )
    edges = link_fingerprints(distinct_df, max_distance, max_cell_variants)
    roots = connected_components(edges, "first", "second").withColumnRenamed(
        "node", "fingerprint"
    )

    with_roots = distinct_df.join(roots, "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    component_ids = with_roots.groupBy("root").agg(F.min("least").alias("component_id"))
    components = join_salted(with_roots.drop("least"), component_ids, ["root"])
    grouped = join_salted(fingerprints, components, ["fingerprint"])
    return grouped.select("doc_id", "fingerprint", "component_id", "root")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, and its group's ``component_id`` and ``root``.

    Null and blank texts have the fingerprint 0 and so form one group. Duplicate rows are preserved,
    ``component_id`` is null only if all ids in the group are null, and other columns are ignored.
    """
    fingerprint = shingle_fingerprint("text", shingle_words).alias("fingerprint")
    return group_fingerprints(documents.select("doc_id", fingerprint), max_distance)


def _deduplicate_shared_ids(
    df: DataFrame, fingerprint: Column, canonical: DataFrame
) -> DataFrame:
    """Deduplicate rows that share an id, recomputing their fingerprints to break ties."""
    packed = df.select(
        "doc_id", fingerprint.alias("fingerprint"), F.struct("*").alias("row")
    )
    min_text_row = F.min_by("row", null_to_empty("row.text")).alias("row")
    deduplicated = packed.groupBy(F.struct("fingerprint", "doc_id").alias("key")).agg(
        min_text_row
    )
    min_keys = canonical.groupBy("root").agg(
        F.min(F.struct("fingerprint", "doc_id")).alias("key")
    )
    return deduplicated.join(min_keys, "key", "left_semi").select("row.*")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, the one with the minimum id, preserving all columns.

    Null ids sort last. Ties on id are broken by the minimum fingerprint, then by text.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    ids = groups.groupBy("doc_id").agg(
        F.bool_or(is_canonical).alias("leads"), F.count("*").alias("rows")
    )
    excluded_ids = materialize(ids.filter(~F.col("leads") | (F.col("rows") > 1)))
    unique_df = exclude_ids(documents, excluded_ids)
    shared_ids = excluded_ids.filter("leads")
    if shared_ids.isEmpty():
        return unique_df
    tied_df = filter_by_ids(documents, shared_ids)
    fingerprint = shingle_fingerprint("text", shingle_words)
    return unique_df.union(
        _deduplicate_shared_ids(tied_df, fingerprint, groups.filter(is_canonical))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select(
        "doc_id", to_hex("fingerprint").alias("fingerprint"), "component_id"
    )
