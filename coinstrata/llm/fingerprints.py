"""SimHash fingerprints of weighted terms, and near-duplicate search with permuted block tables.

The fingerprint follows Charikar (2002) and the tables follow Manku et al., "Detecting
Near-Duplicates for Web Crawling" (2007). Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.llm.corpus import null_to_empty
from coinstrata.operators.joins import broadcast_if_small
from coinstrata.operators.skew import join_salted
from coinstrata.runtime import materialize

RADIUS = 3
# With a radius of 3 this gives 20 tables with keys of 30 bits or more, enough for 10**10 texts.
BLOCKS = 6
TILE_SIZE = 1024

_NON_WORD_PATTERN = r"[^\p{L}\p{N}\p{M}]+"
# A term's code is its hash, with the term length stored in these low bits.
_LENGTH_BITS = 15
# Each 64-bit sum packs the weight totals of two bits, 32 positions apart. Total weight never
# exceeds the text length, so neither half overflows.
_TWO_BITS = 1 << 32 | 1


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``func`` references it within a lambda."""
    return F.transform(F.array(value), func)[0]


def _term_counts(text: Column | str) -> Column:
    """Return the ``code`` and ``count`` of each distinct lowercased word."""

    def encode_term(word: Column) -> Column:
        length = F.least(F.length(word), F.lit(_LENGTH_BITS))
        return F.xxhash64(word).bitwiseAND(~_LENGTH_BITS).bitwiseOR(length)

    def run_length_encode(codes: Column) -> Column:
        def build_runs(boundaries: Column) -> Column:
            return F.transform(
                F.slice(boundaries, 1, F.size(boundaries) - 1),
                lambda start, i: F.struct(
                    codes[start].alias("code"),
                    (boundaries[i + 1] - start).alias("count"),
                ),
            )

        def is_boundary(index: Column) -> Column:
            return ~F.get(codes, index).eqNullSafe(F.get(codes, index - 1))

        return _evaluate_once(
            F.filter(F.sequence(F.lit(0), F.size(codes)), is_boundary), build_runs
        )

    words = F.split(F.lower(null_to_empty(text)), _NON_WORD_PATTERN)
    return _evaluate_once(
        F.sort_array(F.transform(words, encode_term)), run_length_encode
    )


def term_fingerprints(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's ``keys`` and the 64-bit SimHash ``fingerprint`` of its ``text``.

    Each distinct word votes for the bits set in its hash and against the rest, with weight
    ``length * (1 + ln(count))``. Word length is a proxy for rarity, so no corpus statistics are
    needed and fingerprints are comparable across corpora.

    Tied bits are 0, as is the fingerprint of a null text or one without words. Rows with equal
    keys, including nulls, are aggregated together, so duplicate rows have no effect. Other columns
    are ignored.
    """
    terms = documents.select(
        *keys, F.explode_outer(_term_counts("text")).alias("_term")
    )
    code = F.col("_term.code")
    count = F.col("_term.count")
    weight = (code.bitwiseAND(_LENGTH_BITS) * (1 + F.ln(count))).cast("bigint")
    weighted_hashes = terms.select(
        *keys, F.xxhash64(code).alias("_hash"), weight.alias("_weight")
    )

    packed_sums = [
        f"sum((shiftright(_hash, {bit}) & {_TWO_BITS}) * _weight)" for bit in range(32)
    ]
    bit_sums = [f"{expr} & {(1 << 32) - 1}" for expr in packed_sums] + [
        f"{expr} >> 32" for expr in packed_sums
    ]
    bits = (
        f"if(2 * ({expr}) > sum(_weight), 1L << {bit}, 0L)"
        for bit, expr in enumerate(bit_sums)
    )
    fingerprint = F.expr(
        f"reduce(array({', '.join(bits)}), 0L, (bits, bit) -> bits | bit)"
    )
    return weighted_hashes.groupBy(*keys).agg(fingerprint.alias("fingerprint"))


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def hamming_distance(first: Column, second: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return F.bit_count(first.bitwiseXOR(second))


def hamming_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints, about 0.5 for unrelated texts."""
    return 1 - hamming_distance(first, second) / 64


def _table_masks(radius: int, blocks: int) -> Column:
    """Return one bitmask per table, selecting the leading blocks of its permutation.

    Within the radius at most ``radius`` blocks differ, so neighbours match under at least one mask.
    """
    if not 0 <= radius < blocks <= 64:
        raise ValueError(
            "there must be more blocks than bits in the radius, and at most 64"
        )
    prefixes = combinations(range(blocks), blocks - radius)
    masks = [
        sum(1 << bit for bit in range(64) if bit % blocks in prefix)
        for prefix in prefixes
    ]
    return F.array(*(F.lit(mask - (mask >> 63 << 64)).cast("bigint") for mask in masks))


def _build_neighbour_lists(
    unique_fingerprints: DataFrame, radius: int, blocks: int, tile_size: int
) -> DataFrame:
    """Return rows of ``fingerprint`` and ``near``, a partial list of its neighbouring input rows.

    Each neighbour appears in exactly one of a fingerprint's lists. Skewed buckets are split into
    tiles of bounded size, and each pair of tiles in a bucket is compared in a separate row.
    """
    masks = _table_masks(radius, blocks)
    entries = unique_fingerprints.select(
        F.struct("*").alias("entry"), F.explode(masks).alias("mask")
    )
    entries = entries.withColumn(
        "key", F.col("entry.fingerprint").bitwiseAND(F.col("mask"))
    )
    bucket_keys = ["mask", "key"]
    tile_counts = entries.groupBy(*bucket_keys).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    skewed_buckets = broadcast_if_small(tile_counts.filter(F.col("tiles") > 1))
    tiles = materialize(
        entries.join(skewed_buckets, bucket_keys, "left")
        .fillna({"tiles": 1})
        .groupBy(
            *bucket_keys,
            "tiles",
            F.pmod(F.xxhash64("entry.fingerprint"), "tiles").alias("tile"),
        )
        .agg(F.collect_list("entry").alias("entries"))
        .filter((F.size("entries") > 1) | (F.col("tiles") > 1))
    )
    left_tiles = tiles.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    right_tiles = left_tiles.selectExpr(
        *bucket_keys, "partner tile", "tile partner", "entries others"
    )

    def find_neighbours(entry: Column) -> Column:
        def is_within_radius(other: Column) -> Column:
            return (
                hamming_distance(entry["fingerprint"], other["fingerprint"]) <= radius
            )

        def is_first_matching_table(other: Column) -> Column:
            diff_bits = entry["fingerprint"].bitwiseXOR(other["fingerprint"])
            matching_masks = F.filter(
                masks, lambda mask: mask.bitwiseAND(diff_bits) == 0
            )
            return (diff_bits != 0) & (matching_masks[0] == F.col("mask"))

        neighbours = F.filter(
            F.filter("others", is_within_radius), is_first_matching_table
        )
        return F.struct(
            entry["fingerprint"].alias("fingerprint"), neighbours.alias("near")
        )

    neighbour_lists = F.filter(
        F.transform("entries", find_neighbours), lambda x: F.size(x["near"]) > 0
    )
    return left_tiles.join(right_tiles, [*bucket_keys, "tile", "partner"]).select(
        F.inline(neighbour_lists)
    )


def find_near_pairs(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    blocks: int = BLOCKS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within ``radius`` bits exactly once.

    The columns are ``first`` (the smaller value), ``second`` and ``distance``. Nulls are ignored.
    """
    unique_fingerprints = materialize(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    neighbour_lists = _build_neighbour_lists(
        unique_fingerprints, radius, blocks, tile_size
    )
    pairs = neighbour_lists.selectExpr(
        "fingerprint first", "explode(near.fingerprint) second"
    )
    first, second = F.col("first"), F.col("second")
    return pairs.filter(first < second).withColumn(
        "distance", hamming_distance(first, second)
    )


def summarize_neighbourhoods(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    blocks: int = BLOCKS,
    tile_size: int = TILE_SIZE,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Summarize each row's neighbours within ``radius`` bits, without enumerating pairs.

    Keeps ``doc_id``, ``fingerprint`` and ``passthrough_columns``. Adds ``n_near``, the number of
    other rows within the radius, and ``first_near_id``, the smallest id among them and the row
    itself. Both are null for a null fingerprint. Fingerprints are deduplicated before the search.
    """
    rows = fingerprints.select("doc_id", "fingerprint", *passthrough_columns)
    aggregates = F.count("*").alias("rows"), F.min("doc_id").alias("least")
    fingerprint_stats = materialize(
        rows.dropna(subset="fingerprint").groupBy("fingerprint").agg(*aggregates)
    )
    neighbour_stats = _build_neighbour_lists(
        fingerprint_stats, radius, blocks, tile_size
    ).select(
        "fingerprint",
        F.reduce("near.rows", F.lit(0).cast("bigint"), lambda acc, n: acc + n).alias(
            "rows"
        ),
        F.array_min("near.least").alias("least"),
    )
    summary = fingerprint_stats.unionByName(neighbour_stats).groupBy("fingerprint")
    summary = summary.agg(
        (F.sum("rows") - 1).alias("n_near"), F.min("least").alias("first_near_id")
    )
    return join_salted(rows, summary, ["fingerprint"], "left")
