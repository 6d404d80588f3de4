"""Ordered window operations over groups that may be too large for one task.

A window function sends a whole group to a single task. Here a group is first split into *buckets*:
contiguous ranges of its sort order. Each bucket is processed independently, and only one summary
row per bucket is combined across the group. The results match those of a plain window, which is
used for input that was not bucketed because its groups are known to be small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.operators.joins import broadcast_if_small
from coinstrata.operators.skew import group_limit
from coinstrata.runtime import materialize

BUCKET_COLUMN = "_piece"

# An aggregate function that can merge its own partial results (e.g. sum, max) and its input column.
RunningAggregate = tuple[Callable[[str], Column], Column]


def bucket_by_day(series: DataFrame, history: DataFrame) -> DataFrame:
    """Bucket groups by day. Each group must have at most one row per snapshot of ``history``.

    Bucket size is bounded by the fetch rate, and bucket count by the number of days. Bucketing is
    skipped if the history has few enough snapshots for a whole group to fit in one task.
    """
    if history.select("fetched_at").distinct().count() <= group_limit(
        series.sparkSession
    ):
        return series
    return series.withColumn(BUCKET_COLUMN, F.col("fetched_at").cast("date"))


def bucket_by_range(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Range-partition groups into buckets of similar size, regardless of the value distribution.

    ``order`` should be unique within a group, because ties stay in one bucket. Range boundaries are
    sampled, so the result is materialized to give every consumer the same boundaries.
    """
    partitioned = rows.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn(BUCKET_COLUMN, F.spark_partition_id()))


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over all preceding rows in the group; they are null for the first row.

    For example, ``preceding_count=(F.sum, F.lit(1))`` counts the preceding rows, and the ``F.max``
    of a struct that starts with the order columns returns the previous row.
    """

    def aggregate_preceding(window) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding)
            for name, (agg_fn, _) in aggregates.items()
        }

    rows = df.withColumns({name: value for name, (_, value) in aggregates.items()})
    if BUCKET_COLUMN not in df.columns:
        return rows.withColumns(
            aggregate_preceding(Window.partitionBy(*keys).orderBy(*order))
        )

    bucket_prefixes = (
        rows.groupBy(*keys, BUCKET_COLUMN)
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .withColumns(
            aggregate_preceding(Window.partitionBy(*keys).orderBy(BUCKET_COLUMN))
        )
        .filter(F.greatest(F.lit(False), *map(F.isnotnull, aggregates)))
        .withColumn("_is_row", F.lit(False))
    )
    # Prepend a synthetic row to each bucket that holds the aggregates of all preceding buckets.
    return (
        rows.withColumn("_is_row", F.lit(True))
        .unionByName(bucket_prefixes, allowMissingColumns=True)
        .withColumns(
            aggregate_preceding(
                Window.partitionBy(*keys, BUCKET_COLUMN).orderBy("_is_row", *order)
            )
        )
        .filter("_is_row")
        .drop("_is_row", BUCKET_COLUMN)
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates over each row's whole group. The ``keys`` must be non-null."""
    if BUCKET_COLUMN not in df.columns:
        group_window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: value.over(group_window) for name, value in aggregates.items()}
        )
    totals = df.groupBy(*keys).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return df.join(broadcast_if_small(totals), list(keys))


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    counted = with_preceding_aggregates(df, keys, order, position=(F.sum, F.lit(1)))
    return counted.withColumn("position", F.coalesce("position", F.lit(0)) + 1)


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *value_columns: str
) -> DataFrame:
    """Add a ``previous`` struct with the previous row's order columns and ``value_columns``."""
    return with_preceding_aggregates(
        df, keys, order, previous=(F.max, F.struct(*order, *value_columns))
    )


def with_ranks(rows: DataFrame, keys: Sequence[str], **scores: Column) -> DataFrame:
    """Add the ascending rank within the group for each non-null numeric score, as in SQL ``RANK``.

    Ranks are computed from the distinct scores and their counts, so a tie of any size is one row.
    """
    rows = materialize(rows)
    score_structs = [
        F.struct(F.lit(name).alias("_name"), score.cast("double").alias("_score"))
        for name, score in scores.items()
    ]
    group_keys = [*keys, "_name"]
    score_counts = (
        rows.select(*keys, F.inline(F.array(*score_structs)))
        .groupBy(*group_keys, "_score")
        .count()
    )
    preceding_counts = with_preceding_aggregates(
        bucket_by_range(score_counts, group_keys, ["_score"]),
        group_keys,
        ["_score"],
        _ahead=(F.sum, F.col("count")),
    )
    ranked = rows
    for name, score in scores.items():
        rank = (F.coalesce("_ahead", F.lit(0)) + 1).alias(name)
        lookup = preceding_counts.filter(F.col("_name") == name).select(
            *keys, "_score", rank
        )
        ranked = ranked.withColumn("_score", score.cast("double")).join(
            lookup, [*keys, "_score"]
        )
    return ranked.select(*rows.columns, *scores)


def stretches(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    state_columns: Sequence[str],
    detail_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per streak of consecutive rows with equal ``state_columns`` (gaps and islands).

    Each row has the keys, the state, the streak's 1-based ``number`` in its group, its ``length``,
    and three structs of the order columns and ``detail_columns``: the streak's ``first`` row, its
    ``last`` row, and the ``next`` row after it, which is null at the end of the group.
    """
    bucket_keys = [*keys, BUCKET_COLUMN] if BUCKET_COLUMN in df.columns else keys
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(*order)
    state = F.struct(*state_columns)
    row = F.struct(*order, *detail_columns)
    partial_streaks = (
        df.withColumn("_changed", ~state.eqNullSafe(F.lag(state).over(bucket_window)))
        .withColumn("number", F.sum(F.col("_changed").cast("int")).over(bucket_window))
        .groupBy(*bucket_keys, "number", *state_columns)
        .agg(
            F.count("*").alias("length"),
            F.min(row).alias("first"),
            F.max(row).alias("last"),
        )
    )
    if BUCKET_COLUMN in df.columns:
        return _merge_partial_streaks(materialize(partial_streaks), keys, state)
    group_window = Window.partitionBy(*keys).orderBy("number")
    return partial_streaks.withColumn("next", F.lead("first").over(group_window))


def _merge_partial_streaks(
    partial_streaks: DataFrame, keys: Sequence[str], state: Column
) -> DataFrame:
    """Merge per-bucket streaks into streaks over the whole group."""
    partial_streaks = partial_streaks.withColumnRenamed("number", "_fragment")

    # A bucket's first partial streak continues the previous streak if their states are equal.
    group_window = Window.partitionBy(*keys).orderBy(BUCKET_COLUMN)
    is_continuation = F.col("_opening").eqNullSafe(F.lag("_closing").over(group_window))
    offsets = (
        partial_streaks.groupBy(*keys, BUCKET_COLUMN)
        .agg(
            F.count("*").alias("_fragments"),
            F.min_by(state, "_fragment").alias("_opening"),
            F.max_by(state, "_fragment").alias("_closing"),
        )
        .withColumn("_begun", F.col("_fragments") - is_continuation.cast("int"))
        .withColumn("_offset", F.sum("_begun").over(group_window) - F.col("_fragments"))
        .select(*keys, BUCKET_COLUMN, "_offset")
    )

    # Emit each partial streak for its own streak and as a ``next`` candidate for the previous one.
    streak_number = F.col("_offset") + F.col("_fragment")
    in_streak = F.col("number") == streak_number
    return (
        partial_streaks.join(offsets, [*keys, BUCKET_COLUMN])
        .withColumn("number", F.explode(F.array(streak_number, streak_number - 1)))
        .filter(F.col("number") > 0)
        .groupBy(*keys, "number")
        .agg(
            F.max(F.when(in_streak, state)).alias("_state"),
            F.sum(F.when(in_streak, F.col("length"))).alias("length"),
            F.min("first").alias("first"),
            F.max(F.when(in_streak, F.col("last"))).alias("last"),
            F.min(F.when(~in_streak, F.col("first"))).alias("next"),
        )
        .select(*keys, "number", "_state.*", "length", "first", "last", "next")
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered in ``list_position``.

    Spark applies this limit in each task before the shuffle, so large groups shuffle few rows.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("list_position", position).filter(
        F.col("list_position") <= n
    )
