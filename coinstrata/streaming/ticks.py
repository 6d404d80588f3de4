"""Candles, volume spikes and feed gaps from the live trade feed.

Each batch is immediately reduced to partial aggregates that can be merged in any order. It writes
rows only for the affected assets and periods, and historical ticks are never reaggregated.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstrata.functions.times import (
    floor_time,
    epoch_hours,
    hours,
    seconds_between,
    time_literal,
)
from coinstrata.operators.joins import broadcast_if_small
from coinstrata.operators.ticks import filter_valid_ticks
from coinstrata.runtime import materialize, materialize_with_metrics
from coinstrata.sources.warehouse import Warehouse
from coinstrata.streaming.batch_log import latest_by
from coinstrata.streaming.ledger import TickLedger
from coinstrata.streaming.runner import MicroBatchJob

_TICK_STRUCT = "struct<traded_at: timestamp_ntz, tick_id: bigint, price: double>"
_CANDLE_SCHEMA = (
    f"asset_id string, period_start timestamp_ntz, first_tick {_TICK_STRUCT}, last_tick {_TICK_STRUCT}, "
    "high_price double, low_price double, ticks bigint, total_quantity double, turnover double"
)
_HOURLY_VOLUME_SCHEMA = (
    "asset_id string, hour_start timestamp_ntz, ticks bigint, turnover double"
)
_SPIKE_CANDIDATE_SCHEMA = (
    f"{_HOURLY_VOLUME_SCHEMA}, baseline_turnover double, holds boolean, batch_id bigint"
)
_IDLE_INTERVAL_SCHEMA = (
    "asset_id string, venue string, gap_start timestamp_ntz, gap_end timestamp_ntz, "
    "holds boolean, batch_id bigint"
)
# Sentinel end time for the open-ended idle interval after a feed's last trade.
_OPEN_END_TIMESTAMP = datetime(9999, 12, 31)


def _merge_candles(candles: DataFrame) -> DataFrame:
    return candles.groupBy("asset_id", "period_start").agg(
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        *(F.sum(name).alias(name) for name in ("ticks", "total_quantity", "turnover")),
    )


class CandleStream(MicroBatchJob):
    """Builds OHLC candles per asset across all venues. Late ticks are merged into their candles."""

    name = "candles"
    table = "exchange_ticks"

    def __init__(self, warehouse: Warehouse, minutes: int = 5):
        super().__init__(warehouse)
        self._minutes = minutes
        self._ledger = TickLedger(self)
        self._candles = self.batch_log(
            "candles", _CANDLE_SCHEMA, _merge_candles, "period_start"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        ticks_df, _ = self._ledger.admit(batch_df, batch_id)
        tick = F.struct("traded_at", "tick_id", "price")
        price = F.col("price")
        candle_columns = {
            "period_start": floor_time(F.col("traded_at"), self._minutes),
            "first_tick": tick,
            "last_tick": tick,
            "high_price": price,
            "low_price": price,
            "ticks": F.lit(1),
            "total_quantity": F.col("quantity"),
            "turnover": price * F.col("quantity"),
        }
        self._candles.append(
            _merge_candles(ticks_df.withColumns(candle_columns)), batch_id
        )

    def result(self) -> DataFrame:
        """Return the stored candles. ``avg_price`` is the volume-weighted average price (VWAP)."""
        return self._candles.merged().select(
            "asset_id",
            "period_start",
            F.col("first_tick.price").alias("open_price"),
            "high_price",
            "low_price",
            F.col("last_tick.price").alias("close_price"),
            "ticks",
            "total_quantity",
            (F.col("turnover") / F.col("total_quantity")).alias("avg_price"),
        )


def _merge_hourly_volumes(rows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("ticks", "turnover"))
    return rows.groupBy("asset_id", "hour_start").agg(*sums)


def _merge_first_hours(rows: DataFrame) -> DataFrame:
    return rows.groupBy("asset_id").agg(F.min("first_hour").alias("first_hour"))


class VolumeSpikeStream(MicroBatchJob):
    """Detects hours in which an asset's turnover exceeds ``spike_factor`` times its hourly mean over
    the previous 24 hours. A candidate counts as a spike only if it has 24 hours of prior history.

    A tick can only affect candidates in its own hour and the following 24, so only those hours are
    re-evaluated.
    """

    name = "volume_spikes"
    table = "exchange_ticks"

    def __init__(self, warehouse: Warehouse, spike_factor: float = 5):
        super().__init__(warehouse)
        self._factor = spike_factor
        self._ledger = TickLedger(self)
        self._hours = self.batch_log(
            "hours", _HOURLY_VOLUME_SCHEMA, _merge_hourly_volumes, "hour_start"
        )
        self._first_hours = self.batch_log(
            "first_hours",
            "asset_id string, first_hour timestamp_ntz",
            _merge_first_hours,
        )
        keep_latest = latest_by("asset_id", "hour_start")
        self._surges = self.batch_log(
            "surges", _SPIKE_CANDIDATE_SCHEMA, keep_latest, "hour_start"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        ticks_df, trade_dates = self._ledger.admit(batch_df, batch_id)
        volume_columns = {
            "hour_start": floor_time(F.col("traded_at"), 60),
            "ticks": F.lit(1),
            "turnover": F.col("price") * F.col("quantity"),
        }
        self._hours.append(
            _merge_hourly_volumes(ticks_df.withColumns(volume_columns)), batch_id
        )
        join_keys = ["asset_id", "hour_start"]
        updated_hours_df = self._hours.last_added().select(*join_keys)
        first_hours_df = broadcast_if_small(
            _merge_first_hours(updated_hours_df.toDF("asset_id", "first_hour"))
        )
        self._first_hours.append(first_hours_df, batch_id)

        read_filters = {
            "on": lambda day: any(
                abs((day - trade_date).days) <= 1 for trade_date in trade_dates
            ),
            "of": first_hours_df.select("asset_id"),
        }
        previous_df = self._surges.merged(**read_filters).select(
            *join_keys, F.col("holds").alias("held")
        )
        asset_window = Window.partitionBy("asset_id").orderBy(
            epoch_hours(F.col("hour_start"))
        )
        baseline_window = asset_window.rangeBetween(-24, -1)
        turnover = F.col("turnover")
        baseline = F.col("baseline_turnover")
        updates_df = (
            self._hours.merged(**read_filters)
            .join(
                updated_hours_df.withColumn("touched", F.lit(True)), join_keys, "left"
            )
            .join(previous_df, join_keys, "left")
            .withColumn(
                "touched", F.max("touched").over(asset_window.rangeBetween(-24, 0))
            )
            .withColumn("baseline_turnover", F.sum(turnover).over(baseline_window) / 24)
            .withColumn("holds", (baseline > 0) & (turnover > self._factor * baseline))
            .filter(F.col("touched") & (F.col("holds") | F.col("held")))
        )
        self._surges.append(
            self.stamped(updates_df.drop("touched", "held"), batch_id), batch_id
        )

    def result(self) -> DataFrame:
        """Return the stored spikes."""
        return (
            self._surges.merged()
            .join(self._first_hours.merged(), "asset_id")
            .filter(
                F.col("holds")
                & (F.col("first_hour") + hours(24) <= F.col("hour_start"))
            )
            .withColumn("spike_ratio", F.col("turnover") / F.col("baseline_turnover"))
            .drop("holds", "batch_id", "first_hour")
        )


class FeedGapStream(MicroBatchJob):
    """Detects gaps of more than an hour between an asset's trades on a venue.

    The state holds each feed's idle intervals: its gaps, plus the time before its first trade and
    after its last. A batch can only split or shrink these, so the new state is their intersection
    with the batch's own idle intervals. Duplicate ticks have no effect, so no ledger is needed.
    """

    name = "feed_gaps"
    table = "exchange_ticks"
    _FEED = ["asset_id", "venue"]

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        keep_latest = latest_by(*self._FEED, "gap_end")
        self._silences = self.batch_log(
            "silences", _IDLE_INTERVAL_SCHEMA, keep_latest, "gap_end"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # A gap cannot fit within an hourly bucket, so only its first and last trades are needed.
        active_intervals_df, metrics = materialize_with_metrics(
            filter_valid_ticks(batch_df)
            .groupBy(*self._FEED, epoch_hours(F.col("traded_at")).alias("hour"))
            .agg(
                F.min("traded_at").alias("first_at"),
                F.max("traded_at").alias("last_at"),
            ),
            earliest=F.min(F.col("first_at").cast("date")),
        )
        if metrics["earliest"] is None:
            return
        feeds_df = broadcast_if_small(
            active_intervals_df.select(*self._FEED).distinct()
        )
        state_df = self._silences.merged(
            on=lambda day: day >= metrics["earliest"], of=feeds_df
        )
        state_df = materialize(
            state_df.filter("holds").select(*self._FEED, "gap_start", "gap_end")
        )
        initial_state_df = feeds_df.join(state_df, self._FEED, "left_anti").withColumns(
            {
                "gap_start": time_literal(None),
                "gap_end": time_literal(_OPEN_END_TIMESTAMP),
            }
        )
        remaining_df = self._cut(
            state_df.unionByName(initial_state_df), active_intervals_df
        )

        previous_df = state_df.withColumnRenamed("gap_start", "old_start").withColumn(
            "held", F.lit(True)
        )
        is_unchanged = (
            F.col("holds")
            & F.col("held")
            & F.col("gap_start").eqNullSafe(F.col("old_start"))
        )
        updates_df = (
            remaining_df.withColumn("holds", F.lit(True))
            .join(previous_df, [*self._FEED, "gap_end"], "full")
            .fillna(False, ["holds", "held"])
            .filter(~is_unchanged)
        )
        self._silences.append(
            self.stamped(updates_df.drop("old_start", "held"), batch_id), batch_id
        )

    def _cut(
        self, idle_intervals_df: DataFrame, active_intervals_df: DataFrame
    ) -> DataFrame:
        """Subtract the active intervals from the idle ones, keeping results longer than an hour."""

        def to_boundary_events(
            df: DataFrame, start_column: str, end_column: str, delta: int
        ) -> DataFrame:
            stack_expr = f"stack(2, {start_column}, {delta}, {end_column}, {-delta}) AS (gap_start, step)"
            return df.selectExpr(*self._FEED, stack_expr)

        feed_window = Window.partitionBy(*self._FEED).orderBy(
            F.asc_nulls_first("gap_start")
        )
        start = F.col("gap_start")
        return (
            to_boundary_events(idle_intervals_df, "gap_start", "gap_end", 1)
            .union(to_boundary_events(active_intervals_df, "first_at", "last_at", -1))
            .withColumn("is_silent", F.sum("step").over(feed_window) == 1)
            .withColumn("gap_end", F.lead(start).over(feed_window))
            .filter(
                F.col("is_silent")
                & (start.isNull() | (F.col("gap_end") > start + hours(1)))
            )
            .select(*self._FEED, "gap_start", "gap_end")
        )

    def result(self) -> DataFrame:
        """Return the stored gaps between consecutive trades."""
        start, end = F.col("gap_start"), F.col("gap_end")
        return (
            self._silences.merged(on=lambda day: day < _OPEN_END_TIMESTAMP.date())
            .filter(F.col("holds") & start.isNotNull())
            .select(
                *self._FEED,
                start,
                end,
                seconds_between(start, end).alias("gap_seconds"),
            )
        )


def stream_tick_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks into five-minute candles and return the candles."""
    return CandleStream(Warehouse.scratch(spark)).run_on_files(data_dir)


def stream_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks and return the hours with over five times the baseline turnover."""
    return VolumeSpikeStream(Warehouse.scratch(spark)).run_on_files(data_dir)


def stream_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks and return the gaps longer than an hour for each asset and venue."""
    return FeedGapStream(Warehouse.scratch(spark)).run_on_files(data_dir)
