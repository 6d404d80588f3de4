"""Real-time signals from the trade feed: cross-venue price spreads and venue outages.

Signals are time-sensitive, so unlike the other streams, these allow a fixed lateness, then
finalize each one-minute window and emit its signals without later updates.

Spark's built-in watermark is unsuitable: it advances between the batches of a backlog, is
permanently skewed by a single future-dated tick, and stalls when all venues are idle. These jobs
keep their own watermark and finalize windows only after all available data is processed, so results
do not depend on batch size. Future-dated ticks and ticks for finalized windows are quarantined.
"""

from __future__ import annotations

import logging
import time
from abc import abstractmethod
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstrata.analytics.venues import spreads_by_minute
from coinstrata.functions.times import floor_time, time_literal, utc_now
from coinstrata.operators.ticks import filter_valid_ticks
from coinstrata.schemas import INPUT_SCHEMAS
from coinstrata.sources.warehouse import Warehouse
from coinstrata.streaming.runner import MicroBatchJob

log = logging.getLogger(__name__)

ALLOWED_LATENESS = timedelta(minutes=10)
# Clock skew tolerance: a tick further ahead of our clock than this is treated as future-dated.
MAX_CLOCK_LEAD = timedelta(minutes=5)

_MINUTE = timedelta(minutes=1)
_SPREAD_SCHEMA = (
    "asset_id string, minute_start timestamp_ntz, venues bigint, buy_venue string, "
    "buy_price double, sell_venue string, sell_price double, spread_pct double"
)
_SESSION_SCHEMA = (
    "venue string, active_since timestamp_ntz, silent_since timestamp_ntz, active_minutes bigint, "
    "is_over boolean"
)


class _WatermarkAdvance(NamedTuple):
    """An advance of the watermark to ``clock``, finalizing the windows in ``[since, until)``."""

    number: int
    since: datetime
    until: datetime
    clock: datetime


def _keep_latest_row(rows: DataFrame) -> DataFrame:
    return rows.orderBy(*map(F.desc, rows.columns)).limit(1)


class SignalStream(MicroBatchJob):
    """Pre-aggregates each batch into one-minute windows and emits signals as they are finalized."""

    table = "exchange_ticks"
    minute_schema: str
    signal_schema: str

    def __init__(
        self, warehouse: Warehouse, allowed_lateness: timedelta = ALLOWED_LATENESS
    ):
        super().__init__(warehouse)
        self._wait = allowed_lateness
        self._minutes = self.batch_log("minutes", self.minute_schema, time="traded_at")
        self._set_aside = self.batch_log(
            "set_aside", f"{INPUT_SCHEMAS[self.table]}, reason string"
        )
        self._arrivals = self.batch_log(
            "arrivals",
            "traded_at timestamp_ntz, seen_at timestamp_ntz",
            _keep_latest_row,
        )
        timestamp_ddl = ", ".join(
            f"{name} timestamp_ntz" for name in _WatermarkAdvance._fields[1:]
        )
        self._closings = self.batch_log(
            "closings", f"number int, {timestamp_ddl}", _keep_latest_row
        )
        self.signals = self.batch_log("signals", self.signal_schema)

    @abstractmethod
    def condense(self, ticks: DataFrame) -> DataFrame:
        """Pre-aggregate valid ticks to ``minute_schema``, which must include ``traded_at``."""

    @abstractmethod
    def detect(self, minutes: DataFrame, watermark: datetime) -> DataFrame:
        """Return the ``signals`` rows for newly finalized windows, all ending by ``watermark``."""

    def set_aside(self) -> DataFrame:
        """Return the valid but quarantined ticks, with the ``reason``: ``future`` or ``late``."""
        return self._set_aside.rows()

    def _last_closing(self) -> _WatermarkAdvance:
        last_row = self._closings.last_added().first()
        return (
            _WatermarkAdvance(*last_row)
            if last_row
            else _WatermarkAdvance(-1, datetime.min, datetime.min, datetime.min)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        traded_at = F.col("traded_at")
        reason = F.col("reason")
        now = utc_now()
        is_future = traded_at > F.least("received_at", time_literal(now)) + F.lit(
            MAX_CLOCK_LEAD
        )
        is_late = traded_at < time_literal(self._last_closing().until)
        quarantine_reason = F.when(is_future, "future").when(is_late, "late")
        ticks_df = filter_valid_ticks(batch_df).withColumn("reason", quarantine_reason)
        agg_exprs = F.count("*").alias("ticks"), F.max(traded_at).alias("newest")
        stats_by_reason = {
            row.reason: row
            for row in ticks_df.groupBy(reason).agg(*agg_exprs).collect()
        }
        if on_time_stats := stats_by_reason.pop(None, None):
            self._minutes.append(
                self.condense(ticks_df.filter(reason.isNull())), batch_id
            )
            self._arrivals.append(
                self._one_row(traded_at=on_time_stats.newest, seen_at=now), batch_id
            )
        if stats_by_reason:
            self._set_aside.append(ticks_df.filter(reason.isNotNull()), batch_id)
        for reason_code, row in stats_by_reason.items():
            description = (
                "came too late" if reason_code == "late" else "are dated ahead"
            )
            log.warning(
                "%s: %d ticks %s and were set aside", self.name, row.ticks, description
            )

    def _one_row(self, **values: int | datetime) -> DataFrame:
        columns = (
            (F.lit(value) if isinstance(value, int) else time_literal(value)).alias(
                name
            )
            for name, value in values.items()
        )
        return self.warehouse.spark.range(1, numPartitions=1).select(*columns)

    def _report(self, advance: _WatermarkAdvance) -> None:
        since = advance.since
        until = advance.until
        traded_at = F.col("traded_at")
        minutes_df = self._minutes.rows(
            on=lambda day: since.date() <= day <= until.date()
        )
        is_finalized = (traded_at >= time_literal(since)) & (
            traded_at < time_literal(until)
        )
        finalized_df = minutes_df.filter(is_finalized)
        self.signals.append(self.detect(finalized_df, advance.clock), advance.number)

    def _close(self, trigger_time: datetime) -> None:
        """Advance the watermark, assuming all data received by ``trigger_time`` is processed.

        The feed's event time is its latest tick's timestamp plus the processing time since it was
        seen. Each advance is logged before its signals, so a restart emits the same windows.
        """
        last_advance = self._last_closing()
        latest_arrival = self._arrivals.merged().first()
        if last_advance.number >= 0:
            self._report(last_advance)
        if latest_arrival is not None:
            watermark = (
                latest_arrival.traded_at
                + max(trigger_time - latest_arrival.seen_at, timedelta())
                - self._wait
            )
            until = min(watermark, latest_arrival.traded_at + _MINUTE).replace(
                second=0, microsecond=0
            )
            advance = _WatermarkAdvance(
                last_advance.number + 1,
                last_advance.until,
                max(until, last_advance.until),
                watermark,
            )
            self._closings.append(self._one_row(**advance._asdict()), advance.number)
            self._report(advance)

    def run(self, stream: DataFrame, interval: str | None = None) -> None:
        """Process available data and advance the watermark, repeating every ``interval`` if set."""
        trigger_interval = (
            interval
            and self.warehouse.spark.sql(f"SELECT INTERVAL {interval}").first()[0]
        )
        while True:
            trigger_time = utc_now()
            super().run(stream)
            self._close(trigger_time)
            if interval is None:
                return
            time.sleep(
                max(0.0, (trigger_time + trigger_interval - utc_now()).total_seconds())
            )


class SpreadStream(SignalStream):
    """Emits the cross-venue spreads for each minute once its allowed lateness has elapsed."""

    name = "venue_spreads"
    minute_schema = "asset_id string, venue string, traded_at timestamp_ntz, tick_id bigint, price double"
    signal_schema = _SPREAD_SCHEMA

    def condense(self, ticks: DataFrame) -> DataFrame:
        per_minute = ticks.groupBy(
            "asset_id", "venue", floor_time(F.col("traded_at"), 1)
        )
        last_ticks_df = per_minute.agg(
            F.max(F.struct("traded_at", "tick_id", "price")).alias("last")
        )
        return last_ticks_df.select("asset_id", "venue", "last.*")

    def detect(self, minutes: DataFrame, watermark: datetime) -> DataFrame:
        return spreads_by_minute(minutes)

    def result(self) -> DataFrame:
        """Return all spreads emitted so far."""
        return self.signals.rows()


class OutageStream(SignalStream):
    """Reports venues with no trades for ``session_gap``, without waiting for them to recover.

    Each watermark advance also stores the venues' open sessions for the next advance to extend.
    """

    name = "venue_outages"
    minute_schema = "venue string, first_at timestamp_ntz, traded_at timestamp_ntz"
    signal_schema = _SESSION_SCHEMA

    def __init__(
        self,
        warehouse: Warehouse,
        allowed_lateness: timedelta = ALLOWED_LATENESS,
        session_gap: timedelta = timedelta(hours=1),
    ):
        super().__init__(warehouse, allowed_lateness)
        self._silence = session_gap

    def _per_minute(self, rows: DataFrame, first: str) -> DataFrame:
        per_minute = rows.groupBy(
            "venue", floor_time(F.col("traded_at"), 1).alias("minute")
        )
        time_bounds = F.min(first).alias("first_at"), F.max("traded_at").alias(
            "traded_at"
        )
        return per_minute.agg(*time_bounds).drop("minute")

    def condense(self, ticks: DataFrame) -> DataFrame:
        return self._per_minute(ticks, "traded_at")

    def detect(self, minutes: DataFrame, watermark: datetime) -> DataFrame:
        open_sessions_df = (
            self.signals.last_added().filter(~F.col("is_over")).drop("is_over")
        )
        activity_df = open_sessions_df.union(
            self._per_minute(minutes, "first_at").select("*", F.lit(1))
        )
        venue_window = Window.partitionBy("venue").orderBy("active_since")
        expires_at = floor_time(F.col("silent_since"), 1) + F.lit(self._silence)
        is_new_session = floor_time(F.col("active_since"), 1) > F.lag(expires_at).over(
            venue_window
        )
        return (
            activity_df.withColumn("resumes", is_new_session)
            .withColumn("session", F.count_if("resumes").over(venue_window))
            .groupBy("venue", "session")
            .agg(
                F.min("active_since").alias("active_since"),
                F.max("silent_since").alias("silent_since"),
                F.sum("active_minutes").alias("active_minutes"),
            )
            .withColumn("is_over", expires_at <= time_literal(watermark - _MINUTE))
            .drop("session")
        )

    def result(self) -> DataFrame:
        """Return all outages detected so far, each with the session that preceded it."""
        return self.signals.rows().filter("is_over").drop("is_over")


def stream_venue_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks and return the spreads for windows that ended at least ten minutes ago."""
    return SpreadStream(Warehouse.scratch(spark)).run_on_files(data_dir)


def stream_venue_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks and return the venue-wide outages longer than an hour."""
    return OutageStream(Warehouse.scratch(spark)).run_on_files(data_dir)
