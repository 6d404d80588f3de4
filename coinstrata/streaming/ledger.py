"""Cross-batch tick deduplication for a feed that can redeliver a tick at any later time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.operators.ticks import deduplicate_ticks, filter_valid_ticks
from coinstrata.streaming.runner import MicroBatchJob

_LEDGER_SCHEMA = "tick_id bigint, asset_id string, traded_at timestamp_ntz, price double, quantity double"


class TickLedger:
    """Stores the valid ticks a job has processed, to detect duplicates however late they arrive."""

    def __init__(self, job: MicroBatchJob):
        self._ticks = job.batch_log("ledger", _LEDGER_SCHEMA, time="traded_at")

    def admit(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, set[date]]:
        """Record previously unseen valid ticks and return them with the batch's trade dates.

        A duplicate has the same date and id as the original, so the lookup prunes all other dates
        and uses file statistics to skip ids outside the batch's range.
        """
        valid_df = filter_valid_ticks(batch_df)
        tick_id = F.col("tick_id")
        trade_dates, min_id, max_id = valid_df.agg(
            F.collect_set(F.col("traded_at").cast("date")),
            F.min(tick_id),
            F.max(tick_id),
        ).first()
        history_df = self._ticks.rows(on=lambda day: day in trade_dates)
        seen_df = history_df.filter(tick_id.between(min_id, max_id))
        deduplicated_df = deduplicate_ticks(
            valid_df, "asset_id", "traded_at", "price", "quantity"
        )
        self._ticks.append(
            deduplicated_df.join(seen_df, "tick_id", "left_anti"), batch_id
        )
        return self._ticks.last_added(), set(trade_dates)
