"""As-of (point-in-time) join of events to states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.times import hours, time_literal
from coinstrata.operators.ordered import bucket_by_range, with_preceding_aggregates
from coinstrata.operators.skew import transform_by_group_size


def join_as_of(
    events: DataFrame,
    states: DataFrame,
    join_key: str,
    event_time_col: str,
    state_time_col: str,
    max_age_hours: int,
) -> DataFrame:
    """Join each event to the latest state for its key at or before the event time.

    State columns are null if there is no state within ``max_age_hours``. Events must have a
    non-null join key, and identical events are deduplicated. Timestamp ties between states are
    broken by taking the maximum state.

    Events and states are unioned and sorted per key, and the latest state is forward-filled. This
    avoids join fan-out regardless of how often states arrive. Both inputs are read several times
    and should be plain scans or materialized.
    """
    max_age = hours(max_age_hours)
    timestamp = F.col("_time")
    state_fields = [
        state_time_col,
        *(name for name in states.columns if name not in (join_key, state_time_col)),
    ]
    min_time, max_time = map(
        time_literal, events.agg(F.min(event_time_col), F.max(event_time_col)).first()
    )
    timeline = (
        states.select(
            join_key,
            F.col(state_time_col).alias("_time"),
            F.struct(*state_fields).alias("_state"),
        )
        .filter(
            timestamp.between(min_time - max_age, max_time)
            & F.col(join_key).isNotNull()
        )
        .unionByName(
            events.withColumn("_time", F.col(event_time_col)), allowMissingColumns=True
        )
    )
    is_event = F.col("_state").isNull()
    order_by = [timestamp, is_event]
    total_order = [*order_by, "_state", *events.columns]

    def forward_fill(df: DataFrame) -> DataFrame:
        return with_preceding_aggregates(
            df, [join_key], order_by, _latest=(F.max, F.col("_state"))
        )

    joined = transform_by_group_size(
        timeline,
        [join_key],
        ordinary=lambda df: forward_fill(df.distinct()),
        large=lambda df: forward_fill(
            bucket_by_range(df.distinct(), [join_key], total_order)
        ),
    )
    recent_state = F.when(
        timestamp <= F.col("_latest")[state_time_col] + max_age, F.col("_latest")
    )
    state_columns = [recent_state[name].alias(name) for name in state_fields]
    return joined.filter(is_event).select(*events.columns, *state_columns)
