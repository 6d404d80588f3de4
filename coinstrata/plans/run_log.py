"""The run log: an append-only table with one entry per stage of a run."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinstrata.functions.json_text import is_json
from coinstrata.functions.times import time_literal, utc_now
from coinstrata.operators.ordered import bucket_by_range, with_row_number
from coinstrata.plans.stages import StageResult
from coinstrata.runtime import materialize
from coinstrata.schemas import INPUT_SCHEMAS
from coinstrata.settings import DEFAULT_RUN_TIME
from coinstrata.sources.tables import read_if_present, read_table, table_path
from coinstrata.sources.warehouse import TableSpec, Warehouse

RUN_LOG = TableSpec("run_log", "One entry for each stage of each run")
ACTIVITY = TableSpec(
    "recent_activity", "The newest entries of the run log, without their metadata"
)
ACTIVITY_ENTRIES = 100

# Column constraints declared for the run log.
MAX_STAGE_LENGTH = 50
MAX_STATUS_LENGTH = 20
DURATION_TYPE = "decimal(10,2)"

_LOG_SCHEMA = f"{INPUT_SCHEMAS['run_log']}, report_id bigint"
_REJECTED_SCHEMA = f"{INPUT_SCHEMAS['stage_reports']}, reason string"


def rejection_reason() -> Column:
    """Return the first validation rule that a stage report violates, or null if it is valid."""
    duration = F.col("duration_seconds")
    metadata = F.col("metadata")
    overflows = duration.isNotNull() & duration.try_cast(DURATION_TYPE).isNull()
    return (
        F.when(F.col("stage").isNull(), "missing_stage")
        .when(F.col("status").isNull(), "missing_status")
        .when(F.length("stage") > MAX_STAGE_LENGTH, "stage_too_long")
        .when(F.length("status") > MAX_STATUS_LENGTH, "status_too_long")
        .when(overflows, "duration_too_large")
        .when(metadata.isNotNull() & ~is_json(metadata), "malformed_metadata")
    )


class RunLog:
    """A warehouse's run log. Single-writer only, since ids increment from the current maximum."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self.path = warehouse.path(RUN_LOG.name)
        self._refused_path = warehouse.path("refused_reports")

    def entries(self) -> DataFrame:
        """Return all entries. ``report_id`` is null unless the entry came from a stage report."""
        return read_if_present(self._spark, self.path, _LOG_SCHEMA)

    def refused(self) -> DataFrame:
        """Return the quarantined stage reports, deduplicated, with their rejection ``reason``."""
        return read_if_present(self._spark, self._refused_path, _REJECTED_SCHEMA)

    def _last_id(self) -> int:
        return self.entries().agg(F.max("run_id")).first()[0] or 0

    def _append(self, entries_df: DataFrame) -> None:
        typed_columns = [
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(_LOG_SCHEMA)
        ]
        entries_df.select(typed_columns).write.parquet(self.path, mode="append")

    def import_entries(self, entries_df: DataFrame) -> None:
        """Import entries from an older log, preserving their ids and skipping existing ones."""
        new_entries_df = entries_df.join(self.entries(), "run_id", "left_anti")
        self._append(new_entries_df.withColumn("report_id", F.lit(None)))

    def append_reports(self, reports_df: DataFrame, run_time: datetime) -> None:
        """Append valid reports in ``report_id`` order and quarantine invalid ones.

        Duplicates and reports processed by an earlier call are skipped.
        """
        processed_ids_df = self.entries().select("report_id").dropna()
        processed_ids_df = processed_ids_df.unionByName(
            self.refused().select("report_id")
        )
        new_reports_df = reports_df.distinct().join(
            processed_ids_df, "report_id", "left_anti"
        )
        validated_df = materialize(
            new_reports_df.withColumn("reason", rejection_reason())
        )
        validated_df.filter(F.col("reason").isNotNull()).write.parquet(
            self._refused_path, mode="append"
        )

        accepted_df = bucket_by_range(
            validated_df.filter(F.col("reason").isNull()), [], ["report_id"]
        )
        numbered_df = with_row_number(accepted_df, [], ["report_id"])
        self._append(
            numbered_df.withColumns(
                {
                    "run_id": F.col("position") + self._last_id(),
                    "run_timestamp": F.coalesce("reported_at", time_literal(run_time)),
                }
            )
        )

    def log(
        self,
        stage: str,
        status: str,
        record_count: int | None = None,
        duration_seconds: float | None = None,
        error_message: str | None = None,
        metadata: Mapping[str, Any] | None = None,
    ) -> int:
        """Append one entry with the current time and return its ``run_id``."""
        entry = _build_log_entry(
            utc_now(),
            stage,
            status,
            record_count,
            duration_seconds,
            error_message,
            metadata,
        )
        return self._append_literals([entry])[0]

    def log_results(self, results: Sequence[StageResult]) -> list[int]:
        """Append a run's stage results in a single write and return their ids."""
        return self._append_literals(
            [
                _build_log_entry(
                    result.finished_at,
                    result.stage,
                    result.status,
                    result.records,
                    result.duration_seconds,
                    result.error_message,
                    result.details or None,
                )
                for result in results
            ]
        )

    def _append_literals(self, entries: list[Column]) -> list[int]:
        first_id = self._last_id() + 1
        entries_df = self._spark.range(1, numPartitions=1).select(
            F.posexplode(F.array(*entries))
        )
        self._append(
            entries_df.select(
                (F.col("pos").cast("long") + first_id).alias("run_id"), "col.*"
            )
        )
        return list(range(first_id, first_id + len(entries)))


def _build_log_entry(
    run_timestamp: datetime,
    stage: str,
    status: str,
    record_count: int | None,
    duration_seconds: float | None,
    error_message: str | None,
    metadata: Mapping[str, Any] | None,
) -> Column:
    if len(stage) > MAX_STAGE_LENGTH or len(status) > MAX_STATUS_LENGTH:
        raise ValueError(
            f"stage {stage!r} or status {status!r} is too long for the run log"
        )
    metadata_json = None if metadata is None else json.dumps(metadata, default=str)
    return F.struct(
        time_literal(run_timestamp).alias("run_timestamp"),
        F.lit(stage).alias("stage"),
        F.lit(status).alias("status"),
        F.lit(record_count).try_cast("int").alias("records_processed"),
        F.lit(duration_seconds).cast(DURATION_TYPE).alias("duration_seconds"),
        F.lit(error_message).cast("string").alias("error_message"),
        F.lit(metadata_json).cast("string").alias("metadata"),
        F.lit(None).cast("long").alias("report_id"),
    )


def publish_activity_view(warehouse: Warehouse, log_path: str) -> None:
    """Register the run log stored at ``log_path`` and create the view of its latest entries."""
    order_by_clause = "ORDER BY run_timestamp DESC, run_id DESC"
    warehouse.expose(RUN_LOG, log_path)
    warehouse.define_view(
        ACTIVITY,
        f"""
        SELECT row_number() OVER ({order_by_clause}) AS list_position, run_id, run_timestamp, stage,
               status, records_processed, duration_seconds, error_message
        FROM (SELECT * FROM {warehouse.sql_name(RUN_LOG)} {order_by_clause} LIMIT {ACTIVITY_ENTRIES})
        """,
    )


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest run log entries from the activity view."""
    warehouse = Warehouse.scratch(spark)
    publish_activity_view(warehouse, table_path(data_dir, "run_log"))
    return warehouse.read_view(ACTIVITY)


def run_log_append(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Append the pending stage reports to a copy of the run log and return the whole log."""
    run_log = RunLog(Warehouse.scratch(spark))
    run_log.import_entries(read_table(spark, data_dir, "run_log"))
    run_log.append_reports(read_table(spark, data_dir, "stage_reports"), run_time)
    return run_log.entries()


def refused_stage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending stage reports that fail validation, with the reason and delivery count."""
    return (
        read_table(spark, data_dir, "stage_reports")
        .withColumn("reason", rejection_reason())
        .filter(F.col("reason").isNotNull())
        .groupBy("report_id", "reported_at", "stage", "status", "reason")
        .agg(F.count("*").alias("deliveries"))
    )
