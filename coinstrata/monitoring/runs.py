"""Pipeline stage reliability reports, built from the run log and the snapshot history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.functions.json_text import (
    is_json,
    json_integer,
    json_number,
    json_string,
    parse_json_as,
    tag_strings,
    tagged_fields,
)
from coinstrata.functions.times import day_start, hours, seconds_between
from coinstrata.operators.medians import aggregate_with_medians
from coinstrata.operators.ordered import bucket_by_range, stretches
from coinstrata.plans.stages import FAILED, SUCCESS
from coinstrata.runtime import materialize
from coinstrata.sources.tables import read_snapshots, read_table

# The UTC hours of the scheduled fetches: every six hours, and the daily run at 09:00.
SCHEDULED_HOURS = (0, 6, 9, 12, 18)


def reported_files(run_log: DataFrame) -> DataFrame:
    """Extract the files listed in each run's JSON metadata. Wrongly typed values become null."""
    metadata, file = F.col("metadata"), F.col("file")
    document = tagged_fields(tag_strings(metadata), "files", "records_count")
    files = parse_json_as(F.col("document.files"), "array<string>")
    # Skip parsing metadata without a "[", since it cannot contain an array.
    return (
        run_log.filter(metadata.contains("["))
        .withColumn("document", F.when(is_json(metadata), document))
        .select("*", F.posexplode(files).alias("at", "file"))
        .withColumn("file", tagged_fields(file, "format", "path", "size_kb"))
        .select(
            "run_id",
            (F.col("at") + 1).alias("file_index"),
            "run_timestamp",
            "stage",
            json_string(file["format"]).alias("storage_format"),
            json_string(file["path"]).alias("file_path"),
            json_number(file["size_kb"]).alias("size_kb"),
            json_integer(F.col("document.records_count")).alias("records_count"),
        )
    )


def run_metadata_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file lineage by mapping each file to the run that wrote it."""
    return reported_files(read_table(spark, data_dir, "run_log"))


def reliability_by_day(run_log: DataFrame) -> DataFrame:
    """Compute each stage's daily failure rate and successful-run volume, duration and throughput."""
    succeeded = F.lower("status") == SUCCESS
    failed = F.lower("status") == FAILED
    entries = run_log.select(
        F.col("run_timestamp").cast("date").alias("run_date"),
        "stage",
        succeeded.alias("succeeded"),
        failed.alias("failed"),
        F.when(succeeded, F.col("records_processed")).alias("records"),
        F.when(succeeded, F.col("duration_seconds")).alias("seconds"),
    )
    records = F.col("records")
    seconds = F.col("seconds")
    daily_stats = aggregate_with_medians(
        entries,
        ["run_date", "stage"],
        {"median_seconds": seconds},
        F.count("*").alias("entries"),
        F.count_if("succeeded").alias("successes"),
        F.count_if("failed").alias("failures"),
        F.sum(records).alias("total_records"),
        F.max(seconds).alias("max_seconds"),
        F.sum(F.when(seconds.isNotNull(), records)).alias("timed_records"),
        F.sum(F.when(records.isNotNull(), seconds))
        .cast("double")
        .alias("timed_seconds"),
    )
    timed_seconds = F.when(F.col("timed_seconds") > 0, F.col("timed_seconds"))
    return daily_stats.select(
        "run_date",
        "stage",
        "entries",
        "successes",
        "failures",
        F.try_divide("failures", F.col("successes") + F.col("failures")).alias(
            "failure_rate"
        ),
        "total_records",
        "median_seconds",
        "max_seconds",
        F.try_divide("timed_records", timed_seconds).alias("records_per_second"),
    )


def stage_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily health metrics per stage for an operations dashboard."""
    return reliability_by_day(read_table(spark, data_dir, "run_log"))


def find_failure_episodes(run_log: DataFrame) -> DataFrame:
    """Group each stage's consecutive failures into episodes and compute the time to recovery.

    Entries with a status other than success or failure do not extend or end an episode.
    """
    order_by = ["run_timestamp", "run_id"]
    outcomes = run_log.select(
        "stage", *order_by, F.lower("status").alias("outcome"), "error_message"
    ).filter(F.col("outcome").isin(SUCCESS, FAILED))
    bucketed = bucket_by_range(outcomes, ["stage"], order_by)
    started_at = F.col("first.run_timestamp")
    recovered_at = F.col("next.run_timestamp")
    return (
        stretches(bucketed, ["stage"], order_by, ["outcome"], ["error_message"])
        .filter(F.col("outcome") == FAILED)
        .select(
            F.col("first.run_id").alias("first_run_id"),
            "stage",
            started_at.alias("started_at"),
            F.col("last.run_timestamp").alias("last_failed_at"),
            F.col("length").alias("failures"),
            F.col("first.error_message").alias("first_error"),
            recovered_at.alias("recovered_at"),
            seconds_between(started_at, recovered_at).alias("recovery_seconds"),
        )
    )


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stage's outages and their time to recovery."""
    return find_failure_episodes(read_table(spark, data_dir, "run_log"))


def group_errors(run_log: DataFrame) -> DataFrame:
    """Count failures by stage and normalized error message, with first and last occurrence times.

    Normalization masks numbers and strips indented stack trace lines.
    """
    message_without_trace = F.regexp_replace("error_message", r"\n[ \t][^\n]*", "")
    cause = F.regexp_replace(message_without_trace, "[0-9]+", "#").alias("cause")
    return (
        run_log.filter(F.lower("status") == FAILED)
        .groupBy("stage", cause)
        .agg(
            F.count("*").alias("failures"),
            F.min("run_timestamp").alias("first_failed_at"),
            F.max("run_timestamp").alias("last_failed_at"),
            F.max("run_id").alias("example_run_id"),
        )
    )


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distinct errors across all failed runs to help prioritize fixes."""
    return group_errors(read_table(spark, data_dir, "run_log"))


def _scheduled_slot(timestamp: Column, scheduled_hours: Sequence[int]) -> Column:
    """Return the latest scheduled time at or before ``timestamp``, possibly on the previous day."""
    candidate_hours = [
        F.when(F.hour(timestamp) >= hour, hour) for hour in scheduled_hours
    ]
    slot_hour = F.greatest(*candidate_hours, F.lit(max(scheduled_hours) - 24))
    return day_start(timestamp) + F.make_dt_interval(hours=slot_hour)


def compare_with_schedule(
    raw: DataFrame, scheduled_hours: Sequence[int] = SCHEDULED_HOURS
) -> DataFrame:
    """List every scheduled slot in the history's time range with a missed flag and fetch delay."""
    fetches_by_slot = (
        raw.groupBy("fetched_at")
        .count()
        .groupBy(
            _scheduled_slot(F.col("fetched_at"), scheduled_hours).alias("scheduled_at")
        )
        .agg(
            F.count("*").alias("snapshots"),
            F.sum("count").alias("records"),
            F.min("fetched_at").alias("first_fetch"),
        )
    )
    fetches_by_slot = materialize(fetches_by_slot)
    bounds = fetches_by_slot.agg(
        F.min("scheduled_at").alias("first"), F.max("scheduled_at").alias("last")
    )
    days = F.sequence(F.col("first").cast("date"), F.col("last").cast("date"))
    daily_slots = F.array(
        *(day_start(F.col("day")) + hours(hour) for hour in set(scheduled_hours))
    )
    expected_slots = (
        bounds.withColumn("day", F.explode(days))
        .withColumn("scheduled_at", F.explode(daily_slots))
        .filter(F.col("scheduled_at").between(F.col("first"), F.col("last")))
    )
    return expected_slots.join(fetches_by_slot, "scheduled_at", "left").select(
        "scheduled_at",
        F.coalesce("snapshots", F.lit(0)).alias("snapshots"),
        F.coalesce("records", F.lit(0)).alias("records"),
        F.col("first_fetch").isNull().alias("missed"),
        seconds_between(F.col("scheduled_at"), F.col("first_fetch")).alias(
            "delay_seconds"
        ),
    )


def fetch_schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the snapshot history for gaps in the six-hourly and daily 09:00 fetch schedule."""
    return compare_with_schedule(read_snapshots(spark, data_dir))
