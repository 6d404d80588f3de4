"""Landing zone reports built from a file listing. The raw files are never read or modified."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstrata.operators.joins import broadcast_if_small
from coinstrata.settings import DEFAULT_RUN_TIME
from coinstrata.sources.raw_files import (
    RAW_FORMATS,
    select_latest_files,
    folder_date,
    format_from_path,
)
from coinstrata.sources.tables import read_table


def select_next_files(files: DataFrame) -> DataFrame:
    """Select the file that each collector's silver stage should read next.

    Parquet takes precedence over JSON; ``newer_json_files`` counts the newer JSON files skipped.
    """
    selected_files = broadcast_if_small(select_latest_files(files))
    json_timestamps = files.select(
        "landing_root",
        F.when(
            format_from_path(F.col("file_path")) == "json", F.col("modified_at")
        ).alias("json_at"),
    )
    newer_json_count = F.count_if(F.col("json_at") > F.col("modified_at"))
    return (
        json_timestamps.join(selected_files, "landing_root")
        .groupBy(*selected_files.columns)
        .agg(
            F.when(F.col("file_path").isNotNull(), newer_json_count).alias(
                "newer_json_files"
            )
        )
    )


def latest_raw_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the next raw file to process for each collector and whether newer files exist."""
    return select_next_files(read_table(spark, data_dir, "landed_files"))


def plan_retention(
    files: DataFrame, run_date: date = DEFAULT_RUN_TIME.date(), retention_days: int = 30
) -> DataFrame:
    """List date folders with their sizes and mark those older than ``retention_days`` for archival.

    Each collector's latest folder is always retained so that its silver stage still has input.
    """
    partition_date = F.col("folder_date")
    latest_date = F.max(partition_date).over(Window.partitionBy("landing_root"))
    is_expired = (F.col("age_days") > retention_days) & (partition_date < latest_date)
    return (
        files.withColumn("folder_date", folder_date())
        .groupBy("landing_root", partition_date)
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("total_bytes"))
        .filter(partition_date.isNotNull())
        .withColumn("age_days", F.datediff(F.lit(run_date), partition_date))
        .withColumn("retention_action", F.when(is_expired, "archive").otherwise("keep"))
    )


def bronze_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw folders are due for archival after 30 days and the space they would free."""
    return plan_retention(read_table(spark, data_dir, "landed_files"))


def pair_formats(files: DataFrame) -> DataFrame:
    """Check that each snapshot landed in both formats and compute the space saved by Parquet."""
    storage_format = format_from_path(F.col("file_path"))
    file_stem = F.left(
        "file_path", F.length("file_path") - F.length(storage_format) - 1
    )
    size_aggregates = [
        F.max(F.when(storage_format == name, F.col("size_bytes"))).alias(
            f"{name}_bytes"
        )
        for name in RAW_FORMATS
    ]
    json_bytes = F.col("json_bytes")
    parquet_bytes = F.col("parquet_bytes")
    outcome = (
        F.when(json_bytes.isNull(), "json_missing")
        .when(parquet_bytes.isNull(), "parquet_missing")
        .when(F.least(json_bytes, parquet_bytes) <= 0, "empty_file")
        .otherwise("ok")
    )
    saving_pct = F.when(
        F.col("outcome") == "ok", (json_bytes - parquet_bytes) / json_bytes * 100
    )
    return (
        files.filter(storage_format.isNotNull())
        .groupBy("landing_root", file_stem.alias("file_stem"))
        .agg(*size_aggregates)
        .withColumn("outcome", outcome)
        .withColumn("saving_pct", saving_pct)
    )


def check_bronze_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each collector's snapshots for a missing JSON or Parquet copy."""
    return pair_formats(read_table(spark, data_dir, "landed_files"))
