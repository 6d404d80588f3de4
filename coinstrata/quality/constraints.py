"""Queries that validate the tables' primary key, not-null and data type constraints."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.functions.numbers import parse_number
from coinstrata.operators.cleaning import (
    overflow_conditions,
    clean,
    load_cleaned_history,
)
from coinstrata.operators.gold import in_mart
from coinstrata.schemas import DECLARED_TYPES, NUMERIC_TEXT_COLUMNS
from coinstrata.sources.tables import read_snapshots, read_table


def unpivot_numeric_columns(raw_df: DataFrame) -> DataFrame:
    """Unpivot numeric columns to ``fetched_at``, ``column_name``, ``text`` and parsed ``value``."""
    unpivoted_df = raw_df.unpivot(
        "fetched_at", list(NUMERIC_TEXT_COLUMNS), "column_name", "text"
    )
    return unpivoted_df.withColumn("value", parse_number(F.col("text")))


def profile_numeric_columns(raw_df: DataFrame) -> DataFrame:
    """Return missing, parsed and rejected value counts per snapshot and numeric column, with the
    minimum and maximum parsed values."""
    return (
        unpivot_numeric_columns(raw_df)
        .groupBy("fetched_at", "column_name")
        .agg(
            (F.count("*") - F.count("text")).alias("missing_values"),
            F.count("value").alias("parsed_values"),
            (F.count("text") - F.count("value")).alias("rejected_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def numeric_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric string parsing in each snapshot to detect values lost in coercion."""
    return profile_numeric_columns(read_snapshots(spark, data_dir))


def find_key_violations(cleaned_df: DataFrame) -> DataFrame:
    """Find null or duplicate ids within each snapshot, for both staging and mart rows."""
    is_null = F.col("id").isNull()
    return (
        cleaned_df.groupBy("fetched_at", "id")
        .agg(F.count("*").alias("staging"), F.count_if(in_mart()).alias("mart"))
        .unpivot(["fetched_at", "id"], ["staging", "mart"], "table_name", "row_count")
        .filter(F.col("row_count") > F.when(is_null, 0).otherwise(1))
        .select(
            "fetched_at",
            "table_name",
            "id",
            F.when(is_null, "null_key").otherwise("repeated_key").alias("violation"),
            "row_count",
        )
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ``id`` is a valid primary key for staging and the mart in every snapshot."""
    return find_key_violations(load_cleaned_history(spark, data_dir))


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Count nulls in a single scan and return one row per column."""
    null_count_exprs = [
        F.count_if(F.col(name).isNull()).alias(name) for name in columns
    ]
    return (
        df.agg(F.count("*").alias("row_count"), *null_count_exprs)
        .unpivot("row_count", list(columns), "column_name", "null_count")
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "row_count",
            "null_count",
            (F.col("null_count") == 0).alias("passed"),
        )
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column of staging, the run log and the pending stage reports."""
    checks_by_table = {
        "staging": (
            load_cleaned_history(spark, data_dir),
            ["symbol", "name", "processed_at"],
        ),
        "run_log": (
            read_table(spark, data_dir, "run_log"),
            ["run_timestamp", "stage", "status"],
        ),
        "stage_reports": (
            read_table(spark, data_dir, "stage_reports"),
            ["stage", "status"],
        ),
    }
    count_dfs = (
        null_counts(df, name, columns)
        for name, (df, columns) in checks_by_table.items()
    )
    return reduce(DataFrame.unionByName, count_dfs)


def find_invalid_ranks(raw_df: DataFrame) -> DataFrame:
    """Find rows with a non-positive rank, which would be misclassified as large caps."""
    raw_df = raw_df.withColumn("raw_rank", F.col("market_cap_rank"))
    return (
        clean(raw_df)
        .filter(F.col("market_cap_rank") <= 0)
        .select(
            "fetched_at",
            "id",
            "symbol",
            "raw_rank",
            "market_cap_rank",
            "market_cap_category",
        )
    )


def check_rank_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every market-cap rank is positive."""
    return find_invalid_ranks(read_snapshots(spark, data_dir))


def find_oversized_values(cleaned_df: DataFrame) -> DataFrame:
    """Return one row per cleaned value that exceeds its column's declared length or precision."""
    violations = [
        F.when(
            overflows,
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(str(DECLARED_TYPES[name])).alias("declared_type"),
            ),
        )
        for name, overflows in overflow_conditions(cleaned_df).items()
    ]
    return cleaned_df.select(
        "fetched_at", "id", F.inline(F.array_compact(F.array(*violations)))
    )


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every value can be exported as its declared type without overflow."""
    return find_oversized_values(load_cleaned_history(spark, data_dir))
