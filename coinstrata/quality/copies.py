"""Reconciliation of the JSON and Parquet copies of each fetch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.operators.joins import broadcast_if_small
from coinstrata.runtime import as_table
from coinstrata.sources.raw_files import (
    RAW_FORMATS,
    TYPED_ATTRIBUTES,
    format_from_path,
    summarize_files,
    explode_records,
    read_contents,
    typed_records,
)
from coinstrata.sources.tables import read_table

# Tolerance for numeric equality, relative to the larger absolute value.
TOLERANCE = 1e-12


def _differs(column_name: str) -> Column:
    left, right = (F.col(f"{fmt}.{column_name}") for fmt in RAW_FORMATS)
    if TYPED_ATTRIBUTES[column_name] == "string":
        return ~left.eqNullSafe(right)
    exceeds_tolerance = F.abs(left - right) > TOLERANCE * F.greatest(
        F.abs(left), F.abs(right)
    )
    return F.coalesce(exceeds_tolerance, left.isNull() != right.isNull())


def reconcile_copies(files_df: DataFrame) -> DataFrame:
    """Compare ``.json`` and ``.parquet`` files that share a path stem, returning one row per pair.

    Records are matched by position and compared as typed values, so storage types and column order
    do not affect the result. A copy with no records is reported as unreadable.
    """
    path = F.col("file_path")
    raw_files_df = files_df.withColumns(
        {
            "file_stem": F.regexp_replace(path, r"\.(?:json|parquet)\z", ""),
            "side": format_from_path(path),
        }
    ).dropna(subset="side")
    paired_stems_df = broadcast_if_small(
        raw_files_df.groupBy("file_stem").count().filter("count = 2")
    )
    contents_df = read_contents(
        raw_files_df.join(paired_stems_df, "file_stem", "left_semi")
    )
    contents_df = as_table(
        explode_records(contents_df.select("file_stem", "side", "records"))
    )

    format_filters = {fmt: F.col("side") == fmt for fmt in RAW_FORMATS}
    left_df, right_df = (
        typed_records(contents_df.filter(format_filters[fmt])).alias(fmt)
        for fmt in format_filters
    )
    column_names = sorted(TYPED_ATTRIBUTES)
    # Use one bit per column so that a file's mismatches aggregate into a single bitmask.
    diff_mask = sum(
        F.shiftleft(_differs(name).cast("bigint"), bit)
        for bit, name in enumerate(column_names)
    )
    differing_columns = F.filter(
        F.lit(column_names), lambda _, bit: F.bit_get("bits", bit) == 1
    )
    differences_df = (
        left_df.join(right_df, ["file_stem", "item_index"])
        .select("file_stem", diff_mask.alias("bits"))
        .groupBy("file_stem")
        .agg(
            F.count_if(F.col("bits") != 0).alias("records"),
            F.bit_or("bits").alias("bits"),
        )
        .select("file_stem", "records", F.array_join(differing_columns, ","))
        .toDF("file_stem", "differing_records", "differing_columns")
    )

    record_count = F.nullif(F.col("records"), F.lit(0)).cast("bigint")
    count_exprs = (
        F.max(F.when(format_filters[fmt], record_count)).alias(f"{fmt}_records")
        for fmt in format_filters
    )
    outcome = (
        F.when(F.col("differing_records").isNull(), "unreadable")
        .when(F.col("json_records") != F.col("parquet_records"), "count_differs")
        .when(F.col("differing_records") > 0, "values_differ")
        .otherwise("equal")
    )
    pair_counts_df = summarize_files(contents_df).groupBy("file_stem").agg(*count_exprs)
    return pair_counts_df.join(differences_df, "file_stem", "left").withColumn(
        "outcome", outcome
    )


def raw_copy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two copies of every stored fetch, record by record."""
    return reconcile_copies(read_table(spark, data_dir, "raw_files"))
