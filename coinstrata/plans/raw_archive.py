"""Date-partitioned archives of the full raw history, in readable JSON or compact Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.schemas import INPUT_SCHEMAS
from coinstrata.sources.dated import DatePartitionedDataset
from coinstrata.sources.raw_files import RAW_FORMATS, read_raw
from coinstrata.sources.tables import read_snapshots
from coinstrata.sources.warehouse import Warehouse

ARCHIVE_SCHEMA = f"{INPUT_SCHEMAS['market_snapshots']}, snapshot_date date"


def archive_history(
    warehouse: Warehouse, raw_df: DataFrame, storage_format: str = "json"
) -> str:
    """Archive raw rows losslessly and return the archive path, readable with ``read_raw``.

    Only the date partitions present in ``raw_df`` are overwritten, and each is replaced in full,
    so pass complete days.
    """
    if storage_format not in RAW_FORMATS:
        raise ValueError(f"an archive is json or parquet, not {storage_format!r}")
    path = warehouse.path("archive", f"market_snapshots.{storage_format}")
    archive = DatePartitionedDataset(
        warehouse.spark,
        path,
        ARCHIVE_SCHEMA,
        "snapshot_date",
        storage_format=storage_format,
    )
    archive.write(raw_df.withColumn("snapshot_date", F.col("fetched_at").cast("date")))
    return path


def _round_trip(spark: SparkSession, data_dir: str, storage_format: str) -> DataFrame:
    raw_df = read_snapshots(spark, data_dir)
    path = archive_history(Warehouse.scratch(spark), raw_df, storage_format)
    roi_columns = [
        F.col("roi")[name].alias(f"roi_{name}")
        for name in raw_df.schema["roi"].dataType.names
    ]
    flat_columns = [name for name in raw_df.columns if name != "roi"]
    return read_raw(spark, path, ARCHIVE_SCHEMA).select(
        "snapshot_date", *flat_columns, *roi_columns
    )


def bronze_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw history as JSON and read it back with ``roi`` flattened."""
    return _round_trip(spark, data_dir, "json")


def bronze_parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw history as Snappy Parquet and read it back with ``roi`` flattened."""
    return _round_trip(spark, data_dir, "parquet")
