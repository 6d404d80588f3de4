"""Input tables, each stored as a ``<name>.parquet`` file or dataset in a shared directory.

The two tables that grow with every fetch are written partitioned by date. Readers support both
partitioned and unpartitioned layouts.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinstrata.functions.times import time_literal
from coinstrata.runtime import empty_dataframe
from coinstrata.schemas import INPUT_SCHEMAS
from coinstrata.sources import filesystem

# Approximate micro-batch size when processing a backlog, which limits reprocessing after a
# failure. It does not affect the result of any stream.
MAX_BATCH_BYTES = 512 * 1024**3

DATE_PARTITION_COLUMN = "snapshot_date"
_FETCH_TABLES = ("market_snapshots", "api_pages")


@dataclass(frozen=True)
class Inputs:
    """An input directory with read options, accepted wherever a query takes a directory path.

    Only fetches from ``first_date`` through ``last_date`` are read. If ``cleaned`` holds a stored
    cleaned history, reports read it instead of parsing raw text.
    """

    folder: str
    first_date: date | None = None
    last_date: date | None = None
    cleaned: DataFrame | None = None

    @classmethod
    def of(cls, data_dir: str | Inputs) -> Inputs:
        """Wrap a path as unfiltered ``Inputs``, or return an existing instance unchanged."""
        return data_dir if isinstance(data_dir, cls) else cls(str(data_dir))


def table_path(data_dir: str | Inputs, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{Inputs.of(data_dir).folder.rstrip('/')}/{table_name}.parquet"


def filter_date_range(
    df: DataFrame, first_date: date | None, last_date: date | None
) -> DataFrame:
    """Keep rows fetched from ``first_date`` through ``last_date``; ``None`` means unbounded.

    Both filters are pushed down to the scan: one prunes any date partitions, the other skips files.
    """
    is_partitioned = DATE_PARTITION_COLUMN in df.columns
    fetched_at = F.col("fetched_at")
    if first_date is not None:
        df = df.filter(fetched_at >= time_literal(datetime.combine(first_date, time())))
        df = (
            df.filter(F.col(DATE_PARTITION_COLUMN) >= first_date)
            if is_partitioned
            else df
        )
    if last_date is not None:
        df = df.filter(
            fetched_at
            < time_literal(datetime.combine(last_date, time()) + timedelta(1))
        )
        df = (
            df.filter(F.col(DATE_PARTITION_COLUMN) <= last_date)
            if is_partitioned
            else df
        )
    return df


def read_table(
    spark: SparkSession, data_dir: str | Inputs, table_name: str
) -> DataFrame:
    """Read an input table with its declared schema."""
    df = spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
    if table_name not in _FETCH_TABLES:
        return df
    inputs = Inputs.of(data_dir)
    return filter_date_range(df, inputs.first_date, inputs.last_date).drop(
        DATE_PARTITION_COLUMN
    )


def read_snapshots(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Read the raw history: one row per asset and fetch, with numbers still as strings."""
    return read_table(spark, data_dir, "market_snapshots")


def read_stored_history(data_dir: str | Inputs) -> DataFrame | None:
    """Return the stored cleaned history for the input date range, or ``None`` if not provided."""
    inputs = Inputs.of(data_dir)
    if inputs.cleaned is None:
        return None
    history_df = filter_date_range(inputs.cleaned, inputs.first_date, inputs.last_date)
    return history_df.drop(DATE_PARTITION_COLUMN, "snapshot_month")


def read_prices(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Read history for reports needing only ids, times and prices; prefer stored cleaned data."""
    cleaned_df = read_stored_history(data_dir)
    return read_snapshots(spark, data_dir) if cleaned_df is None else cleaned_df


def latest_partition_date(
    spark: SparkSession, path: str, max_date: date | None = None
) -> date | None:
    """Return the latest partition date with a data file, or ``None``. Uses file listings only."""
    for partition_path in reversed(
        filesystem.find(spark, f"{path}/{DATE_PARTITION_COLUMN}=????-??-??")
    ):
        partition_date = date.fromisoformat(partition_path[-10:])
        if partition_date <= (max_date or partition_date) and filesystem.find(
            spark, f"{partition_path}/*.parquet"
        ):
            return partition_date
    return None


def append_fetches(df: DataFrame, path: str) -> None:
    """Append rows partitioned by date. A table with files at its root stays unpartitioned, since
    partition discovery would otherwise ignore those files."""
    if filesystem.find(df.sparkSession, f"{path}/*.parquet"):
        df.write.parquet(path, mode="append")
    else:
        dated_df = df.withColumn(
            DATE_PARTITION_COLUMN, F.col("fetched_at").cast("date")
        )
        dated_df.write.partitionBy(DATE_PARTITION_COLUMN).parquet(path, mode="append")


def read_if_present(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a Parquet dataset, or return an empty DataFrame if it has not been written yet."""
    if not filesystem.exists(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_columns).parquet(path, mode="overwrite")


def stream_table(
    spark: SparkSession, data_dir: str | Inputs, table_name: str
) -> DataFrame:
    """Read an input table as a stream that processes each file once."""
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    glob_pattern = table_path(data_dir, f"{{{table_name}}}")
    inputs = Inputs.of(data_dir)
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    reader = reader.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, recursiveFileLookup=True
    )
    stream_df = reader.parquet(glob_pattern)
    is_fetch_table = table_name in _FETCH_TABLES
    return (
        filter_date_range(stream_df, inputs.first_date, inputs.last_date)
        if is_fetch_table
        else stream_df
    )
