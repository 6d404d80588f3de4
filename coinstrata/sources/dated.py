"""Date-partitioned datasets with partition-level reads and overwrites."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinstrata.runtime import empty_dataframe
from coinstrata.sources import filesystem

FORMAT_OPTIONS = {
    "parquet": {"compression": "snappy"},
    # By default, Spark's JSON writer omits null fields and truncates timestamps to milliseconds.
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
    "text": {},
}


def distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return a date or timestamp column's sorted distinct dates, which are few enough to collect."""
    date_rows = df.select(F.col(column).cast("date")).distinct().collect()
    return sorted(day for (day,) in date_rows if day is not None)


@dataclass(frozen=True)
class DatePartitionedDataset:
    """A dataset stored in ``<path>/<date_column>=yyyy-MM-dd/``, subpartitioned by ``subfolders``."""

    spark: SparkSession
    path: str
    schema: str | StructType
    date_column: str
    subfolders: tuple[str, ...] = ()
    storage_format: str = "parquet"

    @property
    def folder_columns(self) -> tuple[str, ...]:
        """The partition columns, outermost first."""
        return (self.date_column, *self.subfolders)

    def write(self, df: DataFrame, *, regroup: bool = True) -> None:
        """Overwrite only the leaf partitions present in ``df`` (dynamic partition overwrite).

        Writes are idempotent. ``regroup`` rebalances first, so small partitions get one file and
        large ones get several; disable it to skip the shuffle if ``df`` is already partitioned.
        """
        if regroup:
            df = df.hint("rebalance", *self.folder_columns)
        (
            df.write.format(self.storage_format)
            .options(
                partitionOverwriteMode="dynamic", **FORMAT_OPTIONS[self.storage_format]
            )
            .partitionBy(*self.folder_columns)
            .save(self.path, mode="overwrite")
        )

    def dates(self, holding: str = "") -> list[date]:
        """List partition dates in order, optionally only those with the subpartition ``holding``."""
        prefix = f"/{self.date_column}="
        paths = filesystem.find(self.spark, f"{self.path}{prefix}????-??-??/{holding}")
        return [date.fromisoformat(path.rpartition(prefix)[2][:10]) for path in paths]

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the partitions for ``dates`` (default: all) without listing other dates' files."""
        if dates is None:
            paths = [self.path] if filesystem.exists(self.spark, self.path) else []
        else:
            existing_dates = sorted(set(dates).intersection(self.dates()))
            paths = [f"{self.path}/{self.date_column}={day}" for day in existing_dates]
        return self.read_folders(paths)

    def read_folders(self, paths: list[str]) -> DataFrame:
        """Read the given partition directories of this dataset."""
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.format(self.storage_format).schema(self.schema)
        options = FORMAT_OPTIONS[self.storage_format]
        return reader.options(basePath=self.path, **options).load(paths)
