"""Append-only streaming state with merge-on-read and tiered compaction.

Each micro-batch writes one new Parquet directory, and readers merge rows by key. To limit the
number of directories they must open, sixteen directories at one level are compacted into one at
the next. Each row is therefore rewritten only a few times rather than in every batch.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinstrata.runtime import empty_dataframe
from coinstrata.sources import filesystem
from coinstrata.sources.filesystem import ManagedFolder

FOLDERS_PER_LEVEL = 16

_COMPLETE = "_COMPLETE"

MergeFunction = Callable[[DataFrame], DataFrame]


class _BatchDirectory(NamedTuple):
    first_batch: int
    last_batch: int
    level: int
    location: str


def latest_by(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the row with the highest ``batch_id`` for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        value_struct = F.struct(*(name for name in rows.columns if name not in keys))
        latest_df = rows.groupBy(*keys).agg(
            F.max_by(value_struct, "batch_id").alias("latest")
        )
        return latest_df.select(*keys, "latest.*")

    return merge


class BatchLog:
    """An append-only log of one stream's micro-batch output. Supports one writer at a time.

    ``merge`` must preserve the schema and give the same result whether or not some input rows were
    already merged. With a ``time`` column, rows are partitioned by date and can be read by date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        merge: MergeFunction = lambda rows: rows,
        time: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge, self._time = merge, time
        self._own: dict[str, ManagedFolder] = {}

    def _folders(self) -> list[_BatchDirectory]:
        """List committed directories that have not been superseded by compaction, oldest first."""
        all_folders = [
            _BatchDirectory(*map(int, _name(location).split("-")[:3]), location)
            for location in filesystem.find(self._spark, f"{self._path}/*-*-*-*")
        ]
        active_folders: list[_BatchDirectory] = []
        for folder in sorted(
            all_folders, key=lambda folder: (folder.first_batch, -folder.level)
        ):
            is_superseded = (
                active_folders and folder.first_batch <= active_folders[-1].last_batch
            )
            if not is_superseded and filesystem.exists(
                self._spark, f"{folder.location}/{_COMPLETE}"
            ):
                active_folders.append(folder)
        return active_folders

    def _read(
        self, folders: list[_BatchDirectory], on: Callable[[date], bool] | None = None
    ) -> DataFrame:
        paths = [folder.location for folder in folders]
        if on is not None:
            partitions = (
                partition
                for path in paths
                for partition in filesystem.find(self._spark, f"{path}/day=*")
            )
            paths = [
                partition
                for partition in partitions
                if on(date.fromisoformat(partition[-10:]))
            ]
        if not paths:
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(
        self, rows: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> _BatchDirectory:
        folder = ManagedFolder(
            self._spark, f"{self._path}/{first_batch:010d}-{last_batch}-{level}-"
        )
        writer = rows.write
        if self._time:
            writer = rows.withColumn(
                "day", F.col(self._time).cast("date")
            ).write.partitionBy("day")
        writer.parquet(folder.location, mode="append")
        filesystem.touch(self._spark, f"{folder.location}/{_COMPLETE}")
        self._own[_name(folder.location)] = folder
        return _BatchDirectory(first_batch, last_batch, level, folder.location)

    def _compact(self, folders: list[_BatchDirectory]) -> None:
        """Compact the newest directories for as long as they fill a level.

        Superseded directories written by this run are deleted one compaction later, so in-flight
        readers keep their files.
        """
        superseded_names = self._own.keys() - {
            _name(folder.location) for folder in folders
        }
        while len(candidates := folders[-FOLDERS_PER_LEVEL:]) == FOLDERS_PER_LEVEL:
            oldest = candidates[0]
            if oldest.level != candidates[-1].level:
                break
            merged_df = self._merge(self._read(candidates)).hint("rebalance")
            compacted_folder = self._write(
                merged_df,
                oldest.first_batch,
                candidates[-1].last_batch,
                oldest.level + 1,
            )
            folders = [*folders[:-FOLDERS_PER_LEVEL], compacted_folder]
            while superseded_names:
                self._own.pop(superseded_names.pop()).remove()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if an earlier attempt already committed."""
        folders = self._folders()
        if not folders or folders[-1].last_batch < batch_id:
            self._compact(folders)
            self._write(rows, batch_id, batch_id, 0)

    def last_added(self) -> DataFrame:
        """Return the rows of the most recently appended batch."""
        return self._read(self._folders()[-1:])

    def rows(self, on: Callable[[date], bool] | None = None) -> DataFrame:
        """Return the rows as stored, optionally pruning date partitions with predicate ``on``."""
        return self._read(self._folders(), on)

    def merged(
        self, on: Callable[[date], bool] | None = None, of: DataFrame | None = None
    ) -> DataFrame:
        """Return the merged rows, optionally filtered to the keys in ``of`` before the shuffle."""
        rows = self.rows(on)
        return self._merge(
            rows if of is None else rows.join(of, of.columns, "left_semi")
        )


def _name(location: str) -> str:
    return location.rpartition("/")[2]
