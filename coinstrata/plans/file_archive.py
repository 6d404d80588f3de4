"""Apply the retention plan by moving old raw files into compressed monthly archives.

    file_archive/collector=north/archive_month=2025-01/pack=<token>/part-*.zstd.parquet

The job operates on a working copy of the files, stored as a table, and never modifies the
collectors' directories. A run archives the expired files as one batch (a *pack*), verifies them by
reading them back, registers them in the catalogue, and only then removes them from the working
copy. Each step is safe to retry, and a pack that the catalogue does not reference is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import date, timedelta
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.functions.times import month_label
from coinstrata.operators.joins import broadcast_if_small
from coinstrata.plans.stages import StageTimer, StageResult
from coinstrata.runtime import materialize_with_metrics, empty_dataframe
from coinstrata.schemas import INPUT_SCHEMAS
from coinstrata.settings import DEFAULT_RUN_TIME
from coinstrata.sources.filesystem import absolute_path, unique_token
from coinstrata.sources.raw_files import folder_date
from coinstrata.sources.tables import read_if_present, read_table
from coinstrata.sources.warehouse import TableSpec, Warehouse

WORKING_COPY = TableSpec(
    "raw_files", "The raw files that are not archived yet, with their content"
)
CATALOGUE = TableSpec(
    "archived_files", "Every archived raw file, with its size, checksum and pack"
)
RETENTION_DAYS = 30

_FILE_KEY = ["file_path", "landing_root", "modified_at"]
_METADATA_COLUMNS = [*_FILE_KEY, "size_bytes", "content_sha256"]
_LOCATION_COLUMNS = ["archive_month", "pack"]
_SCHEMAS = {
    WORKING_COPY.name: INPUT_SCHEMAS["raw_files"],
    CATALOGUE.name: "file_path string, landing_root string, modified_at timestamp_ntz, "
    "size_bytes bigint, content_sha256 string, archive_month string, pack string",
}
_PACK_SCHEMA = (
    f"{INPUT_SCHEMAS['raw_files']}, collector string, archive_month string, pack string"
)


class CorruptArchiveError(RuntimeError):
    """Raised when archived files are missing or do not match the originals."""


def _with_checksums(files: DataFrame) -> DataFrame:
    size = F.octet_length("content").cast("bigint")
    return files.withColumns(
        {"size_bytes": size, "content_sha256": F.sha2("content", 256)}
    )


class FileArchive:
    """Manages a warehouse's working copy of raw files, its archives and the archive catalogue."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.path = warehouse.path("file_archive")

    def _table(self, table: TableSpec) -> DataFrame:
        if self._warehouse.has(table):
            return self._warehouse.read(table)
        return empty_dataframe(self._warehouse.spark, _SCHEMAS[table.name])

    def _packed(self) -> DataFrame:
        return read_if_present(self._warehouse.spark, self.path, _PACK_SCHEMA)

    def _not_in(self, files: DataFrame, table: TableSpec) -> DataFrame:
        if not self._warehouse.has(table):
            return files
        existing_paths = broadcast_if_small(self._table(table).select("file_path"))
        return files.join(existing_paths, "file_path", "left_anti")

    def kept(self) -> DataFrame:
        """Return the files in the working copy that are not archived."""
        return self._not_in(self._table(WORKING_COPY), CATALOGUE)

    def take_copy(self, files: DataFrame) -> int:
        """Add files with new paths to the working copy and return its total file count."""
        new_files = self._not_in(
            self._not_in(files.select(*_FILE_KEY, "content"), WORKING_COPY), CATALOGUE
        )
        return self._warehouse.publish(
            WORKING_COPY, self._table(WORKING_COPY).unionByName(new_files)
        )

    def pack(self, run_date: date, retention_days: int = RETENTION_DAYS) -> StageResult:
        """Archive date directories older than ``retention_days``, except each collector's latest."""
        timer = StageTimer("archive_files")
        pack_id = unique_token()
        day = folder_date()
        retained = self.kept()
        latest_dates = broadcast_if_small(
            retained.groupBy("landing_root").agg(F.max(day).alias("newest"))
        )
        is_expired = (day < run_date - timedelta(days=retention_days)) & (
            day < F.col("newest")
        )
        expired = (
            retained.join(latest_dates, "landing_root")
            .filter(is_expired)
            .select(*_FILE_KEY, "content")
        )
        partition_columns = {
            "collector": F.right(
                F.regexp_replace("landing_root", r"[^\w-]", "_"), F.lit(100)
            ),
            "archive_month": month_label(day),
            "pack": F.lit(pack_id),
        }
        rebalanced = expired.withColumns(partition_columns).hint(
            "rebalance", "collector", "archive_month"
        )
        writer = rebalanced.sortWithinPartitions(
            *partition_columns, "file_path"
        ).write.partitionBy(*partition_columns)
        writer.parquet(self.path, mode="append", compression="zstd")

        entries, archived_count = self._verified(expired, pack_id)
        self._warehouse.publish(CATALOGUE, self._table(CATALOGUE).unionByName(entries))
        retained_count = self._warehouse.publish(WORKING_COPY, self.kept())
        return timer.succeeded(
            archived_count, target=self.path, files_kept=retained_count
        )

    def _verified(self, expected: DataFrame, pack_id: str) -> tuple[DataFrame, int]:
        """Verify every file in a new pack, then return its catalogue entries and their count."""
        stored = _with_checksums(self._packed().filter(F.col("pack") == pack_id))
        entries, metrics = materialize_with_metrics(
            _with_checksums(expected)
            .join(stored, _METADATA_COLUMNS, "left")
            .select(*_METADATA_COLUMNS, *_LOCATION_COLUMNS),
            files=F.count("*"),
            intact=F.count("pack"),
        )
        if metrics["intact"] < metrics["files"]:
            raise CorruptArchiveError(
                f"only {metrics['intact']} of {metrics['files']} files are intact"
            )
        return entries, metrics["files"]

    def restore(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Return archived files in an inclusive directory date range; ``None`` means unbounded.

        Only the month partitions in the range are read. A checksum mismatch raises an error.
        """
        entries = self._table(CATALOGUE)
        archived = self._packed()
        month, day = F.col("archive_month"), folder_date()
        in_range = F.lit(True)
        if start_date is not None:
            in_range &= (month >= start_date.isoformat()[:7]) & (day >= start_date)
        if end_date is not None:
            in_range &= (month <= end_date.isoformat()[:7]) & (day <= end_date)
        expected = entries.filter(in_range).select(
            "file_path", "pack", "content_sha256"
        )
        expected = broadcast_if_small(expected)
        if not expected.join(
            archived.filter(in_range), ["file_path", "pack"], "left_anti"
        ).isEmpty():
            raise CorruptArchiveError(
                f"{self.path} lacks files that its catalogue lists"
            )
        checksum_error = F.raise_error(
            F.concat(F.lit("damaged in the archive: "), "file_path")
        )
        is_intact = F.sha2("content", 256) == F.col("content_sha256")
        content = (
            F.when(is_intact, F.col("content"))
            .otherwise(checksum_error)
            .alias("content")
        )
        restored = archived.filter(in_range).join(expected, ["file_path", "pack"])
        return restored.select(*_FILE_KEY, content, month)

    def inventory(self) -> DataFrame:
        """Return one row per file with its storage tier and the size and checksum read from it."""
        archived = self.restore().withColumn("storage_tier", F.lit("archived"))
        retained = self.kept().withColumn("storage_tier", F.lit("kept"))
        files = _with_checksums(
            archived.unionByName(retained, allowMissingColumns=True)
        )
        return files.select(
            *_FILE_KEY, "storage_tier", "archive_month", "size_bytes", "content_sha256"
        )


def write_files(files: DataFrame, target_dir: str) -> int:
    """Write each ``content`` to its ``file_path`` under ``target_dir`` and return the file count.

    Existing files are never overwritten; one with different content raises an error. Tasks write
    through Arrow filesystems, so ``target_dir`` must be accessible from every executor.
    """
    target_dir = absolute_path(files.sparkSession, target_dir)

    def write_file(
        filesystem: fs.FileSystem, path: PurePosixPath, content: bytes
    ) -> None:
        if ".." in path.parts:
            raise ValueError(f"{path} would lie outside {target_dir}")
        if filesystem.get_file_info(str(path)).is_file:
            with filesystem.open_input_file(str(path)) as existing:
                if existing.read() != content:
                    raise FileExistsError(
                        f"{path} is there already, with other content"
                    )
            return
        # Write to a temp file first so a failed task leaves no partial file at the final path.
        temp_path = str(path.with_name(f".{uuid.uuid4().hex}"))
        filesystem.create_dir(str(path.parent))
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(content)
        filesystem.move(temp_path, str(path))

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(target_dir)
        for batch in batches:
            for file in batch.to_pylist():
                write_file(
                    filesystem,
                    PurePosixPath(f"{root}/{file['file_path']}"),
                    file["content"],
                )
            yield batch.select(["file_path"])

    return (
        files.select("file_path", "content")
        .mapInArrow(write_batches, "file_path string")
        .count()
    )


def raw_file_archive(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_TIME.date()
) -> DataFrame:
    """Archive the expired raw files and return an inventory of all archived and retained files."""
    archive = FileArchive(Warehouse.scratch(spark))
    archive.take_copy(read_table(spark, data_dir, "raw_files"))
    archive.pack(run_date)
    return archive.inventory()
