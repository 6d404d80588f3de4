"""Publish Parquet tables under stable names using the write-audit-publish pattern.

Each version is written to a new numbered directory. Its commit marker is written and the catalog
updated only after key validation passes. A failed check or a crash therefore leaves the previous
version active, and in-flight readers keep their files. Multi-table commits are atomic: the
per-table markers take effect only once a shared group marker exists.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coinstrata.runtime import empty_dataframe, create_scratch_folder, run_concurrently
from coinstrata.sources import filesystem
from coinstrata.sources.filesystem import ManagedFolder, unique_token

_PUBLISHED_MARKER = "_PUBLISHED"
_GROUP_MARKERS_FOLDER = "_published_together"

# A run that publishes repeatedly, such as a stream, retains this many of its own versions per
# table. Versions from other runs are never deleted.
MAX_RETAINED_VERSIONS = 5


class KeyViolationError(ValueError):
    """Raised when null or duplicate keys prevent a table from being published."""


@dataclass(frozen=True)
class TableSpec:
    """Metadata for a warehouse table."""

    name: str
    description: str
    key: str | None = None
    partition_by: tuple[str, ...] = ()
    column_notes: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class _StagedVersion:
    """A table version that has been written and validated but not yet published."""

    table: TableSpec
    folder: ManagedFolder
    rows: DataFrame
    count: int


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """A directory of versioned tables, exposed to SQL users through catalog views.

    The directory is the source of truth, so a later session can resume without a metastore.
    Without a ``database``, views are temporary and private to this instance. Each table supports
    one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = filesystem.absolute_path(spark, str(root)).rstrip("/")
        self._database = database
        self._temporary_prefix = f"coinstrata_{unique_token()}_"
        self._opened: dict[str, tuple[str, DataFrame]] = {}
        self._exposed: dict[str, str] = {}
        self._published: dict[str, list[ManagedFolder]] = {}
        if database:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} "
                f"LOCATION {_quote_string(self.path('catalog'))}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage for a single job."""
        return cls(spark, create_scratch_folder(spark))

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join((self.root, *parts))

    def sql_name(self, table: TableSpec) -> str:
        """Return the quoted SQL identifier of a table or view."""
        if self._database:
            return (
                f"{_quote_identifier(self._database)}.{_quote_identifier(table.name)}"
            )
        return _quote_identifier(self._temporary_prefix + table.name)

    def location(self, table: TableSpec) -> str | None:
        """Return the directory of the current version, or ``None`` if none is published."""
        marker_paths = filesystem.find(
            self.spark, self.path(table.name, "v*", f"{_PUBLISHED_MARKER}*")
        )
        for version_path, _, marker_name in (
            path.rpartition("/") for path in reversed(marker_paths)
        ):
            if marker_name == _PUBLISHED_MARKER or filesystem.exists(
                self.spark, self.path(_GROUP_MARKERS_FOLDER, marker_name)
            ):
                return version_path
        return None

    def has(self, table: TableSpec) -> bool:
        """Return whether the table has a published version."""
        return self.location(table) is not None

    def _required_location(self, table: TableSpec) -> str:
        location = self.location(table)
        if location is None:
            raise FileNotFoundError(
                f"{table.name} has not been published in {self.root}"
            )
        return location

    def read(self, table: TableSpec) -> DataFrame:
        """Read the current version of a table."""
        location = self._required_location(table)
        if self._opened.get(table.name, (None,))[0] != _get_version(location):
            self._opened[table.name] = _get_version(location), self.spark.read.parquet(
                location
            )
        return self._opened[table.name][1]

    def publish(self, table: TableSpec, df: DataFrame) -> int:
        """Replace a table with ``df`` and return the number of rows written.

        Raises ``KeyViolationError`` on null or duplicate keys, leaving the previous version active.
        """
        return self.publish_together((table, df))[0]

    def publish_together(self, *replacements: tuple[TableSpec, DataFrame]) -> list[int]:
        """Like ``publish``, but no table is replaced until all are written and validated."""
        folders = {table.name: self._new_folder(table) for table, _ in replacements}
        try:
            staged_versions = run_concurrently(
                self.spark,
                lambda replacement: self._draft(
                    *replacement, folders[replacement[0].name]
                ),
                replacements,
            )
        except Exception:
            for folder in folders.values():
                folder.remove()
            raise

        is_multi_table = len(staged_versions) > 1
        marker_name = (
            f"{_PUBLISHED_MARKER}_{unique_token()}"
            if is_multi_table
            else _PUBLISHED_MARKER
        )
        for folder in folders.values():
            filesystem.touch(self.spark, f"{folder.location}/{marker_name}")
        if is_multi_table:
            filesystem.touch(self.spark, self.path(_GROUP_MARKERS_FOLDER, marker_name))
        for staged in staged_versions:
            self._switch_to(staged)
        return [staged.count for staged in staged_versions]

    def _new_folder(self, table: TableSpec) -> ManagedFolder:
        current_location = self.location(table)
        next_version = (
            int(_get_version(current_location)[1:].partition("-")[0]) + 1
            if current_location
            else 1
        )
        return ManagedFolder(
            self.spark, self.path(table.name, f"v{next_version:010d}-")
        )

    def _draft(
        self, table: TableSpec, df: DataFrame, folder: ManagedFolder
    ) -> _StagedVersion:
        write_metrics = Observation()
        writer = df.observe(write_metrics, F.count("*").alias("rows")).write
        writer.partitionBy(*table.partition_by).parquet(folder.location, mode="append")
        staged_df = self.spark.read.schema(df.schema).parquet(folder.location)
        row_count = (
            _count_and_validate_key(table, staged_df)
            if table.key
            else write_metrics.get["rows"]
        )
        if not row_count and table.partition_by:
            # No partitions were written, but readers need at least one file to infer the schema.
            empty_dataframe(self.spark, df.schema).write.parquet(
                folder.location, mode="append"
            )
        return _StagedVersion(table, folder, staged_df, row_count)

    def _switch_to(self, staged: _StagedVersion) -> None:
        table_name = staged.table.name
        location = staged.folder.location
        self._opened[table_name] = _get_version(location), staged.rows
        self.expose(staged.table, location, staged.rows.columns)

        retained_versions = self._published.setdefault(table_name, [])
        retained_versions.append(staged.folder)
        if len(retained_versions) > MAX_RETAINED_VERSIONS:
            retained_versions.pop(0).remove()

    def attach(self, table: TableSpec) -> None:
        """Point a table's view at its current version, regardless of which session published it."""
        location = self._required_location(table)
        if self._exposed.get(table.name) != _get_version(location):
            self.expose(table, location, self.read(table).columns)

    def expose(
        self, table: TableSpec, location: str, columns: Sequence[str] = ()
    ) -> None:
        """Point a table's view at the Parquet data in ``location``."""
        self.define_view(
            table, f"SELECT * FROM parquet.{_quote_identifier(location)}", columns
        )
        self._exposed[table.name] = _get_version(location)

    def define_view(
        self, view: TableSpec, query: str, columns: Sequence[str] = ()
    ) -> None:
        """Create or replace a view and its comments in one statement. Pass ``columns`` if known."""
        column_list = ""
        if comments := view.column_notes:
            column_definitions = [
                _quote_identifier(name)
                + (
                    f" COMMENT {_quote_string(comments[name])}"
                    if name in comments
                    else ""
                )
                for name in columns or self.spark.sql(query).columns
            ]
            column_list = f"({', '.join(column_definitions)})"
        view_type = "VIEW" if self._database else "TEMPORARY VIEW"
        self.spark.sql(
            f"CREATE OR REPLACE {view_type} {self.sql_name(view)} {column_list} "
            f"COMMENT {_quote_string(view.description)} AS {query}"
        )

    def read_view(self, view: TableSpec) -> DataFrame:
        """Read a table or view through the catalog, as SQL users currently see it."""
        return self.spark.table(self.sql_name(view))


def _get_version(location: str) -> str:
    return location.rpartition("/")[2]


def _count_and_validate_key(table: TableSpec, staged_df: DataFrame) -> int:
    """Count the staged rows and validate that the key is unique and non-null in a single pass."""
    key = F.col(table.key)
    is_duplicate = key.isNotNull() & (F.col("count") > 1)
    key_stats = (
        staged_df.groupBy(key)
        .count()
        .agg(
            F.sum("count").alias("rows"),
            F.sum(F.when(key.isNull(), F.col("count"))).alias("nulls"),
            F.count_if(is_duplicate).alias("repeated"),
            F.min(F.when(is_duplicate, key)).alias("example"),
        )
        .first()
    )
    if key_stats.nulls or key_stats.repeated:
        example = f", such as {key_stats.example!r}" if key_stats.repeated else ""
        raise KeyViolationError(
            f"{table.name} was not published: {table.key} is null in {key_stats.nulls or 0} rows "
            f"and repeats for {key_stats.repeated} values{example}"
        )
    return key_stats.rows or 0
