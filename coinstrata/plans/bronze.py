"""Bronze: every complete fetch of the listing, stored as an immutable snapshot.

    bronze/<format>/snapshot_date=2025-03-06/snapshot=20250306_090004_000000_usd_r5/part-*
    bronze/manifest/part-*

The Parquet copy has a column for each attribute. The JSON copy has one object per line, whose
``record`` is the raw element from the source.

A copy counts as landed once the manifest lists it. Landed copies are never overwritten: a fetch
with a late-arriving response is landed again as a new *revision* in its own partition. A copy left
partially written by a crash is replaced by the next run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.functions.json_text import json_type, parse_json_as, tag_strings
from coinstrata.functions.times import time_literal, time_stamp
from coinstrata.operators.joins import broadcast_if_small, prepare_lookup_with_metrics
from coinstrata.operators.ordered import top_n_per_group
from coinstrata.plans.stages import StageTimer, StageResult
from coinstrata.runtime import materialize, run_concurrently
from coinstrata.schemas import ddl
from coinstrata.settings import BASE_CURRENCY
from coinstrata.sources import pages
from coinstrata.sources.dated import FORMAT_OPTIONS, DatePartitionedDataset
from coinstrata.sources.pages import FETCH_KEY, RECORD_ORIGIN
from coinstrata.sources.raw_files import SnapshotNotFoundError
from coinstrata.sources.sent_records import split_records
from coinstrata.sources.tables import read_if_present, read_table
from coinstrata.sources.warehouse import Warehouse

FORMAT_CHOICES = {
    "json": ("json",),
    "parquet": ("parquet",),
    "both": ("parquet", "json"),
}

_RECORDS_PER_SHARD = 5000

_PARTITION_COLUMNS = {"snapshot_date": "date", "snapshot": "string"}
_COPY_SCHEMAS = {
    "parquet": ddl({**pages.LANDED_RECORD_COLUMNS, **_PARTITION_COLUMNS}),
    "json": ddl({**RECORD_ORIGIN, "record": "string", **_PARTITION_COLUMNS}),
}
_MANIFEST_SCHEMA = (
    "fetched_at timestamp_ntz, vs_currency string, storage_format string, snapshot_date date, "
    "snapshot_stamp string, records_count bigint, is_primary boolean, size_kb double, "
    "revision bigint, path string"
)
_REVISION_KEY = [*FETCH_KEY, "revision"]


def _resolve_formats(choice: str) -> tuple[str, ...]:
    if choice not in FORMAT_CHOICES:
        raise ValueError(
            f"the storage format is one of {list(FORMAT_CHOICES)}, not {choice!r}"
        )
    return FORMAT_CHOICES[choice]


def _with_partition_columns(rows: DataFrame) -> DataFrame:
    fetched_at = F.col("fetched_at")
    currency = F.col("vs_currency")
    microseconds = F.rpad(F.substring(fetched_at.cast("string"), 21, 6), 6, "0")
    safe_currency = F.when(currency.rlike(r"\A[a-z0-9]{1,20}\z"), currency).otherwise(
        F.md5(currency)
    )
    revision = F.concat(F.lit("r"), "revision")
    snapshot_name = F.concat_ws(
        "_", time_stamp(fetched_at), microseconds, safe_currency, revision
    )
    return rows.withColumns(
        {"snapshot_date": fetched_at.cast("date"), "snapshot": snapshot_name}
    )


def snapshot_from_path(path: str) -> Column:
    """Extract the ``snapshot`` partition value from the column named by ``path``."""
    return F.substring_index(path, "=", -1).alias("snapshot")


class BronzeStore:
    """Reads and writes a warehouse's bronze snapshots and their manifest."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._manifest_path = warehouse.path("bronze", "manifest")

    def copies(self, storage_format: str = "parquet") -> DatePartitionedDataset:
        """Return the dataset of all snapshots in one format, including earlier revisions."""
        path = self._warehouse.path("bronze", storage_format)
        schema = _COPY_SCHEMAS[storage_format]
        return DatePartitionedDataset(
            self._spark, path, schema, "snapshot_date", ("snapshot",), storage_format
        )

    def entries(self) -> DataFrame:
        """Return one row per landed copy. ``path`` is relative to the warehouse, which may move."""
        return read_if_present(self._spark, self._manifest_path, _MANIFEST_SCHEMA)

    def manifest(self) -> DataFrame:
        """Return the ``entries`` for each fetch's latest revision in each format."""
        latest = top_n_per_group(
            self.entries(), [*FETCH_KEY, "storage_format"], [F.desc("revision")], 1
        )
        return latest.drop("list_position")

    def _with_missing_formats(
        self, fetches: DataFrame, formats: Sequence[str]
    ) -> DataFrame:
        """Return the fetch revisions that are missing a copy, with their missing ``formats``."""
        landed_formats = F.collect_set("storage_format").alias("has")
        landed = self.entries().groupBy(*_REVISION_KEY).agg(landed_formats)
        missing_formats = F.array_except(
            F.lit(list(formats)), F.coalesce("has", F.array())
        )
        joined = fetches.join(landed, _REVISION_KEY, "left").withColumn(
            "formats", missing_formats
        )
        return joined.filter(F.size("formats") > 0).drop("has")

    def not_landed(
        self, responses: DataFrame, storage_format: str = "both"
    ) -> DataFrame:
        """Filter responses to fetches with a missing copy or new revision, without parsing them."""
        fetches = responses.groupBy(*FETCH_KEY).agg(F.count("*").alias("revision"))
        pending = self._with_missing_formats(fetches, _resolve_formats(storage_format))
        return responses.join(broadcast_if_small(pending), FETCH_KEY, "left_semi")

    def land(self, responses: DataFrame, storage_format: str = "both") -> DataFrame:
        """Land every complete, non-empty fetch that is not yet landed, using one job per format.

        ``responses`` must contain every response received so far for its fetches. Returns one row
        per fetch, as produced by ``summarize_fetches``.
        """
        formats = _resolve_formats(storage_format)
        selected = materialize(pages.select_responses(responses))
        fetches = pages.summarize_fetches(selected)
        is_missing = {fmt: F.array_contains("formats", fmt) for fmt in formats}
        pending, dates = prepare_lookup_with_metrics(
            _with_partition_columns(
                self._with_missing_formats(fetches.filter("landable"), formats)
            ),
            **{
                fmt: F.collect_set(F.when(is_missing[fmt], F.col("snapshot_date")))
                for fmt in is_missing
            },
        )
        if formats := [fmt for fmt in formats if dates[fmt]]:
            sharded = _repartition_responses(
                responses, selected.join(pending, FETCH_KEY)
            )
            if len(formats) > 1:
                # Otherwise each format's job would scan all bodies and shuffle the selected ones.
                sharded = materialize(sharded)
            run_concurrently(
                self._spark,
                lambda fmt: self._write(fmt, sharded.filter(is_missing[fmt])),
                formats,
            )
            file_stats = (_measure(self.copies(fmt), dates[fmt]) for fmt in formats)
            entries = _build_manifest_entries(
                pending, reduce(DataFrame.unionByName, file_stats)
            )
            entries.write.parquet(self._manifest_path, mode="append")
        return fetches

    def _write(self, storage_format: str, responses: DataFrame) -> None:
        dataset = self.copies(storage_format)
        if storage_format == "parquet":
            dataset.write(
                pages.records_to_land(responses, *_PARTITION_COLUMNS), regroup=False
            )
        else:
            replace(dataset, storage_format="text").write(
                _to_json_lines(responses), regroup=False
            )

    def sent_records(self) -> DataFrame:
        """Return each raw ``record`` in the latest JSON copies, with its lineage columns."""
        landed = (
            self.manifest()
            .filter(~F.col("is_primary"))
            .select(snapshot_from_path("path"))
        )
        landed = broadcast_if_small(landed)
        records = self.copies("json").read().join(landed, "snapshot", "left_semi")
        return records.select(*RECORD_ORIGIN, "record")

    def newest(
        self, vs_currency: str = BASE_CURRENCY, not_after: datetime | None = None
    ) -> tuple[DataFrame, str]:
        """Return the raw rows and path of the latest snapshot, optionally as of ``not_after``.

        As with standalone raw files, JSON is read only if no snapshot has a Parquet copy.
        """
        entries = self.entries().filter(F.col("vs_currency") == vs_currency)
        if not_after is not None:
            entries = entries.filter(F.col("fetched_at") <= time_literal(not_after))
        entry = entries.orderBy(
            *map(F.desc, ("is_primary", "fetched_at", "revision"))
        ).first()
        if entry is None:
            raise SnapshotNotFoundError(
                f"no {vs_currency} snapshot has landed in {self._warehouse.root}"
            )
        snapshot_path = self._warehouse.path(entry.path)
        records = self.copies(entry.storage_format).read_folders([snapshot_path])
        records = records if entry.is_primary else pages.unpack_records(records)
        return pages.with_history_types(records), snapshot_path


def _repartition_responses(responses: DataFrame, selected: DataFrame) -> DataFrame:
    """Repartition the ``selected`` responses before their bodies are exploded into records.

    A snapshot with few ``records`` is written as one file; a large one is sharded across tasks.
    """
    shard = F.pmod(
        F.xxhash64("request_id"), F.ceil(F.col("records") / _RECORDS_PER_SHARD)
    )
    sharded = pages.join_full_responses(
        responses, selected, shard.alias("shard"), "formats", *_PARTITION_COLUMNS
    )
    return sharded.hint("rebalance", *FETCH_KEY, "shard")


def _to_json_lines(responses: DataFrame) -> DataFrame:
    """Build the JSON lines manually, as Spark's writer would store records as escaped strings."""
    split = split_records(responses, "body", F.lit("json"))
    records = split.select("*", F.posexplode("records").alias("at", "record"))
    origin_json = F.to_json(F.struct(*RECORD_ORIGIN), FORMAT_OPTIONS["json"])
    line = F.concat(
        F.rtrim(origin_json, F.lit("}")), F.lit(',"record":'), "record", F.lit("}")
    )
    return records.withColumn("item_index", F.col("at") + 1).select(
        line.alias("line"), *_PARTITION_COLUMNS
    )


def _measure(dataset: DatePartitionedDataset, dates: list[date]) -> DataFrame:
    """Return one row per file, with its size and the number of records actually read back."""
    files = dataset.read(dates).groupBy(
        "snapshot", "_metadata.file_path", "_metadata.file_size"
    )
    return files.count().withColumn("storage_format", F.lit(dataset.storage_format))


def _build_manifest_entries(pending: DataFrame, files: DataFrame) -> DataFrame:
    """Aggregate file statistics into manifest entries for the ``pending`` copies."""
    path_template = "bronze/%s/snapshot_date=%s/snapshot=%s"
    snapshot_date = F.col("snapshot_date").cast("string")
    path = F.format_string(path_template, "storage_format", snapshot_date, "snapshot")
    return (
        files.join(pending, "snapshot")
        .filter(F.array_contains("formats", F.col("storage_format")))
        .groupBy(*_REVISION_KEY, "storage_format", "snapshot_date", path.alias("path"))
        .agg(
            time_stamp(F.col("fetched_at")).alias("snapshot_stamp"),
            F.sum("count").alias("records_count"),
            (F.col("storage_format") == "parquet").alias("is_primary"),
            F.round(F.sum("file_size") / 1024, 2).alias("size_kb"),
        )
    )


def ingest(
    warehouse: Warehouse, responses: DataFrame, storage_format: str = "both"
) -> StageResult:
    """Run only the bronze stage and report the record count of the fetches it lands."""
    timer = StageTimer("bronze")
    store = BronzeStore(warehouse)
    landable = F.col("landable")
    fetches = store.land(store.not_landed(responses, storage_format), storage_format)
    record_count, landed, skipped = fetches.agg(
        F.sum(F.when(landable, F.col("records"))),
        F.count_if(landable),
        F.count_if(~landable),
    ).first()
    return timer.succeeded(
        record_count or 0,
        target=warehouse.path("bronze"),
        snapshots=landed,
        passed_over=skipped,
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every complete fetch as JSON and Parquet, and list the copies with counts and sizes."""
    store = BronzeStore(Warehouse.scratch(spark))
    store.land(read_table(spark, data_dir, "api_pages"))
    return store.entries().drop("revision", "path")


def raw_json_as_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the source records as raw JSON, then read them back with attribute counts by type."""
    store = BronzeStore(Warehouse.scratch(spark))
    store.land(read_table(spark, data_dir, "api_pages"), "json")
    record = F.col("record")
    values = F.map_values(parse_json_as(tag_strings(record), "map<string, string>"))

    def count_attributes(*types: str) -> Column:
        return F.size(F.filter("types", lambda type_name: type_name.isin(*types)))

    return (
        store.sent_records()
        .withColumn("types", F.transform(values, json_type))
        .select(
            "request_id",
            "item_index",
            *FETCH_KEY,
            parse_json_as(record, "id string")["id"].alias("id"),
            record.alias("record_json"),
            F.size("types").alias("attributes"),
            count_attributes("number").alias("number_attributes"),
            count_attributes("null").alias("null_attributes"),
            count_attributes("object", "array").alias("nested_attributes"),
        )
    )
