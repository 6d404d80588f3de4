"""Import standalone raw files written by other collectors, each containing one fetch.

``ImportedHistory`` consolidates files from any number of collectors into one raw history.
``import_raw_files`` instead records one collector's files as API responses for bronze ingestion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.operators.joins import broadcast_if_small, prepare_lookup_with_metrics
from coinstrata.operators.ordered import top_n_per_group
from coinstrata.plans.stages import StageTimer, StageResult
from coinstrata.runtime import as_table, materialize_with_metrics, empty_dataframe
from coinstrata.settings import BASE_CURRENCY
from coinstrata.sources import filesystem
from coinstrata.sources.dated import DatePartitionedDataset
from coinstrata.sources.listing import next_request_id, read_recorded_responses
from coinstrata.sources.pages import FETCH_KEY, HTTP_OK
from coinstrata.sources.raw_files import (
    format_from_path,
    list_files,
    summarize_files,
    explode_records,
    read_contents,
    typed_records,
)
from coinstrata.sources.tables import append_fetches, read_table, table_path
from coinstrata.sources.warehouse import TableSpec, Warehouse

IMPORT_REPORT = TableSpec(
    "import_report", "Every raw file that was offered, and what became of it"
)
FILE_PREFIX = "crypto_raw_"
IMPORTED_OUTCOME = "imported"

# File names end with the UTC fetch timestamp, e.g. listing_20250306_090004.json.
_TIMESTAMP_PATTERN = (
    r"((?!0000)\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\.(?:json|parquet)\z"
)
_FETCH_KEY = ["landing_root", "fetched_at"]
_FILE_SCHEMA = "landing_root string, fetched_at timestamp_ntz, file_path string"
_REPORT_SCHEMA = f"{_FILE_SCHEMA}, outcome string, records int, load string"


def _parse_fetch_time(path: Column) -> Column:
    timestamp_suffix = F.regexp_substr(path, F.lit(_TIMESTAMP_PATTERN))
    return F.regexp_replace(
        timestamp_suffix, _TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")


def _to_history_rows(records_df: DataFrame, load_id: str) -> DataFrame:
    enriched_df = records_df.select(
        *_FETCH_KEY,
        "file_path",
        format_from_path(F.col("file_path")).alias("storage_format"),
        F.col("fetched_at").cast("date").alias("snapshot_date"),
        F.lit(load_id).alias("load"),
        "item_index",
        "record",
    )
    return typed_records(enriched_df)


class ImportedHistory:
    """Date-partitioned store of imported records, from one source file per collector and fetch.

    An import writes its records before publishing the report. Only loads listed in the report are
    read, so retrying an interrupted import creates no duplicates. Source files are never modified.
    """

    def __init__(self, warehouse: Warehouse, file_prefix: str = FILE_PREFIX):
        self._warehouse = warehouse
        self._file_prefix = file_prefix
        spark = warehouse.spark
        path = warehouse.path("imported_history")
        schema = _to_history_rows(
            empty_dataframe(spark, f"{_FILE_SCHEMA}, item_index int, record string"), ""
        ).schema
        self._stored = DatePartitionedDataset(
            spark, path, schema, "snapshot_date", ("load",)
        )

    def report(self) -> DataFrame:
        """Return each file's ``outcome``: ``imported``, ``not_a_raw_file``, ``unreadable``,
        ``no_records``, ``other_copy_preferred`` or ``fetch_already_imported``."""
        if self._warehouse.has(IMPORT_REPORT):
            return self._warehouse.read(IMPORT_REPORT)
        return empty_dataframe(self._warehouse.spark, _REPORT_SCHEMA)

    def records(self) -> DataFrame:
        """Return all imported records as typed columns plus the full, uncleaned JSON ``record``."""
        committed_loads_df = broadcast_if_small(self.report().select("load").distinct())
        return (
            self._stored.read()
            .join(committed_loads_df, "load", "left_semi")
            .drop("load")
        )

    def add(self, files_df: DataFrame) -> StageResult:
        """Import one readable file per new fetch, preferring Parquet, then the last modified.

        ``files_df`` must have the schema returned by ``list_files``.
        """
        timer = StageTimer("import_history")
        load_id = filesystem.unique_token()
        path = F.col("file_path")
        file_name = F.substring_index(path, "/", -1)
        has_valid_name = (
            F.regexp_replace(file_name, _TIMESTAMP_PATTERN, "") == self._file_prefix
        )
        previous_report_df = self.report()
        imported_df = previous_report_df.filter(
            F.col("outcome") == IMPORTED_OUTCOME
        ).select(*_FETCH_KEY, path.alias("taken"))
        candidates_df = files_df.withColumn(
            "fetched_at", F.when(has_valid_name, _parse_fetch_time(path))
        )
        candidates_df = candidates_df.join(
            broadcast_if_small(imported_df), _FETCH_KEY, "left"
        )
        is_pending = F.col("fetched_at").isNotNull() & F.col("taken").isNull()

        contents_df = as_table(
            explode_records(read_contents(candidates_df.filter(is_pending)))
        )
        file_summary_df = summarize_files(contents_df)
        outcomes_df = self._judge(file_summary_df).withColumn("load", F.lit(load_id))
        selected_df, metrics = prepare_lookup_with_metrics(
            outcomes_df.filter(F.col("outcome") == IMPORTED_OUTCOME).select(
                path, "records"
            ),
            files=F.count("*"),
            records=F.sum("records"),
        )
        self._stored.write(
            _to_history_rows(
                contents_df.join(selected_df, "file_path", "left_semi"), load_id
            )
        )

        skip_reason = F.nvl2(
            "taken", F.lit("fetch_already_imported"), F.lit("not_a_raw_file")
        )
        skipped_df = candidates_df.filter(~is_pending).join(
            previous_report_df, "file_path", "left_anti"
        )
        skipped_df = skipped_df.select(*_FETCH_KEY, path, skip_reason.alias("outcome"))
        report_df = previous_report_df.join(
            file_summary_df, "file_path", "left_anti"
        ).unionByName(outcomes_df)
        self._warehouse.publish(
            IMPORT_REPORT, report_df.unionByName(skipped_df, allowMissingColumns=True)
        )
        record_count = metrics["records"] or 0
        return timer.succeeded(
            record_count, target=self._stored.path, files=metrics["files"]
        )

    @staticmethod
    def _judge(file_summary_df: DataFrame) -> DataFrame:
        path = F.col("file_path")
        record_count = F.col("records")
        preference_order = [
            F.desc(format_from_path(path) == "parquet"),
            F.desc("modified_at"),
            F.desc(path),
        ]
        preferred_df = top_n_per_group(
            file_summary_df.filter(record_count > 0), _FETCH_KEY, preference_order, 1
        )
        outcome = (
            F.when(F.col("list_position") == 1, IMPORTED_OUTCOME)
            .when(record_count.isNull(), "unreadable")
            .when(record_count == 0, "no_records")
            .otherwise("other_copy_preferred")
        )
        ranked_df = file_summary_df.join(
            preferred_df.select(path, "list_position"), "file_path", "left"
        )
        return ranked_df.select(
            *_FETCH_KEY, path, outcome.alias("outcome"), record_count
        )


def raw_file_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the preferred raw file for each fetch and return the imported records."""
    history = ImportedHistory(Warehouse.scratch(spark))
    history.add(read_table(spark, data_dir, "raw_files"))
    records_df = history.records()
    key_columns = [*_FETCH_KEY, "item_index"]
    return records_df.select(
        *key_columns, *records_df.drop(*key_columns, "snapshot_date", "record").columns
    )


def import_raw_files(
    spark: SparkSession, root: str, data_dir: str, vs_currency: str = BASE_CURRENCY
) -> StageResult:
    """Append the raw files under ``root`` to ``api_pages``, skipping fetches already recorded.

    Each file becomes the response of a single-page fetch. The JSON and Parquet files of a fetch
    count as two attempts at that page, so either is a fallback if the other is corrupt.
    """
    timer = StageTimer("import_files")
    files_df = (
        list_files(spark, root)
        .withColumn("fetched_at", _parse_fetch_time(F.col("file_path")))
        .withColumn("vs_currency", F.lit(vs_currency))
        .filter(F.col("fetched_at").isNotNull())
    )
    existing_fetches_df = (
        read_recorded_responses(spark, data_dir).select(*FETCH_KEY).distinct()
    )
    responses_df = read_contents(
        files_df.join(existing_fetches_df, FETCH_KEY, "left_anti")
    ).select(
        (F.monotonically_increasing_id() + next_request_id(spark, data_dir)).alias(
            "request_id"
        ),
        *FETCH_KEY,
        F.lit(1).alias("page"),
        F.coalesce(F.array_size("records"), F.lit(0)).alias("per_page"),
        F.col("modified_at").alias("received_at"),
        F.lit(HTTP_OK).alias("http_status"),
        F.concat(F.lit("["), F.array_join("records", ","), F.lit("]")).alias("body"),
    )
    responses_df, metrics = materialize_with_metrics(responses_df, files=F.count("*"))
    target_path = table_path(data_dir, "api_pages")
    append_fetches(responses_df, target_path)
    return timer.succeeded(metrics["files"], source=root, target=target_path)
