"""Read standalone raw snapshot files in Parquet, JSON Lines or JSON array format."""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from coinstrata.functions.json_text import parse_json_as
from coinstrata.functions.numbers import parse_number
from coinstrata.runtime import materialize_with_metrics
from coinstrata.schemas import NUMERIC_TEXT_COLUMNS, RECORD_ATTRIBUTES, ddl
from coinstrata.sources import filesystem
from coinstrata.sources.dated import FORMAT_OPTIONS
from coinstrata.sources.pages import with_history_types
from coinstrata.sources.sent_records import split_records

RAW_FORMATS = ("json", "parquet")

# Record attributes with numeric fields typed as double and ``roi`` flattened to ``roi_times``.
TYPED_ATTRIBUTES = {
    name: "double" if name in NUMERIC_TEXT_COLUMNS else data_type
    for name, data_type in RECORD_ATTRIBUTES.items()
    if name != "roi"
} | {"roi_times": "double"}

_DATE_FOLDER_PATTERN = r"(?:\A|/)((?!0000)\d{4}-\d\d-\d\d)/[^/]+\z"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class SnapshotNotFoundError(FileNotFoundError):
    """Raised when there is no raw snapshot to read."""


def format_from_path(path: Column) -> Column:
    """Return ``json`` or ``parquet`` from the case-sensitive file extension, otherwise null."""
    return F.coalesce(*(F.when(path.endswith(f".{fmt}"), fmt) for fmt in RAW_FORMATS))


def folder_date() -> Column:
    """Parse the parent directory name of ``file_path`` as a date; null if it is not one."""
    return F.regexp_extract("file_path", _DATE_FOLDER_PATTERN, 1).try_cast("date")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List files under ``root`` recursively, with the ``landed_files`` columns plus ``content``.
    File content is read only if a query references it."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    return files_df.select(
        F.col("path").alias("file_path"),
        F.lit(root).alias("landing_root"),
        F.col("length").alias("size_bytes"),
        F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias("modified_at"),
        "content",
    )


def read_contents(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with a ``records`` array of JSON strings, null for malformed files.

    Each file is parsed independently, so one file's types never affect another's values.
    """
    return split_records(files_df, "content", format_from_path(F.col("file_path")))


def explode_records(files_df: DataFrame) -> DataFrame:
    """Explode to one row per ``record`` with its ``item_index``; ``records`` becomes the count.

    Malformed and empty files keep one row with a null record. Store the data in this form:
    Spark reads thousands of Parquet rows per batch, and that many whole files do not fit in memory.
    """
    file_columns = files_df.drop("records").columns
    items = F.col("records").alias("items")
    return (
        files_df.select(*file_columns, F.array_size("records").alias("records"), items)
        .select(
            *file_columns, "records", F.posexplode_outer("items").alias("at", "record")
        )
        .select(
            *file_columns, "records", (F.col("at") + 1).alias("item_index"), "record"
        )
    )


def summarize_files(records_df: DataFrame) -> DataFrame:
    """Reduce the output of ``explode_records`` to one row per file with its ``records`` count."""
    item_index = F.col("item_index")
    return records_df.filter(item_index.isNull() | (item_index == 1)).drop(
        "item_index", "record"
    )


def typed_records(records_df: DataFrame) -> DataFrame:
    """Parse the output of ``explode_records`` into ``TYPED_ATTRIBUTES`` columns, keeping
    ``item_index`` and ``record``. Missing attributes and unparseable numbers become null.
    """
    record = F.col("record")
    file_columns = records_df.drop("records", "item_index", "record").columns
    parsed_record = parse_json_as(
        record, ddl(dict.fromkeys(TYPED_ATTRIBUTES, "string"))
    )
    string_columns = {name: F.col("texts")[name] for name in TYPED_ATTRIBUTES}
    string_columns["roi_times"] = F.col("times")
    typed_columns = (
        (column if TYPED_ATTRIBUTES[name] == "string" else parse_number(column)).alias(
            name
        )
        for name, column in string_columns.items()
    )
    return (
        records_df.filter(F.col("item_index").isNotNull())
        .withColumns(
            {"texts": parsed_record, "times": F.get_json_object(record, "$.roi.times")}
        )
        .select(*file_columns, "item_index", *typed_columns, record)
    )


def select_latest_files(files_df: DataFrame) -> DataFrame:
    """Select the latest Parquet file per ``landing_root``, falling back to the latest JSON file.

    Ties are broken by the greatest path. A root with neither format gets a row of nulls.
    """
    storage_format = format_from_path(F.col("file_path"))
    candidate = F.struct(
        (storage_format == "parquet").alias("is_parquet"),
        "modified_at",
        "file_path",
        storage_format.alias("storage_format"),
        "size_bytes",
    )
    metadata_columns = ("file_path", "storage_format", "modified_at", "size_bytes")
    return (
        files_df.groupBy("landing_root")
        .agg(F.max(F.when(storage_format.isNotNull(), candidate)).alias("chosen"))
        .select("landing_root", *(f"chosen.{name}" for name in metadata_columns))
    )


def find_latest_file(spark: SparkSession, root: str) -> str:
    """Return the path of the raw file under ``root`` that the silver layer should read next."""
    latest_file = (
        filesystem.exists(spark, root)
        and select_latest_files(list_files(spark, root)).first()
    )
    if not latest_file or latest_file.file_path is None:
        raise SnapshotNotFoundError(f"no Parquet or JSON file below {root}")
    return latest_file.file_path


def read_raw(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a raw file or directory based on its extension, which must be ``.parquet`` or ``.json``.

    A JSON file contains JSON Lines or a single array, and malformed JSON fails the read.
    If ``schema`` is omitted, it is inferred in an extra pass: missing attributes are not added,
    unknown ones are kept, and known ones are cast to the raw history types.
    """
    path = str(path).rstrip("/")
    if path.endswith(".parquet"):
        return spark.read.load(path, "parquet", schema)
    if not path.endswith(".json"):
        raise ValueError(f"raw files end in .json or .parquet, unlike {path}")

    options = {"mode": "FAILFAST", **FORMAT_OPTIONS["json"]}
    paths_by_layout = _group_files_by_layout(spark, path)
    if len(paths_by_layout) > 1:
        options["basePath"] = path

    def read_by_layout(read_schema: str | StructType | None) -> list[DataFrame]:
        return [
            spark.read.load(paths, "json", read_schema, multiLine=is_array, **options)
            for is_array, paths in paths_by_layout.items()
        ]

    if schema is not None:
        return reduce(DataFrame.unionByName, read_by_layout(schema))
    field_types: dict[str, DataType] = {}
    for field in (
        field for layout_df in read_by_layout(None) for field in layout_df.schema
    ):
        has_type_conflict = (
            field_types.get(field.name, field.dataType) != field.dataType
        )
        read_as_string = has_type_conflict or field.name in RECORD_ATTRIBUTES
        field_types[field.name] = StringType() if read_as_string else field.dataType
    inferred_schema = StructType([StructField(*field) for field in field_types.items()])
    return with_history_types(
        reduce(DataFrame.unionByName, read_by_layout(inferred_schema))
    )


def _group_files_by_layout(spark: SparkSession, path: str) -> dict[bool, list[str]]:
    """Group the paths to read by layout: JSON array (``True``) or JSON Lines (``False``).

    The layout is detected from the start of each file. Files are listed individually only when
    the directory mixes both layouts.
    """
    layouts = F.collect_set("array")
    is_unknown = F.col("array").isNull()
    unknown_paths = F.collect_list(F.when(is_unknown, F.col("file_path")))
    files_df, metrics = materialize_with_metrics(
        _detect_layout_by_first_value(spark, path),
        layouts=layouts,
        unclear=unknown_paths,
    )
    if metrics["unclear"]:
        fallback_df = _detect_layout_by_first_character(
            spark, _to_glob_patterns(metrics["unclear"])
        )
        files_df, metrics = materialize_with_metrics(
            files_df.filter(~is_unknown).unionByName(fallback_df), layouts=layouts
        )
    if len(metrics["layouts"]) < 2:
        return {any(metrics["layouts"]): [path]}
    layout_groups = files_df.groupBy("array").agg(F.collect_list("file_path")).collect()
    return {is_array: _to_glob_patterns(uris) for is_array, uris in layout_groups}


def _detect_layout_by_first_value(spark: SparkSession, path: str) -> DataFrame:
    """Flag whether each non-blank file contains an ``array``, based on its first JSON value.

    Spark stops reading after that value. The flag is null if the value is neither an object nor a
    non-empty array, or if it is malformed, has duplicate keys or exceeds the variant size limit.
    """
    first_values_df = spark.read.load(
        path, "json", multiLine=True, singleVariantColumn="value"
    )
    is_object = F.col("value").try_cast("map<string, variant>").isNotNull()
    is_array = F.try_variant_get("value", "$[0]", "variant").isNotNull()
    array_flag = F.when(is_object, False).when(is_array, True)
    return first_values_df.select("_metadata.file_path", array_flag.alias("array"))


def _detect_layout_by_first_character(
    spark: SparkSession, paths: list[str]
) -> DataFrame:
    """Fallback for ``_detect_layout_by_first_value``: handles any text but scans line by line."""
    first_char = F.regexp_substr("value", F.lit(r"[^\s\uFEFF]")).alias("opening")
    lines_df = spark.read.text(paths).filter("_metadata.file_block_start = 0")
    line_order = F.monotonically_increasing_id().alias("at")
    lines_df = lines_df.select("_metadata.file_path", first_char, line_order).dropna()
    return lines_df.groupBy("file_path").agg(
        (F.min_by("opening", "at") == "[").alias("array")
    )


def _to_glob_patterns(uris: list[str]) -> list[str]:
    """Convert file URIs to escaped glob patterns that match only those files."""
    return [_GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri)) for uri in uris]
