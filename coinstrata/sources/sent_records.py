"""Split an API response or a small raw file into single-line JSON records.

Spark's JSON functions round numbers and cannot deduplicate keys at arbitrary depth, and its Parquet
reader needs one schema for all files. Splitting therefore runs in Python, and all downstream steps
process the lines with built-in Spark functions.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task buffers about this many bytes each of input and output, plus the rest of the last file.
BATCH_BYTES = 4 * 1024**2

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Convert in small batches, since rows use far more memory as Python objects than in Arrow.
_CONVERSION_BATCH_ROWS = 1000

_WHITESPACE = " \t\r\n"
_SEPARATOR = re.compile(r"[ \t\r\n]*+(?:,[ \t\r\n]*+(?=\{)|\Z)")
_LINE_BREAK = re.compile(r"[\r\n][ \t\r\n]*")


class _RawNumber(str):
    """A JSON number preserved as its source text."""


def _serialize_json(value: object) -> str:
    match value:
        case dict():
            return f"{{{','.join(f'{_serialize_json(key)}:{_serialize_json(item)}' for key, item in value.items())}}}"
        case list() | tuple():
            return f"[{','.join(map(_serialize_json, value))}]"
        case _RawNumber() | Decimal():
            return str(value)
        case float() if not math.isfinite(value):
            return "null" if math.isnan(value) else f'"{value}"'
    return json.dumps(value, ensure_ascii=False, default=str)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _iter_json_objects(text: str) -> Iterator[str]:
    """Yield comma-separated JSON objects, re-serializing only those with duplicate keys."""
    duplicate_key_flags = []

    def to_dict(pairs: list) -> dict:
        if len(attributes := dict(pairs)) < len(pairs):
            duplicate_key_flags.append(True)
        return attributes

    decoder = json.JSONDecoder(
        object_pairs_hook=to_dict,
        parse_float=_RawNumber,
        parse_int=_RawNumber,
        parse_constant=_reject_constant,
    )
    text, start = text.strip(_WHITESPACE), 0
    while start < len(text):
        duplicate_key_flags.clear()
        value, end = decoder.raw_decode(text, start)
        if not isinstance(value, dict) or not (
            separator := _SEPARATOR.match(text, end)
        ):
            raise ValueError("not a list of JSON objects")
        line = (
            _serialize_json(value)
            if duplicate_key_flags
            else _LINE_BREAK.sub("", text[start:end])
        )
        # Escape lone surrogates, which cannot be encoded as UTF-8.
        yield line.encode(errors="backslashreplace").decode()
        start = separator.end()


def _split_json(data: bytes) -> list[str]:
    text = data.decode().strip(_WHITESPACE)
    if text.startswith("[") and text.endswith("]"):
        return list(_iter_json_objects(text[1:-1]))
    parsed_lines = (
        _iter_json_objects(line) for line in text.split("\n") if line.strip(_WHITESPACE)
    )
    return [record for (record,) in parsed_lines]


def _split_parquet(data: bytes) -> list[str]:
    table = pq.ParquetFile(pa.BufferReader(data)).read(use_threads=False)
    return [
        _serialize_json(row)
        for batch in table.to_batches(_CONVERSION_BATCH_ROWS)
        for row in batch.to_pylist()
    ]


def _split_content(data: bytes, storage_format: str) -> list[str] | None:
    try:
        return _split_json(data) if storage_format == "json" else _split_parquet(data)
    except (ValueError, OverflowError, RecursionError, OSError, pa.ArrowException):
        return None


def _split_batch(
    batch: pa.RecordBatch, content_column: str
) -> Iterator[pa.RecordBatch]:
    """Split one file at a time, yielding a batch whenever the records reach ``BATCH_BYTES``.

    The threshold applies to output size, since a small Parquet file can expand into many records.
    """
    buffered_records, buffered_bytes = [], 0
    for end, (data, storage_format) in enumerate(
        zip(batch[content_column], batch["_format"]), 1
    ):
        records = pa.array(
            [_split_content(data.as_py(), storage_format.as_py())],
            pa.list_(pa.string()),
        )
        buffered_records.append(records)
        buffered_bytes += records.nbytes
        if buffered_bytes >= BATCH_BYTES or end == len(batch):
            output_batch = batch[end - len(buffered_records) : end].append_column(
                "records", pa.concat_arrays(buffered_records)
            )
            buffered_records, buffered_bytes = [], 0
            yield output_batch.drop_columns([content_column, "_format"])


def split_records(
    df: DataFrame, content_column: str, storage_format: Column
) -> DataFrame:
    """Replace ``content_column`` with a ``records`` array, which is null if parsing fails.

    JSON must be UTF-8 and contain one array of objects or one object per line. A duplicate key
    keeps its first position and last value. Everything else, including numbers, is preserved.

    Sets the session's Arrow batch size to ``BATCH_BYTES`` unless it is already configured. Spark's
    default is many times larger, and every Python worker would hold that much content in memory.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, BATCH_BYTES)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _split_batch(batch, content_column)

    records_field = StructField("records", ArrayType(StringType()))
    output_schema = StructType([*df.drop(content_column).schema, records_field])
    input_df = df.withColumns(
        {content_column: df[content_column].cast("binary"), "_format": storage_format}
    )
    return input_df.mapInArrow(split_batches, output_schema)
