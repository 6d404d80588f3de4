"""WARC (ISO 28500) support: build and parse record headers, and read and write archive files."""

from __future__ import annotations

import gzip
import io
import re
import string
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.llm.tasks import SLICE_BYTES

# Terminates both headers and records.
BLANK_LINE = "\r\n\r\n"

_BASE32_ALPHABET = string.ascii_uppercase + "234567"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^Content-Length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)


def sha1_base32(data: Column | str) -> Column:
    """Return the SHA-1 digest of ``data`` in upper-case Base32, as used in WARC headers."""

    def encode(hex_digest: Column) -> Column:
        chunks = (
            F.conv(F.substring(hex_digest, start, 10), 16, 32)
            for start in range(1, 40, 10)
        )
        return F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))

    base32hex = F.transform(F.array(F.sha1(data)), encode)[0]
    return F.translate(
        base32hex, (string.digits + string.ascii_uppercase)[:32], _BASE32_ALPHABET
    )


def header_block(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a WARC or HTTP header with its terminating blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    )
    return F.concat(F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(BLANK_LINE))


def warc_header(record: Column) -> Column:
    """Extract a record's WARC header as a string, without the terminating blank line."""
    return F.substring_index(record.cast("string"), BLANK_LINE, 1)


def header_field(header: Column, name: str) -> Column:
    """Return the first value of the field ``name`` (case-insensitive); null if missing or empty."""
    value = F.regexp_extract(header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def split_record(record: Column) -> tuple[Column, Column]:
    """Split a record into header bytes and payload bytes, dropping the record terminator.

    For an HTTP message the payload is the HTTP body; otherwise it is the whole content block.
    """
    body = F.substring(record, 1, F.octet_length(record) - len(BLANK_LINE))
    header = warc_header(record)
    is_http = F.lower(header_field(header, "Content-Type")).startswith(
        "application/http"
    )
    all_headers = F.substring_index(body.cast("string"), BLANK_LINE, 2)
    length = F.octet_length(F.when(is_http, all_headers).otherwise(header)) + len(
        BLANK_LINE
    )
    return F.substring(body, 1, length), F.substring(
        body, length + 1, F.octet_length(body)
    )


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``record`` column as WARC files to a new directory, one file per task."""
    body = F.substring("record", 1, F.octet_length("record") - len(BLANK_LINE)).cast(
        "string"
    )
    records.select(body).write.text(path, compression=compression, lineSep=BLANK_LINE)


def _iter_records(content: bytes, path: str) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    stream = (
        gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream
    )
    terminator = BLANK_LINE.encode()
    while header := stream.readline():
        while header.startswith(b"WARC/") and not header.endswith(terminator):
            if not (line := stream.readline()):
                break
            header += line
        if not (
            length := _CONTENT_LENGTH_PATTERN.search(header)
        ) or not header.endswith(terminator):
            raise ValueError(f"{path} holds something that is not a WARC record")
        block = stream.read(int(length[1]) + len(terminator))
        if len(block) < int(length[1]) + len(terminator) or not block.endswith(
            terminator
        ):
            raise ValueError(f"{path} holds a record that is cut off")
        yield header + block


def _unpack_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, batch_bytes = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        for record in _iter_records(file["content"], file["path"]):
            records.append(record)
            batch_bytes += len(record)
            if batch_bytes >= SLICE_BYTES:
                yield pa.record_batch({"record": records})
                records, batch_bytes = [], 0
    yield pa.record_batch({"record": pa.array(records, pa.binary())})


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of plain or gzipped WARC files, one byte-exact ``record`` per row.

    Each task holds a file in memory as stored and decompresses it one record at a time. A corrupt
    file raises an error.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_unpack_files, "record binary")
