"""A content-addressed archive of WARC records.

Payloads are deduplicated and keyed by their SHA-256 digest, the *address*. Each record's headers
are stored separately, byte for byte, with that address as the join key for reassembling records.
Payloads are bucketed by address, so the join shuffles only headers.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.llm.corpus import null_to_empty, read_corpus
from coinstrata.llm.warc import (
    BLANK_LINE,
    header_block,
    header_field,
    sha1_base32,
    split_record,
    warc_header,
)
from coinstrata.operators.skew import join_salted, find_skewed_keys
from coinstrata.runtime import materialize, create_scratch_folder
from coinstrata.sources import filesystem
from coinstrata.sources.tables import read_if_present

_HEADERS_SCHEMA = "header binary, address binary, has_payload boolean"
# The profile that the WARC standard prescribes for a revisit of an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def address_of(payload: Column | str) -> Column:
    """Return a payload's content address, its 32-byte SHA-256 digest."""
    return F.unhex(F.sha2(payload, 256))


def _raise_archive_error(message: str) -> Column:
    return F.raise_error(
        F.concat(F.lit(f"{message} at the address "), F.hex("address"))
    )


class Archive:
    """A directory-backed WARC archive that supports one writer at a time.

    The number of ``buckets`` is fixed by the first write and defaults to the session's shuffle
    partition count.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        location = filesystem.absolute_path(spark, location).rstrip("/")
        for existing_path in filesystem.find(spark, f"{location}/payloads-*"):
            buckets = int(existing_path.rpartition("-")[2])
        self._spark = spark
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.payload_folder = f"{location}/payloads-{self._buckets}"
        self.header_folder = f"{location}/headers"

    @contextmanager
    def _payload_table(self) -> Iterator[str]:
        """Temporarily register the payloads as an external table and yield its name.

        Spark reads bucketing metadata only from its catalog. Dropping the table keeps the files.
        """
        table_name = f"archive_payloads_{filesystem.unique_token()}"
        escaped_path = self.payload_folder.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} (address binary, payload binary)"
            " USING parquet OPTIONS (compression 'zstd')"
            f" CLUSTERED BY (address) INTO {self._buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def payloads(self) -> DataFrame:
        """Return the stored ``address`` and ``payload`` columns without an integrity check."""
        with self._payload_table() as table_name:
            return self._spark.table(table_name)

    def store(self, headers: DataFrame, payloads: DataFrame) -> None:
        """Append records that are already split into headers and payloads.

        ``payloads`` has a ``payload`` column. ``headers`` has ``header``, ``address`` and
        ``has_payload``, which is false if the record only references its payload.

        Payloads are deduplicated map-side before the shuffle, with a second digest to detect hash
        collisions. Payloads are written first, so a failure leaves no orphaned headers.
        """
        digests = address_of("payload").alias("address"), F.xxhash64("payload").alias(
            "check"
        )
        checksums_match = F.min("check") == F.max("check")
        payload = F.when(checksums_match, F.first("payload")).otherwise(
            _raise_archive_error("different payloads")
        )
        new_payloads = (
            payloads.select("payload", *digests)
            .groupBy("address")
            .agg(payload.alias("payload"))
        )
        if filesystem.exists(self._spark, self.payload_folder):
            new_payloads = new_payloads.join(
                self.payloads().select("address"), "address", "left_anti"
            )
        if self._buckets != int(self._spark.conf.get("spark.sql.shuffle.partitions")):
            new_payloads = new_payloads.repartition(self._buckets, "address")
        with self._payload_table() as table_name:
            new_payloads.write.insertInto(table_name)
        headers = headers.select("header", "address", "has_payload")
        headers.write.parquet(self.header_folder, mode="append", compression="zstd")

    def add_records(self, records: DataFrame) -> None:
        """Append complete WARC records from the binary ``record`` column, skipping nulls."""
        header, payload = split_record(F.col("record"))
        parts = (
            records.dropna(subset="record")
            .select(header, payload)
            .toDF("header", "payload")
        )
        headers = parts.withColumns(
            {"address": address_of("payload"), "has_payload": F.lit(True)}
        )
        self.store(headers, parts)

    def add_pages(
        self,
        pages: DataFrame,
        fetched_at: datetime | None = None,
        min_revisit_bytes: int = 0,
    ) -> None:
        """Append one record for each row of ``pages`` (``page_id``, ``url``, ``html``).

        Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the
        lowest id becomes a response record and the rest become revisit records. Null HTML becomes
        an empty payload and a null URL becomes ``about:blank``. A page with a null id is always a
        response, duplicate rows produce duplicate records, and other columns are ignored.
        """
        payloads = pages.select(
            "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
        )
        metadata = materialize(
            payloads.select(
                "page_id",
                "url",
                address_of("payload").alias("address"),
                sha1_base32("payload").alias("sha1"),
                F.octet_length("payload").alias("length"),
            )
        )
        first_ids = metadata.groupBy("address").agg(F.min("page_id").alias("first_id"))
        is_revisit = (F.col("page_id") > F.col("first_id")) & (
            F.col("length") >= min_revisit_bytes
        )
        classified = join_salted(metadata, first_ids, ["address"])
        classified = classified.withColumn("has_payload", ~is_revisit.eqNullSafe(True))
        header = _page_header(fetched_at or datetime.now(UTC)).cast("binary")
        self.store(classified.withColumn("header", header), payloads)

    def records(self) -> DataFrame:
        """Return each original ``record`` with the ``payload`` that it contains or references.

        Each payload is rehashed. A missing payload or an address mismatch raises an error.
        """
        headers = read_if_present(self._spark, self.header_folder, _HEADERS_SCHEMA)
        payloads = self.payloads()
        skewed_keys = find_skewed_keys(headers, ["address"])
        if skewed_keys is None:
            joined = headers.join(payloads.hint("merge"), "address", "left")
        else:
            unskewed_headers = headers.join(skewed_keys, "address", "left_anti")
            skewed_sides = (
                df.join(skewed_keys, "address", "left_semi")
                for df in (headers, payloads)
            )
            joined = unskewed_headers.join(payloads.hint("merge"), "address", "left")
            joined = joined.unionByName(join_salted(*skewed_sides, ["address"], "left"))
        is_intact = address_of("payload") == F.col("address")
        verified = F.when(is_intact, F.col("payload")).otherwise(
            _raise_archive_error("no intact payload")
        )
        body = F.when(F.col("has_payload"), F.col("payload")).otherwise(F.lit(b""))
        record = F.concat("header", body, F.lit(BLANK_LINE.encode())).alias("record")
        return joined.withColumn("payload", verified).select(record, "payload")


def _page_header(fetched_at: datetime) -> Column:
    """Build the WARC and HTTP headers for a page."""

    def format_record_id(id_column: str) -> Column:
        return F.concat(
            F.lit("<urn:page:"),
            null_to_empty(F.col(id_column).cast("string")),
            F.lit(">"),
        )

    is_response = F.col("has_payload")
    length = F.col("length")
    http_headers = header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": length},
    )
    target_uri = F.coalesce("url", F.lit("about:blank"))
    for unsafe_char in "\r\n ":
        target_uri = F.replace(
            target_uri, F.lit(unsafe_char), F.lit(f"%{ord(unsafe_char):02X}")
        )
    warc_headers = header_block(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_response, "response").otherwise("revisit"),
            "WARC-Record-ID": format_record_id("page_id"),
            "WARC-Date": f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": target_uri,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
            "WARC-Profile": F.when(~is_response, _REVISIT_PROFILE),
            "WARC-Refers-To": F.when(~is_response, format_record_id("first_id")),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": F.octet_length(http_headers)
            + F.when(is_response, length).otherwise(0),
        },
    )
    return F.concat(warc_headers, http_headers)


def parse_page_records(records: DataFrame) -> DataFrame:
    """Parse the page records returned by ``Archive.records`` into columns."""

    def get_field(name: str) -> Column:
        return header_field(F.col("header"), name)

    def extract_page_id(name: str) -> Column:
        return F.regexp_extract(get_field(name), r"<urn:page:(-?\d+)>", 1).try_cast(
            "bigint"
        )

    return records.withColumn("header", warc_header(F.col("record"))).select(
        extract_page_id("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha1_base32("payload").alias("payload_digest"),
        get_field("WARC-Type").alias("record_type"),
        extract_page_id("WARC-Refers-To").alias("refers_to"),
        F.octet_length("record").cast("bigint").alias("record_bytes"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then read the records back and return their metadata."""
    archive = Archive(spark, create_scratch_folder(spark))
    archive.add_pages(read_corpus(spark, data_dir, "pages"))
    return parse_page_records(archive.records())
