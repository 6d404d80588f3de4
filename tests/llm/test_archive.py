"""Round-trip tests for the content-addressed archive and WARC files. All pages are synthetic."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from coinstrata.llm import archive as archive_module
from coinstrata.llm.archive import Archive, archived_pages, parse_page_records
from coinstrata.llm.warc import read_warc_files, write_warc_files
from tests.comparing import get_physical_plan
from tests.faults import fail_first_task_attempts
from tests.llm.texts import generate_text
from tests.tables import values

METADATA_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
PAGES = [
    (7, "https://a.example/x", "<p>é</p>"),
    (-3, "https://b.example/\r\nWARC-Type: revisit\r\n\r\n y", "<p>é</p>"),
    (4, None, None),
    (5, "", ""),
    (
        6,
        "https://c.example/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0\r\n\r\n",
    ),
    (8, "https://d.example/", generate_text(1, 300_000)),
    *((page_id, "https://e.example/", "not found") for page_id in range(100, 160)),
]


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.withColumns(
        {name: F.lit(name) for name in ("payload", "address", "header")}
    )


def expected_metadata(rows):
    first_id_by_payload, metadata = {}, []
    for page_id, _, html in sorted(rows, key=lambda row: row[0]):
        payload = (html or "").encode()
        digest = hashlib.sha1(payload).digest()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        metadata.append(
            (page_id, len(payload), base64.b32encode(digest).decode(), *type_and_ref)
        )
    return metadata


def record(block, *headers):
    lines = [
        b"WARC/1.0",
        *headers,
        b"content-length:  %d" % len(block),
        b"",
        block,
        b"",
        b"",
    ]
    return b"\r\n".join(lines)


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "it's an archive"), buckets=3)


def test_archives_edge_case_pages_and_skewed_payloads(spread_out, tmp_path):
    archive = Archive(spread_out, str(tmp_path))
    archive.add_pages(fail_first_task_attempts(pages(spread_out, PAGES)))
    assert values(
        parse_page_records(archive.records()), *METADATA_COLUMNS
    ) == expected_metadata(PAGES)
    assert archive.payloads().count() == 5


def test_sample_pages_match_reference_and_use_bucketed_scan(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    ]
    result_df = archived_pages(spark, sample_dir)
    plan = get_physical_plan(result_df)
    assert "Bucketed: true" in plan and plan.count(") Exchange") == 1
    assert values(result_df, *METADATA_COLUMNS) == expected_metadata(rows)


def test_record_is_valid_warc(spark, archive):
    archive.add_pages(pages(spark, PAGES[:1]), datetime(2025, 3, 6, 9, tzinfo=UTC))
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 9\r\n\r\n"
    assert archive.records().first().record.decode() == (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7>\r\n"
        "WARC-Date: 2025-03-06T09:00:00Z\r\nWARC-Target-URI: https://a.example/x\r\n"
        f"WARC-Payload-Digest: sha1:{expected_metadata(PAGES[:1])[0][2]}\r\n"
        "Content-Type: application/http; msgtype=response\r\n"
        f"Content-Length: {len(http) + 9}\r\n\r\n{http}<p>é</p>\r\n\r\n"
    )


def test_small_payloads_null_ids_and_duplicate_rows_are_not_revisits(spark, archive):
    payloads = [(1, "a"), (2, "a"), (3, "bb"), (3, "bb"), (4, "bb"), (None, "bb")]
    rows = [(page_id, "", html) for page_id, html in payloads]
    archive.add_pages(pages(spark, rows), min_revisit_bytes=2)
    actual = values(parse_page_records(archive.records()), "page_id", "refers_to")
    assert actual == [(None, None), (1, None), (2, None), (3, None), (3, None), (4, 3)]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_through_warc_files(spark, archive, tmp_path, compression):
    archive.add_pages(pages(spark, PAGES))
    write_warc_files(archive.records(), str(tmp_path / "files"), compression)
    reloaded_df = read_warc_files(spark, str(tmp_path / "files"))
    assert values(reloaded_df, "record") == values(archive.records(), "record")


def test_external_records_round_trip_and_deduplicate_payloads_across_writes(
    spark, tmp_path
):
    image = bytes(range(256)) + b"\r\n\r\n\xff"
    content_type = b"Content-Type: Application/HTTP"
    first_batch = [
        record(b"HTTP/1.1 200 OK\r\nX: \xe9\r\n\r\n" + image, content_type),
        record(b""),
    ]
    second_batch = [
        record(image, b"WARC-Type: resource"),
        record(b"HTTP/1.1 204", content_type),
        first_batch[0],
    ]
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "one.warc.gz").write_bytes(
        b"".join(map(gzip.compress, first_batch))
    )
    location = str(tmp_path / "archive")
    Archive(spark, location, buckets=2).add_records(
        read_warc_files(spark, str(tmp_path / "files"))
    )
    reopened = Archive(spark, location)
    reopened.add_records(
        spark.createDataFrame(zip([*second_batch, None]), "record binary")
    )
    assert values(reopened.records(), "record") == sorted(first_batch + second_batch)
    assert values(reopened.payloads(), "payload") == [b"", image]


@pytest.mark.parametrize(
    "content", [record(b"block")[:-6], b"WARC/1.0\r\nWARC-Ty", b"<html>"]
)
def test_corrupt_warc_file_raises(spark, tmp_path, content):
    # The corrupt files are synthetic test data.
    (tmp_path / "broken.warc").write_bytes(record(b"sound") + content)
    with pytest.raises(Exception, match="broken.warc"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_modified_payload_fails_integrity_check(spark, archive):
    archive.add_pages(pages(spark, PAGES[:1]))
    (file,) = Path(archive.payload_folder).glob("part-*")
    pq.write_table(pq.read_table(file).set_column(1, "payload", [[b"changed"]]), file)
    file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match="no intact payload"):
        archive.records().collect()


def test_content_address_collision_raises(spark, archive, monkeypatch):
    monkeypatch.setattr(
        archive_module, "address_of", lambda payload: F.substring(payload, 1, 1)
    )
    with pytest.raises(Exception, match="different payloads"):
        archive.add_pages(pages(spark, [(1, "", "ab"), (2, "", "ac")]))
    assert archive.records().isEmpty()


def test_empty_input(spark, archive):
    archive.add_pages(pages(spark, []))
    assert parse_page_records(archive.records()).isEmpty()
