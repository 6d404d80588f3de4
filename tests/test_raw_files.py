"""Tests for raw file import, reconciliation and archiving. The corrupt files are synthetic."""

import hashlib
import io
import json
import math
import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coinstrata.plans.file_archive import (
    CorruptArchiveError,
    FileArchive,
    raw_file_archive,
    write_files,
)
from coinstrata.plans.raw_import import ImportedHistory, raw_file_import
from coinstrata.quality.copies import raw_copy_reconciliation, reconcile_copies
from coinstrata.runtime import as_table
from coinstrata.sources.raw_files import TYPED_ATTRIBUTES, list_files
from coinstrata.sources.warehouse import Warehouse
from tests.comparing import get_physical_plan
from tests.faults import SimulatedCrash, get_data_file_mtimes, stop_at
from tests.tables import make_df, make_raw_file, read_table_rows, values, write_table

NUMBER_PATTERN = re.compile(
    r"[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*"
)


def make_raw_file_path(hour, suffix, folder="north/raw/2025-01-27"):
    return f"{folder}/crypto_raw_20250127_{hour:02d}0000.{suffix}"


def parse_expected_records(file):
    """Parse a file's records into tuples of typed values, or return [] if it is unreadable."""

    def cast_field(record, name):
        roi = record.get("roi") if isinstance(record.get("roi"), dict) else {}
        value = roi.get("times") if name == "roi_times" else record.get(name)
        if TYPED_ATTRIBUTES[name] == "string":
            return value
        is_number = NUMBER_PATTERN.fullmatch(str(value)) and math.isfinite(float(value))
        return float(value) if is_number else None

    try:
        if file["file_path"].endswith(".parquet"):
            records = pq.read_table(io.BytesIO(file["content"])).to_pylist()
        elif (text := file["content"].decode().strip()).startswith("["):
            records = json.loads(text)
        else:
            records = [json.loads(line) for line in text.split("\n") if line.strip()]
    except (ValueError, OSError):
        return []
    return [
        tuple(cast_field(record, name) for name in TYPED_ATTRIBUTES)
        for record in records
    ]


def test_import_matches_per_file_python_reference(spark, any_dir):
    def priority_key(file):
        return (
            file["file_path"].endswith(".parquet"),
            file["modified_at"],
            file["file_path"],
        )

    rows_by_fetch = {}
    for file in sorted(read_table_rows(any_dir, "raw_files"), key=priority_key):
        stem, _, suffix = Path(file["file_path"]).name.rpartition(".")
        try:
            fetch_key = file["landing_root"], datetime.strptime(
                stem, "crypto_raw_%Y%m%d_%H%M%S"
            )
        except ValueError:
            continue
        if suffix in ("json", "parquet") and (records := parse_expected_records(file)):
            rows_by_fetch[fetch_key] = [
                (i, file["file_path"], suffix, *row) for i, row in enumerate(records, 1)
            ]
    result_df = raw_file_import(spark, any_dir)
    expected = [
        (*fetch_key, *row)
        for fetch_key in sorted(rows_by_fetch)
        for row in rows_by_fetch[fetch_key]
    ]
    assert values(result_df, *result_df.columns) == expected


def test_import_preserves_per_file_types_and_reports_skip_reasons(
    spark, warehouse, tmp_path
):
    decimal_table = pa.table(
        {"id": ["decimal"], "current_price": [Decimal("0.1")], "ath": pa.nulls(1)}
    )
    json_lines = '{"id":"lines","current_price":1,"current_price":" 2 "}\r\n\n{"roi":"{\\"times\\":3}"}'
    cases = {
        make_raw_file_path(1, "parquet"): (decimal_table, "imported"),
        make_raw_file_path(1, "json"): (
            [{"id": "second choice"}],
            "other_copy_preferred",
        ),
        make_raw_file_path(2, "parquet"): ('[{"id": "JSON"}]', "unreadable"),
        make_raw_file_path(2, "json"): (json_lines, "imported"),
        make_raw_file_path(3, "parquet"): (
            [{"id": "odd", "current_price": math.inf, "x": {"y": [1]}}],
            "imported",
        ),
        make_raw_file_path(4, "json"): ("[]", "no_records"),
        make_raw_file_path(5, "json"): ('[{"id": "a"}, 7]', "unreadable"),
        make_raw_file_path(6, "json"): ('[{"id": NaN}]', "unreadable"),
        make_raw_file_path(7, "json"): ('{"id": "a"},{"id": "b"}', "unreadable"),
        make_raw_file_path(8, "json"): (b'[{"id": "\xff"}]', "unreadable"),
        make_raw_file_path(9, "json"): ('[{"id": "a"},]', "unreadable"),
        make_raw_file_path(24, "json"): ([{}], "not_a_raw_file"),
        make_raw_file_path(1, "json").replace("crypto", "old_crypto"): (
            [{}],
            "not_a_raw_file",
        ),
    }
    files_df = make_df(
        spark,
        "raw_files",
        [make_raw_file(path, case[0]) for path, case in cases.items()],
    )
    write_files(files_df, str(tmp_path / "loose"))
    history = ImportedHistory(warehouse)
    listing_df = list_files(spark, str(tmp_path / "loose"))
    with stop_at(Warehouse, "publish"), pytest.raises(SimulatedCrash):
        history.add(listing_df)
    assert [history.add(listing_df).records for _ in range(2)] == [4, 0]

    outcomes = values(history.report(), "file_path", "outcome")
    assert {path.partition("loose/")[2]: outcome for path, outcome in outcomes} == {
        path: outcome for path, (_, outcome) in cases.items()
    }
    actual = values(history.records(), "id", "current_price", "roi_times")
    assert actual == [
        (None,) * 3,
        ("decimal", 0.1, None),
        ("lines", 2, None),
        ("odd", None, None),
    ]
    (record_json,) = values(history.records().filter("id = 'odd'"), "record")
    assert json.loads(record_json) == {
        "id": "odd",
        "current_price": "inf",
        "x": {"y": [1]},
    }


def test_copies_are_compared_by_value_and_position(spark):
    pairs = {
        "equal": (
            [{"id": "a", "ath": "2", "atl": 1 + 1e-13}],
            [{"atl": 1.0, "ath": 2, "id": "a"}],
        ),
        "changed": (
            [{"id": "a", "ath": 1}, {"id": "B"}, {}],
            [{"id": "a"}, {"id": "b"}, {}],
        ),
        "shorter": ([{"id": "a"}, {"id": "b"}], [{"id": "a"}]),
        "broken": ([{"id": "a"}], b""),
    }
    files = [
        make_raw_file(f"{stem}.{suffix}", content)
        for stem, contents in pairs.items()
        for suffix, content in zip(("json", "parquet"), contents)
    ]
    files += [
        make_raw_file("alone.json", [{}]),
        make_raw_file("alone.PARQUET", b""),
        make_raw_file("alone", b""),
    ]
    result_df = reconcile_copies(make_df(spark, "raw_files", files))
    assert values(result_df, *result_df.columns) == [
        ("broken", 1, None, None, None, "unreadable"),
        ("changed", 3, 3, 2, "ath,id", "values_differ"),
        ("equal", 1, 1, 0, "", "equal"),
        ("shorter", 2, 1, 0, "", "count_differs"),
    ]


def test_python_workers_emit_small_batches_for_small_files_with_large_records(
    small_workers, tmp_path
):
    files = []
    for stem in "abcdefgh":
        records = [{"id": stem, "name": "x" * 100_000}] * 20
        files += [
            make_raw_file(f"{stem}.json", records[:1]),
            make_raw_file(f"{stem}.parquet", records),
        ]
    result_df = raw_copy_reconciliation(
        small_workers, write_table(tmp_path, "raw_files", files)
    )
    assert values(result_df, *result_df.columns) == [
        (stem, 1, 20, 0, "", "count_differs") for stem in "abcdefgh"
    ]


@pytest.mark.parametrize(
    "query, column, expected",
    [
        (raw_copy_reconciliation, "differing_records", [1]),
        (raw_file_import, "item_index", list(range(1, 2501))),
    ],
)
def test_materialized_row_size_is_independent_of_file_size(
    spark, tmp_path, monkeypatch, query, column, expected
):
    materialized_dfs = []

    def materialize_and_capture(df):
        materialized_dfs.append(as_table(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(f"{query.__module__}.as_table", materialize_and_capture)
    records = [{"id": str(i)} for i in range(2500)]
    modified_records = [*records[:-1], {}]
    files = [
        make_raw_file(make_raw_file_path(1, "json"), modified_records),
        make_raw_file(make_raw_file_path(1, "parquet"), records),
    ]
    assert (
        values(query(spark, write_table(tmp_path, "raw_files", files)), column)
        == expected
    )
    assert max(len(str(row)) for df in materialized_dfs for row in df.collect()) < 1000


def test_sample_reconciliation_matches_python_reference(spark, sample_dir):
    def values_differ(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            not math.isclose(left, right, rel_tol=1e-12)
            if both_floats
            else left != right
        )

    files_by_path = {
        file["file_path"]: file for file in read_table_rows(sample_dir, "raw_files")
    }
    result_rows = raw_copy_reconciliation(spark, sample_dir).collect()
    for row in result_rows:
        left, right = (
            parse_expected_records(files_by_path[row.file_stem + suffix])
            for suffix in (".json", ".parquet")
        )
        mismatch_count = sum(
            any(map(values_differ, *record_pair)) for record_pair in zip(left, right)
        )
        assert row[1:3] == (len(left) or None, len(right) or None)
        assert row.differing_records == (mismatch_count if left and right else None)
    assert len(Counter(row.outcome for row in result_rows)) > 1


def test_every_sample_file_is_recoverable_from_exactly_one_tier(spark, any_dir):
    result_df = raw_file_archive(spark, any_dir)
    assert values(result_df, "file_path", "modified_at", "content_sha256") == sorted(
        (
            file["file_path"],
            file["modified_at"],
            hashlib.sha256(file["content"]).hexdigest(),
        )
        for file in read_table_rows(any_dir, "raw_files")
    )
    assert set(values(result_df, "storage_tier")) == {"archived", "kept"}


RAW_FILES = [
    make_raw_file("north/raw/2025-01-31/a.json.gz", b""),
    make_raw_file("north/raw/2025-02-03/b.csv", bytes(range(256))),
    make_raw_file("north/raw/2025-02-04/c.json", b"thirty days old"),
    make_raw_file("north/raw/2025-03-01/d.json", b"newest"),
    make_raw_file("north/raw/2025-01-32/e.json", b"no such date"),
    make_raw_file("north/raw/2025-01-01/deeper/f.json", b"not directly in it"),
    make_raw_file("south/raw/2024-01-01/g.json", b"its collector's newest"),
]


@pytest.mark.parametrize(
    "stop", [(FileArchive, "_verified"), (Warehouse, "publish", 2)]
)
def test_archive_rerun_after_crash_does_not_lose_or_duplicate_files(
    spark, warehouse, tmp_path, stop
):
    def get_archive_months():
        return [
            month
            for _, month in values(archive.inventory(), "file_path", "archive_month")
        ]

    archive = FileArchive(warehouse)
    files_df = make_df(spark, "raw_files", RAW_FILES)
    archive.take_copy(files_df)
    with stop_at(*stop), pytest.raises(SimulatedCrash):
        archive.pack(date(2025, 3, 6))
    archive.pack(date(2025, 3, 6))
    assert get_archive_months() == [None, "2025-01", None, "2025-02", None, None, None]
    assert archive.take_copy(files_df) == 5
    assert archive.pack(date(2025, 3, 7)).records == 1

    february_df = archive.restore(date(2025, 2, 1), date(2025, 2, 4))
    assert re.search(
        r"PartitionFilters: \[.*archive_month.* >= 2025-02",
        get_physical_plan(february_df),
    )
    assert write_files(february_df, str(tmp_path / "back")) == 2
    for file in RAW_FILES[1:3]:
        assert (tmp_path / "back" / file["file_path"]).read_bytes() == file["content"]


def test_file_is_retained_unless_archived_copy_is_intact(spark, warehouse, monkeypatch):
    archive = FileArchive(warehouse)
    original_packed = FileArchive._packed
    archive.take_copy(make_df(spark, "raw_files", RAW_FILES))
    with monkeypatch.context() as patch, pytest.raises(CorruptArchiveError):
        patch.setattr(
            FileArchive, "_packed", lambda self: original_packed(self).limit(1)
        )
        archive.pack(date(2025, 3, 6))
    assert archive.kept().count() == len(RAW_FILES)

    archive.pack(date(2025, 3, 6))
    for file in get_data_file_mtimes(archive.path):
        file.unlink()
    with pytest.raises(CorruptArchiveError):
        archive.restore()


@pytest.mark.parametrize(
    "path, problem", [("../x", "outside"), ("there", "other content")]
)
def test_restore_rejects_path_traversal_and_overwrites(spark, tmp_path, path, problem):
    (tmp_path / "there").write_text("newer")
    with pytest.raises(Exception, match=problem):
        write_files(
            make_df(spark, "raw_files", [make_raw_file(path, b"")]), str(tmp_path)
        )
    assert (tmp_path / "there").read_text() == "newer"
