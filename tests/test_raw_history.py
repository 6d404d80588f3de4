"""Tests for importing standalone raw files and appending bronze data to the raw history."""

import json
import math

import pyarrow as pa
import pyarrow.parquet as pq

from coinstrata.plans.bronze import BronzeStore
from coinstrata.plans.raw_history import extend_history
from coinstrata.plans.raw_import import import_raw_files
from coinstrata.sources.tables import read_snapshots, read_table
from tests.tables import (
    at,
    make_df,
    record,
    make_response,
    make_snapshot,
    values,
    write_table,
)


def test_raw_files_with_mixed_types_are_loaded_into_history_once(
    spark, warehouse, tmp_path
):
    raw_dir = tmp_path / "raw" / "2025-01-27"
    data_dir = str(tmp_path / "data")
    raw_dir.mkdir(parents=True)

    def write_raw_files(time, records, *formats):
        if "json" in formats:
            (raw_dir / f"listing_20250127_{time}.json").write_text(
                json.dumps(records, indent=2)
            )
        if "parquet" in formats:
            table = pa.Table.from_pylist(records)
            pq.write_table(table, raw_dir / f"listing_20250127_{time}.parquet")

    write_raw_files(
        "090000",
        [{"id": "both", "current_price": 1, "roi": {"times": 2.5}}],
        "json",
        "parquet",
    )
    write_raw_files(
        "100000", [{"id": "float", "current_price": 2.5, "ath": math.nan}], "parquet"
    )
    write_raw_files("110000", [{"id": "text", "current_price": "n/a"}], "json")
    # These corrupt and unrelated files are synthetic.
    (raw_dir / "listing_20250127_100000.json").write_text('[{"id": "cut')
    (raw_dir / "listing_20250127_110000.parquet").write_text("not Parquet")
    (raw_dir / "listing_20250127_120000.csv").write_text("id")
    (raw_dir / "notes.json").write_text("[{}]")

    import_results = [
        import_raw_files(spark, str(raw_dir.parent), data_dir) for _ in range(2)
    ]
    assert [result.records for result in import_results] == [6, 0]
    BronzeStore(warehouse).land(read_table(spark, data_dir, "api_pages"), "parquet")
    extend_history(warehouse, data_dir)
    history = read_snapshots(spark, data_dir)
    assert values(history, "fetched_at", "id", "current_price", "ath", "roi.times") == [
        (at(), "both", "1", None, 2.5),
        (at(hours=1), "float", "2.5", None, None),
        (at(hours=2), "text", "n/a", None, None),
    ]


def test_appends_only_missing_rows_of_partial_snapshot(spark, warehouse, tmp_path):
    responses = [
        make_response(1, at(1), [record("twin"), record("twin"), record("other")]),
        make_response(2, at(2), [record("foreign")], currency="eur"),
    ]
    BronzeStore(warehouse).land(make_df(spark, "api_pages", responses), "parquet")
    existing_rows = make_snapshot(at(0), record("older")) + make_snapshot(
        at(1), record("twin")
    )
    data_dir = write_table(tmp_path / "data", "market_snapshots", existing_rows)

    assert [extend_history(warehouse, data_dir).records for _ in range(2)] == [2, 0]
    assert values(read_snapshots(spark, data_dir), "id") == [
        "older",
        "other",
        "twin",
        "twin",
    ]
