"""Tests for the bronze, silver and gold jobs, individually and end to end."""

import json
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from coinstrata.plans import bronze
from coinstrata.plans.bronze import BronzeStore, bronze_ingest, ingest
from coinstrata.plans.end_to_end import run_market
from coinstrata.sources.raw_files import SnapshotNotFoundError
from coinstrata.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.faults import SimulatedCrash, get_data_file_mtimes, stop_at
from tests.tables import at, make_df, record, make_response, values, write_table


def pages(spark, *responses):
    return make_df(spark, "api_pages", responses)


def test_manifest_lists_both_formats_for_each_complete_fetch(spark, any_dir):
    manifest = bronze_ingest(spark, any_dir)
    assert_matches_sql(manifest.drop("size_kb"), "landed_copies", any_dir)
    assert values(manifest, "size_kb")[0] > 0


def test_both_formats_preserve_nested_unknown_and_unparseable_attributes(
    spark, warehouse
):
    payload = {
        "id": "a",
        "current_price": "n/a",
        "roi": {"times": 2, "x": [1]},
        "notice": {"level": 1},
    }
    store = BronzeStore(warehouse)
    store.land(pages(spark, make_response(1, at(), [payload])))
    for entry in store.manifest().collect():
        (row,) = store.copies(entry.storage_format).read().collect()
        (file,) = Path(warehouse.path(entry.path)).glob("part-*")
        assert entry.size_kb == pytest.approx(file.stat().st_size / 1024, abs=0.005)
        if entry.is_primary:
            assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"
            assert (row.current_price, json.loads(row.roi)) == ("n/a", payload["roi"])
            assert row.other_attributes == {"notice": '{"level":1}'}
        else:
            assert (
                json.loads(file.read_text())["record"]
                == json.loads(row.record)
                == payload
            )


def test_both_formats_share_one_scan_and_shuffle_of_response_bodies(
    spread_out, tmp_path
):
    edge_cases = [
        make_response(1, at(0), [record(None), {}, {}]),
        make_response(2, at(0), [], 2),
    ]
    large_fetch = [
        make_response(10 + page, at(1), [record("a")] * 3000, page)
        for page in range(1, 9)
    ]
    data_dir = write_table(
        tmp_path,
        "api_pages",
        [*edge_cases, *large_fetch, make_response(3, at(2), None)],
    )
    with mock.patch.object(
        BronzeStore, "_write", autospec=True, side_effect=BronzeStore._write
    ) as write_spy:
        manifest = bronze_ingest(spread_out, data_dir)
    assert values(manifest, "records_count") == [3, 3, 24_000, 24_000]
    assert write_spy.call_count == 2
    for (_, _, responses), _ in write_spy.call_args_list:
        assert responses.inputFiles() == [] and "Exchange" not in get_physical_plan(
            responses
        )
        partition_ids_df = responses.filter("request_id > 10").selectExpr(
            "spark_partition_id() AS task"
        )
        assert len(set(values(partition_ids_df, "task"))) > 1


def test_large_fetch_writes_multiple_files_and_small_fetch_writes_one(
    spread_out, tmp_path
):
    small_fetch = [
        make_response(page, at(0), [record("a")], 10**page) for page in range(1, 9)
    ]
    large_fetch = [
        make_response(10 + page, at(1), [record("a")] * 3000, page)
        for page in range(1, 9)
    ]
    store = BronzeStore(Warehouse(spread_out, tmp_path))
    store.land(pages(spread_out, *small_fetch, *large_fetch), "parquet")
    file_counts = [
        len(get_data_file_mtimes(tmp_path / path))
        for path in values(store.manifest(), "path")
    ]
    assert file_counts[0] == 1 < file_counts[1]
    assert values(store.manifest(), "records_count") == [8, 24_000]


def test_missing_format_is_backfilled_and_late_page_creates_new_revision(
    spark, warehouse
):
    first_page = make_response(1, at(), [record("a")])
    late_page = make_response(2, at(), [record("b")], page=2)
    store = BronzeStore(warehouse)
    store.land(pages(spark, first_page), "parquet")
    mtimes_before = get_data_file_mtimes(warehouse.root)
    store.land(pages(spark, first_page), "both")
    assert [
        json.loads(payload)["id"] for payload in values(store.sent_records(), "record")
    ] == ["a"]
    assert [
        ingest(warehouse, pages(spark, first_page, late_page)).records for _ in range(2)
    ] == [2, 0]
    assert values(store.sent_records(), "page") == [1, 2]
    assert mtimes_before.items() <= get_data_file_mtimes(warehouse.root).items()


def test_landed_snapshots_are_never_rewritten(spark, warehouse):
    store = BronzeStore(warehouse)
    first = make_response(1, at(), [record("a")])
    store.land(pages(spark, first))
    mtimes_before = get_data_file_mtimes(warehouse.root)
    retry = make_response(2, at(), [record("b")] * 2)
    later = make_response(3, at(hours=1), [record("c")] * 3)
    store.land(pages(spark, first, retry, later))
    assert mtimes_before.items() <= get_data_file_mtimes(warehouse.root).items()
    assert values(store.entries(), "records_count") == [1, 1, 2, 2, 3, 3]
    assert values(store.manifest(), "records_count") == [2, 2, 3, 3]
    assert values(store.newest(not_after=at())[0], "id") == ["b", "b"]


def test_rerun_repairs_partially_written_snapshot(spark, warehouse):
    store = BronzeStore(warehouse)
    responses = pages(spark, make_response(1, at(), [record("a")]))
    with stop_at(bronze, "_measure", call=2), pytest.raises(SimulatedCrash):
        store.land(responses)
    with pytest.raises(SnapshotNotFoundError):
        store.newest()
    store.land(responses)
    assert values(store.manifest(), "records_count") == [1, 1]


def test_unknown_format_is_rejected_before_writing(spark, warehouse):
    with pytest.raises(ValueError):
        BronzeStore(warehouse).land(
            pages(spark, make_response(1, at(), [record("a")])), "csv"
        )
    assert not Path(warehouse.root).exists()


def test_falls_back_to_json_only_when_no_parquet_exists(spark, warehouse):
    store = BronzeStore(warehouse)
    store.land(pages(spark, make_response(1, at(2), [record("json")])), "json")
    assert values(store.newest()[0], "id") == ["json"]
    older_pages_df = pages(
        spark,
        make_response(2, at(0), [record("oldest")]),
        make_response(3, at(1), [record("older")]),
    )
    store.land(older_pages_df, "parquet")
    assert values(store.newest()[0], "id") == ["older"]
    assert values(store.newest(not_after=at(hours=23))[0], "id") == ["oldest"]
