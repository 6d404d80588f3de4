"""Test publishing tables, reading raw files, fetching the listing and loading a database."""

import json
import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import parse_qsl, urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from coinstrata.runtime import create_scratch_folder, shared_folder
from coinstrata.sources import filesystem
from coinstrata.sources.listing import page_url_template, record_fetch
from coinstrata.sources.raw_files import (
    SnapshotNotFoundError,
    find_latest_file,
    read_raw,
)
from coinstrata.sources.warehouse import (
    MAX_RETAINED_VERSIONS,
    KeyViolationError,
    TableSpec,
    Warehouse,
)
from tests.faults import SimulatedCrash, stop_at
from tests.tables import make_arrow_table, at, record, make_snapshot, values

NUMBERS_TABLE = TableSpec(
    "numbers", "Someone's numbers", key="id", column_notes={"id": "It's a \\ number"}
)


def test_publish_replaces_table_without_affecting_existing_readers(spark, warehouse):
    warehouse.publish(NUMBERS_TABLE, spark.range(3))
    previous_df = warehouse.read(NUMBERS_TABLE)
    assert (
        warehouse.publish(
            NUMBERS_TABLE, previous_df.filter("id > 0").withColumn("added", F.lit(1))
        )
        == 2
    )
    assert values(warehouse.read_view(NUMBERS_TABLE), "id", "added") == [(1, 1), (2, 1)]
    assert values(Warehouse(spark, warehouse.root).read(NUMBERS_TABLE), "id") == [1, 2]
    assert values(previous_df, "id") == [0, 1, 2]


@pytest.mark.parametrize(
    "broken_id, error, message",
    [
        ("id % 2", KeyViolationError, "repeats for 2 values"),
        ("nullif(id, 0)", KeyViolationError, "null in 1 rows"),
        ("if(id < 3, id, raise_error('lost'))", Exception, "lost"),
    ],
)
def test_failed_publish_keeps_previous_version(
    spark, warehouse, broken_id, error, message
):
    warehouse.publish(NUMBERS_TABLE, spark.range(1))
    with pytest.raises(error, match=message):
        warehouse.publish(
            NUMBERS_TABLE, spark.range(4).selectExpr(f"{broken_id} AS id")
        )
    assert values(warehouse.read(NUMBERS_TABLE), "id") == [0]
    assert values(warehouse.read_view(NUMBERS_TABLE), "id") == [0]
    assert len(list(Path(warehouse.path(NUMBERS_TABLE.name)).iterdir())) == 1


@pytest.mark.parametrize(
    "stop, rows", [((filesystem, "touch", 3), 1), ((Warehouse, "expose"), 2)]
)
def test_multi_table_publish_is_atomic(spark, warehouse, stop, rows):
    tables = NUMBERS_TABLE, TableSpec("others", "Other numbers")
    warehouse.publish_together(*((table, spark.range(1)) for table in tables))
    with stop_at(*stop), pytest.raises(SimulatedCrash):
        warehouse.publish_together(*((table, spark.range(2)) for table in tables))
    assert [
        Warehouse(spark, warehouse.root).read(table).count() for table in tables
    ] == [rows] * 2


def test_retention_removes_only_old_versions_from_current_run(spark, warehouse):
    Warehouse(spark, warehouse.root).publish(NUMBERS_TABLE, spark.range(1))
    other_run_dir = Path(warehouse.location(NUMBERS_TABLE).removeprefix("file:"))
    for _ in range(MAX_RETAINED_VERSIONS + 2):
        warehouse.publish(NUMBERS_TABLE, spark.range(2))
    assert other_run_dir.exists()
    assert len(list(other_run_dir.parent.iterdir())) == MAX_RETAINED_VERSIONS + 1


def test_publish_registers_descriptions_in_catalog(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "described").publish(NUMBERS_TABLE, spark.range(1))
    assert (
        spark.catalog.getTable("described.numbers").description
        == NUMBERS_TABLE.description
    )
    (column,) = spark.catalog.listColumns("described.numbers")
    assert column.description == NUMBERS_TABLE.column_notes["id"]


def test_relative_warehouse_root_resolves_to_absolute_uri(spark):
    root = Warehouse(spark, "relative").root
    assert root.startswith("file:/") and root.endswith("/relative")


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    assert Path(create_scratch_folder(spark)).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "encode",
    [
        lambda records: "\n" + json.dumps(records, indent=2),
        lambda records: "\n".join(map(json.dumps, records)),
    ],
    ids=["indented array", "lines"],
)
def test_read_raw_preserves_json_fields_without_adding_columns(spark, tmp_path, encode):
    records = [
        {"id": "a", "current_price": 2.5, "roi": {"times": 2}, "notice": {"level": 1}},
        {"id": "b", "current_price": "n/a", "roi": None},
    ]
    (tmp_path / "listing.json").write_text(encode(records))
    df = read_raw(spark, tmp_path / "listing.json")
    assert sorted(df.columns) == ["current_price", "id", "notice", "roi"]
    actual = values(df, "id", "current_price", "roi.times", "notice.level")
    assert actual == [("a", "2.5", 2.0, 1), ("b", "n/a", None, None)]


def test_read_raw_rejects_unsupported_extensions(spark):
    for path in ("listing.csv", "listing.PARQUET", "listing.parquet.tmp"):
        with pytest.raises(ValueError):
            read_raw(spark, path)


def test_find_latest_file_prefers_parquet_over_json(spark, tmp_path):
    def write_and_find_latest(name, mtime):
        path = tmp_path / "raw" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table("market_snapshots", make_snapshot(at(), record(name))),
            path,
        )
        os.utime(path, (mtime, mtime))
        return Path(find_latest_file(spark, str(tmp_path / "raw"))).name

    with pytest.raises(SnapshotNotFoundError):
        find_latest_file(spark, str(tmp_path / "raw"))
    with pytest.raises(SnapshotNotFoundError):
        write_and_find_latest("one/stray.csv", 9000)
    assert write_and_find_latest("one/old.json", 1000) == "old.json"
    assert write_and_find_latest("two/new.json", 8000) == "new.json"
    assert write_and_find_latest("one/kept.parquet", 3000) == "kept.parquet"
    assert write_and_find_latest("two/older.parquet", 2000) == "kept.parquet"


def test_fetch_records_every_page_including_failures(spark, tmp_path):
    for name in ("usd-1-2", "usd-2-2", "eur-1-2"):
        (tmp_path / name).write_text(name)
    template = f"{tmp_path.as_uri()}/{{vs_currency}}-{{page}}-{{per_page}}"

    def fetch():
        options = {
            "currencies": ["usd", "eur"],
            "pages": 2,
            "per_page": 2,
            "connections": 3,
        }
        return record_fetch(
            spark, tmp_path, template, at(), requests_per_minute=6000, **options
        )

    request_columns = ("request_id", "fetched_at", "vs_currency", "page")
    assert values(fetch(), *request_columns, "http_status", "body") == [
        (1, at(), "usd", 1, 200, "usd-1-2"),
        (2, at(), "usd", 2, 200, "usd-2-2"),
        (3, at(), "eur", 1, 200, "eur-1-2"),
        (4, at(), "eur", 2, None, None),
    ]
    assert values(fetch(), "request_id") == list(range(1, 9))


def test_fetch_works_across_spark_sessions(spark, tmp_path):
    for session in (spark, spark.newSession()):
        spark.createDataFrame([(1,)])
        responses_df = record_fetch(
            session, tmp_path, f"{tmp_path.as_uri()}/{{page}}", at()
        )
    assert values(responses_df, "request_id") == [1, 2]


def test_url_template_adds_default_endpoint_and_query_to_base_url():
    template = page_url_template("https://listing.invalid/v3/")
    url = urlsplit(template.format(vs_currency="eur", page=2, per_page=100))
    assert url.path == "/v3/coins/markets"
    expected = {
        "vs_currency": "eur",
        "page": "2",
        "per_page": "100",
        "order": "market_cap_desc",
    }
    assert expected.items() <= dict(parse_qsl(url.query)).items()


def test_fetch_respects_rate_limit(spark, tmp_path):
    options = {"pages": 3, "connections": 1, "requests_per_minute": 120}
    responses_df = record_fetch(
        spark, tmp_path, f"{tmp_path.as_uri()}/{{page}}", at(), **options
    )
    first, _, last = values(responses_df, "received_at")
    assert (last - first).total_seconds() > 0.6
