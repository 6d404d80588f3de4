"""Tests that JSON ingestion never drops or alters records. The edge-case JSON is synthetic."""

import gzip
import json
from decimal import Decimal

import pytest

from coinstrata.monitoring.runs import reported_files
from coinstrata.plans.bronze import raw_json_as_sent
from coinstrata.plans.end_to_end import market_end_to_end
from coinstrata.quality.lineage import trace_records
from coinstrata.quality.listing import payload_schema_drift, source_market_pages
from coinstrata.sources.raw_files import read_raw
from tests.comparing import run_sql
from tests.tables import (
    at,
    make_df,
    record,
    make_response,
    read_table_rows,
    values,
    write_table,
)

BODY = r"""[
  {"id": "x", "current_price": 1, "market_cap_rank": 1, "market_cap": 5,
   "current_price": 2, "id": "a",
   "roi": {"times": 1, "times": 3}},
  {"id": "b\"\\", "flag": true, "text": "true", "huge": 1e999, "fine": 0.12345678901234567890123,
   "list": [{"k": 1, "k": null}], "half": "\ud800", "roi": null},
  {}
]"""


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_table(
        tmp_path_factory.mktemp("json"), "api_pages", [make_response(1, at(), BODY)]
    )


def parse_json_with_decimals(text, **options):
    return json.loads(text, parse_float=Decimal, **options)


def test_records_are_stored_as_sent_keeping_last_value_of_duplicate_keys(
    spark, data_dir
):
    actual = raw_json_as_sent(spark, data_dir).orderBy("item_index").collect()
    expected = parse_json_with_decimals(
        BODY, object_pairs_hook=lambda pairs: list(dict(pairs).items())
    )
    assert [
        parse_json_with_decimals(row.record_json, object_pairs_hook=list)
        for row in actual
    ] == expected
    assert [(row.id, *row[-4:]) for row in actual] == [
        ("a", 5, 3, 0, 1),
        ('b"\\', 8, 2, 1, 1),
        (None, 0, 0, 0, 0),
    ]


def test_every_landed_record_matches_source_payload(spark, any_dir):
    bodies = {
        row["request_id"]: row["body"] for row in read_table_rows(any_dir, "api_pages")
    }
    landed_keys = (
        run_sql("landed_records", any_dir)
        .select(["request_id", "item_index"])
        .to_pylist()
    )
    payloads = {
        key: parse_json_with_decimals(bodies[key])
        for key in {row["request_id"] for row in landed_keys}
    }
    actual = values(
        raw_json_as_sent(spark, any_dir), "request_id", "item_index", "record_json"
    )
    assert [row[:2] for row in actual] == sorted(
        tuple(row.values()) for row in landed_keys
    )
    for request_id, item_index, record_json in actual:
        assert list(parse_json_with_decimals(record_json).items()) == list(
            payloads[request_id][item_index - 1].items()
        )


def test_python_workers_process_large_fetch_in_small_batches(small_workers, tmp_path):
    payloads = {
        page: [
            {"id": f"{page}/{index}", "name": "x" * 100_000}
            for index in range(1 + page % 5)
        ]
        for page in range(1, 61)
    }
    responses = [
        make_response(page, at(), records, page=page)
        for page, records in payloads.items()
    ]
    raw_df = raw_json_as_sent(
        small_workers, write_table(tmp_path, "api_pages", responses)
    )
    assert values(raw_df, "request_id", "item_index", "record_json") == [
        (page, item_index, json.dumps(attributes))
        for page, records in payloads.items()
        for item_index, attributes in enumerate(records, 1)
    ]


def test_session_arrow_batch_size_is_not_overridden(spark, data_dir):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "1024")
    assert raw_json_as_sent(session, data_dir).count() == 3
    assert session.conf.get(config_key) == "1024"


def test_mart_uses_last_value_of_duplicate_key(spark, data_dir):
    first_record_df = source_market_pages(spark, data_dir).filter("item_index = 1")
    assert values(first_record_df, "id", "current_price", "roi_times") == [("a", 2, 3)]
    assert values(market_end_to_end(spark, data_dir), "id", "current_price") == [
        ("a", 2)
    ]


def test_schema_drift_counts_duplicate_keys_once_without_dropping_records(
    spark, data_dir
):
    actual = values(
        payload_schema_drift(spark, data_dir), "attribute", "json_type", "records"
    )
    assert actual == [
        ("current_price", "number", 1),
        ("fine", "number", 1),
        ("flag", "boolean", 1),
        ("half", "string", 1),
        ("huge", "number", 1),
        ("id", "string", 2),
        ("list", "array", 1),
        ("market_cap", "number", 1),
        ("market_cap_rank", "number", 1),
        ("roi", "null", 1),
        ("roi", "object", 1),
        ("text", "string", 1),
    ]


def test_duplicate_metadata_keys_do_not_drop_reported_files(spark):
    documents = [
        '{"files": 1, "records_count": "x", "records_count": 7, "files": ['
        '{"path": "old", "path": "new", "size_kb": 1.5, "x": {"k": 1, "k": 2}},'
        '{"format": true, "path": "true", "size_kb": "2"}, "{\\"path\\": \\"text\\"}", null]}',
        '{"files": "[{}]"}',
        '[{"files": [{}]}]',
    ]
    rows = [
        {"run_id": run_id, "metadata": text} for run_id, text in enumerate(documents)
    ]
    files_df = reported_files(make_df(spark, "run_log", rows)).drop(
        "run_timestamp", "stage"
    )
    assert values(files_df, *files_df.columns) == [
        (0, 1, None, "new", 1.5, 7),
        (0, 2, None, "true", None, 7),
        (0, 3, None, None, None, 7),
        (0, 4, None, None, None, 7),
    ]


# Spark's schema inference raises an error for a JSON array file whose name contains a bracket.
@pytest.mark.parametrize(
    "schema, name", [(None, "a 1.json"), ("id string", "a [1].json")]
)
def test_reads_all_rows_from_directory_with_mixed_json_layouts(
    spark, tmp_path, schema, name
):
    input_dir = tmp_path / "mixed files.json"
    input_dir.mkdir()
    (input_dir / name).write_text(
        json.dumps([{"id": "a", "x": {"y": 1}}, {"id": "b"}], indent=2)
    )
    (input_dir / "b 100%.json").write_text(
        '{"id": "c", "x": 5}\n{"id": "d"}\n\n{"id": "e"}\n'
    )
    (input_dir / "c.json").write_text('\n[{"id": "f"}, {"id": "g"}]')
    assert values(read_raw(spark, input_dir, schema), "id") == list("abcdefg")


def test_detects_json_lines_without_full_scan(spark, tmp_path):
    def get_bytes_read():
        filesystem_stats = (
            spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )
        return sum(stats.getBytesRead() for stats in filesystem_stats)

    file_size = (tmp_path / "long.json").write_text(
        f"{json.dumps(record('a'))}\n" * 50_000
    )
    bytes_before = get_bytes_read()
    df = read_raw(spark, tmp_path / "long.json", "id string")
    assert 0 < get_bytes_read() - bytes_before < file_size / 10
    assert df.count() == 50_000


@pytest.mark.parametrize("layouts", [["lines"], ["arrays"], ["lines", "arrays"]])
def test_reads_all_rows_from_files_with_edge_case_prefixes(spark, tmp_path, layouts):
    input_dir = tmp_path / "odd files.json"
    input_dir.mkdir()
    first_records = [
        '{"id": null}',
        "{}",
        '{"id": null, "x": 1, "x": 2}',
        '{"x": [NaN]}',
    ]
    contents_by_layout = {
        "lines": [
            f'{first_record}\n{{"id": "a"}}\n{{"id": "a"}}\n'
            for first_record in first_records
        ],
        "arrays": [
            f'[\n{first_record},\n{{"id": "a"}},\n{{"id": "a"}}\n]'
            for first_record in first_records
        ],
    }
    for layout in layouts:
        (input_dir / f"no {layout}.json").write_text(
            {"lines": "", "arrays": "[\n]"}[layout]
        )
        for index, text in enumerate(contents_by_layout[layout]):
            (input_dir / f"{layout} {index}%.json").write_text(f"\n \n{text}")
            (input_dir / f"{layout} {index} marked.json").write_text(text, "utf-8-sig")
            (input_dir / f"{layout} {index}.json.gz").write_bytes(
                gzip.compress(text.encode())
            )
    (input_dir / "blank.json").write_text(" \n")
    file_count = 3 * len(first_records) * len(layouts)
    assert (
        values(read_raw(spark, input_dir, "id string"), "id")
        == [None] * file_count + ["a"] * 2 * file_count
    )


@pytest.mark.parametrize(
    "text", ['{"id": \n', '{"id": "a"}\n{"id": \n', '[{"id": "a"},\n', "7\n"]
)
def test_read_fails_on_malformed_json(spark, tmp_path, text):
    (tmp_path / "cut.json").write_text(text)
    df = read_raw(spark, tmp_path / "cut.json", "id string")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        df.collect()


def test_lineage_reports_first_exclusion_reason_per_record(spark):
    records = [
        record("fine", 1, ath="1,000", atl="", high_24h=None),
        record("no rank", "2.5"),
        record("small", 51, cap=None),
        record("no cap", 50, cap="n/a"),
    ]
    responses = [
        make_response(1, at(), [record("first try")]),
        make_response(2, at(), records),
        make_response(3, at(), [record("foreign")], currency="eur"),
        make_response(4, at(1), [record("stranded")], currency="eur"),
        make_response(5, at(1), None, page=2, status=None, currency="eur"),
        make_response(6, at(2), [record(None), record("held up")]),
    ]
    lineage_df = trace_records(make_df(spark, "api_pages", responses))
    assert values(lineage_df, "id", "outcome", "lost_columns") == [
        (None, "mart_blocked", ""),
        ("fine", "published", "ath,atl"),
        ("first try", "superseded", None),
        ("foreign", "other_currency", None),
        ("held up", "mart_blocked", ""),
        ("no cap", "cap_missing", "market_cap"),
        ("no rank", "unranked", ""),
        ("small", "outside_top_50", ""),
        ("stranded", "fetch_incomplete", None),
    ]
