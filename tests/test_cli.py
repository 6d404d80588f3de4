"""End-to-end CLI tests, from fetching data to running SQL on the gold tables."""

import json
import re
import uuid

import pyarrow.parquet as pq
import pytest

from coinstrata.catalog import QUERIES
from coinstrata.cli import main
from tests.tables import at, make_raw_file, record, make_snapshot, write_table


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and parsed JSON output.
    Each call uses a fresh session and database to mimic a new process with no registered tables.
    """

    def run_command(*args):
        database = f"cli_{uuid.uuid4().hex}"
        exit_code = main(["--database", database, *map(str, args)], spark.newSession())
        lines = capsys.readouterr().out.splitlines()
        return exit_code, [json.loads(line) for line in lines if line.startswith("{")]

    return run_command


@pytest.fixture
def folders(run, tmp_path):
    """Seed the input tables with one fetch and return the --data and --warehouse arguments."""
    (tmp_path / "usd-1").write_text(
        json.dumps([record("alpha", 1, cap=30), record("tail", 70, cap=10)])
    )
    data_args = ("--data", tmp_path / "data")
    exit_code, (result,) = run(
        "fetch", *data_args, "--url", f"{tmp_path.as_uri()}/{{vs_currency}}-{{page}}"
    )
    assert (exit_code, result["records"]) == (0, 2)
    return data_args, ("--warehouse", tmp_path / "warehouse")


def test_each_stage_runs_independently_and_fails_on_missing_input(
    run, folders, tmp_path
):
    data_args, warehouse_args = folders
    for downstream_stage in ("silver", "gold"):
        exit_code, (result,) = run(downstream_stage, *warehouse_args)
        assert (exit_code, result["status"]) == (1, "failed")
    for args, expected_count in (
        (("bronze", *data_args, "--since", "2025-01-01"), 2),
        (("bronze", *data_args), 0),
        (("check", *data_args), 2),
        (("history", *data_args), 2),
        (("silver",), 2),
        (("gold",), 1),
        (("upsert",), 2),
    ):
        exit_code, (result,) = run(*args, *warehouse_args)
        assert (exit_code, result["records"]) == (0, expected_count)

    statement = """
        SELECT id, market_dominance_pct, (SELECT count(*) FROM recent_activity) AS entries,
               (SELECT total_market_cap FROM market_summary) AS total
        FROM mart
    """
    run("sql", statement, *warehouse_args, "--output", tmp_path / "answer")
    assert pq.read_table(tmp_path / "answer").to_pylist() == [
        {"id": "alpha", "market_dominance_pct": 75, "entries": 9, "total": 40}
    ]


def test_check_fails_on_constraint_violation(run, tmp_path):
    data_dir = write_table(
        tmp_path, "market_snapshots", make_snapshot(at(), record("zero", rank=0))
    )
    options = (
        "--history",
        tmp_path / "market_snapshots.parquet",
        "--warehouse",
        tmp_path / "out",
    )
    exit_code, (result,) = run("check", "--data", data_dir, *options)
    assert exit_code == 1
    assert "'check_rank_valid': 1" in result["error_message"]


def test_archived_files_can_be_restored_and_imported(run, tmp_path):
    files = [
        make_raw_file(
            f"north/raw/{at(day):%Y-%m-%d/crypto_raw_%Y%m%d_%H%M%S}.json",
            [record("a")] * 3,
        )
        for day in range(3)
    ]
    data_args = ("--data", write_table(tmp_path / "data", "raw_files", files))
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    restore_dir = tmp_path / "back"
    assert run("archive-files", *data_args, *warehouse_args)[1][0]["records"] == 2
    assert (
        run(
            "restore-files",
            *warehouse_args,
            "--target",
            restore_dir,
            "--last-date",
            at().date(),
        )[0]
        == 0
    )
    assert run("import-history", restore_dir, *warehouse_args)[1][0]["records"] == 3


def test_stream_output_and_stored_history_can_be_queried(run, tmp_path):
    data_args = (
        "--data",
        write_table(tmp_path, "market_snapshots", make_snapshot(at(), record("a"))),
    )
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    run("backfill", *data_args, *warehouse_args)
    run("stream", "staging", *data_args, *warehouse_args)
    for args in (("range-report",), ("sql", "SELECT * FROM stream_staging")):
        run(*args, *warehouse_args, "--output", tmp_path / args[0])
        assert pq.read_table(tmp_path / args[0])["id"].to_pylist() == ["a"]


@pytest.mark.parametrize(
    "command",
    [
        "catch-up",
        "backfill",
        "quarantine",
        "mart-history",
        "archive",
        "append-reports",
        "stream feed_gaps",
    ],
)
def test_history_commands_write_to_warehouse(run, odd_dir, tmp_path, command):
    assert run(*command.split(), "--data", odd_dir, "--warehouse", tmp_path)[0] == 0
    assert any(tmp_path.rglob("part-*"))


def test_queries_are_listed_with_descriptions_and_can_be_run(
    run, odd_dir, tmp_path, capsys
):
    assert main(["list"]) == 0
    assert re.findall(r"(?m)^  (\w+): \w", capsys.readouterr().out) == list(QUERIES)
    assert (
        run("query", "check_not_null", "--data", odd_dir, "--output", tmp_path / "out")[
            0
        ]
        == 0
    )
    assert pq.read_table(tmp_path / "out").num_rows == 8
