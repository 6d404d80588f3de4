"""Tests that growing tables are partitioned by date and that reads prune unneeded partitions."""

import re

import pyarrow.parquet as pq
import pytest

from coinstrata.analytics.ranges import report_range
from coinstrata.catalog import QUERIES
from coinstrata.cli import main
from coinstrata.plans.backfill import backfill_history, read_cleaned_history
from coinstrata.settings import DEFAULT_RUN_TIME
from coinstrata.sources.tables import Inputs, append_fetches, read_snapshots, table_path
from coinstrata.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.tables import at, make_df, record, make_snapshot, values

TIMES = [at(0), at(1), at(2), at(2, hours=3)]


def get_partition_filters(df):
    return re.findall(r"PartitionFilters: \[(.*)\]", get_physical_plan(df))


@pytest.fixture(scope="module")
def dated_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("dated"))
    rows = [
        row
        for index, fetched_at in enumerate(TIMES)
        for row in make_snapshot(fetched_at, record(f"{index}"))
    ]
    append_fetches(
        make_df(spark, "market_snapshots", rows),
        table_path(data_dir, "market_snapshots"),
    )
    return data_dir


@pytest.fixture(scope="module")
def backfilled(spark, odd_dir, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("backfilled"))
    backfill_history(warehouse, read_snapshots(spark, odd_dir), DEFAULT_RUN_TIME)
    return warehouse


def test_stream_reads_date_partitions(spark, dated_dir):
    assert (
        values(QUERIES["stream_staging_upsert"](spark, dated_dir), "fetched_at")
        == TIMES
    )


def test_query_filters_by_date_range(spark, dated_dir, tmp_path):
    date_args = ["--first-date", "2025-01-28", "--last-date", "2025-01-28"]
    output_args = ["--output", str(tmp_path / "out")]
    assert (
        main(
            ["query", "summary_history", "--data", dated_dir, *date_args, *output_args],
            spark,
        )
        == 0
    )
    assert pq.read_table(tmp_path / "out")["fetched_at"].to_pylist() == [at(1)]


@pytest.mark.parametrize(
    "name", ["mart_history", "segment_history", "max_drawdown", "history_range_report"]
)
def test_reports_on_stored_history_skip_string_parsing(
    spark, odd_dir, backfilled, name
):
    report_df = QUERIES[name](
        spark, Inputs("no such folder", cleaned=read_cleaned_history(backfilled))
    )
    assert "RLIKE" not in get_physical_plan(report_df)
    assert_matches_sql(report_df, name, odd_dir)


def test_range_report_prunes_date_partitions(backfilled):
    history_df = read_cleaned_history(backfilled)
    first_date = at(3).date()
    last_date = at(6).date()
    report_df = report_range(history_df, first_date, last_date)
    assert all(
        f">= {first_date}" in filters and f"<= {last_date}" in filters
        for filters in get_partition_filters(report_df)
    )
    in_range = [
        first_date <= day <= last_date
        for day in values(history_df.dropna(subset="id"), "snapshot_date")
    ]
    assert sum(values(report_df, "records")) == sum(in_range) > 0
