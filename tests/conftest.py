"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from coinstrata.catalog import QUERIES
from coinstrata.operators.skew import GROUP_LIMIT_SETTING
from coinstrata.runtime import LOW_OVERHEAD_SETTINGS
from coinstrata.schemas import INPUT_SCHEMAS
from coinstrata.sources.warehouse import Warehouse
from tests.odd_market import write_edge_case_tables
from tests.tables import values, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session that retries failed tasks once. It uses a time zone with daylight saving time
    because results must not depend on the session time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*,2]")
        .config(map=LOW_OVERHEAD_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "catalog"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread_out(spark):
    """A session with a low skew threshold and no partition coalescing or automatic broadcast joins,
    so small inputs exercise the same code paths as large ones."""
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, 20)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def small_workers(spark, monkeypatch):
    """A new session whose ``mapInArrow`` tasks fail if an input or output batch exceeds 8 MiB."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 8 * 1024**2:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    def map_with_size_limit(df, func, schema):
        return map_in_arrow(
            df,
            lambda batches: check_batch_sizes(func(check_batch_sizes(batches))),
            schema,
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_size_limit)
    return spark.newSession()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of input tables at scale factor 0.01."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def larger_dir():
    """Directory of input tables at scale factor 0.1."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Directory of small edge-case tables with nulls, duplicates, ties and malformed values."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Directory with an empty version of every input table."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in INPUT_SCHEMAS:
        write_table(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def any_dir(request):
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def report(spark, tmp_path_factory):
    """A helper that runs a named query on the given rows, plus any tables passed by keyword, and
    returns the values of the requested columns (all by default)."""

    def run_query(query_name, rows, *columns, table="market_snapshots", **other_tables):
        data_dir = tmp_path_factory.mktemp("tables")
        for table_name, table_rows in {table: rows, **other_tables}.items():
            write_table(data_dir, table_name, table_rows)
        result_df = QUERIES[query_name](spark, str(data_dir))
        return values(result_df, *(columns or result_df.columns))

    return run_query


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
