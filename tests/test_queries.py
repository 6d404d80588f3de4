"""Tests that catalog queries match their reference SQL and avoid expensive plan operators."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from coinstrata.catalog import QUERIES
from coinstrata.portable_sql import has_statement
from tests.comparing import assert_same_table, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
CASES = [
    *(("sample", name) for name in QUERIES_WITH_SQL),
    *(("odd", name) for name in QUERIES_WITH_SQL),
]


def get_spark_plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture(scope="module")
def plans_of(spark):
    """Yield a context manager that captures the plan of each write and checkpoint in a test case.

    Plans are keyed by a local property, which Spark propagates to child threads and streams.
    """
    plans, sc = defaultdict(list), spark.sparkContext

    def with_plan_capture(action, get_df):
        def wrapper(instance, *args, **kwargs):
            plans[sc.getLocalProperty("case")].append(get_spark_plan(get_df(instance)))
            return action(instance, *args, **kwargs)

        return wrapper

    @contextmanager
    def capture_plans(case_id):
        sc.setLocalProperty("case", case_id)
        yield plans[case_id]

    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            with_plan_capture(dataframe_cls.checkpoint, lambda df: df),
        )
        for name in ("parquet", "save"):
            write = with_plan_capture(
                getattr(DataFrameWriter, name), lambda writer: writer._df
            )
            patch.setattr(DataFrameWriter, name, write)
        yield capture_plans


@pytest.fixture(scope="module")
def outcomes(request, plans_of, spark, spread_out, sample_dir, odd_dir, empty_dir):
    """Run the selected cases in a thread pool, since one small query leaves most cores idle."""
    inputs = {
        "sample": (spark, sample_dir),
        "odd": (spread_out, odd_dir),
        "empty": (spark, empty_dir),
    }

    def run_case(tables, name):
        with plans_of(f"{tables}:{name}") as plans:
            result_df = QUERIES[name](*inputs[tables])
        return [*plans, get_spark_plan(result_df)], result_df.toArrow()

    selected_items = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item: pool.submit(run_case, **item.callspec.params) for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables, name", CASES)
def test_query_matches_reference_sql(request, outcomes, tables, name):
    plans, actual = outcomes[request.node].result()
    assert not re.findall("CartesianProduct|NestedLoopJoin|EvalPython", "".join(plans))
    assert_same_table(actual, run_sql(name, request.getfixturevalue(f"{tables}_dir")))


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_statement(name)])
def test_query_without_sql_handles_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).isEmpty()


def test_plan_capture_includes_streaming_micro_batches(spark, odd_dir, plans_of):
    with plans_of("candles") as plans:
        QUERIES["stream_tick_candles"](spark, odd_dir)
    assert "period_start" in "".join(plans)
