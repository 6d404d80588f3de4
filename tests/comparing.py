"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb

from coinstrata.portable_sql import statement
from coinstrata.schemas import INPUT_SCHEMAS


def run_sql(query_name, data_dir):
    """Run the named SQL statement in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(statement(query_name)).to_arrow_table()


def _sorted_rows(table):
    """Sort rows by non-double columns first, so floating-point error does not reorder them."""
    double_mask = [str(field.type) == "double" for field in table.schema]

    def sort_key(row):
        exact_values = [
            repr(value) for value, is_double in zip(row, double_mask) if not is_double
        ]
        double_values = [
            value for value, is_double in zip(row, double_mask) if is_double
        ]
        return exact_values, [
            (0, value) if value == value and value is not None else (1, repr(value))
            for value in double_values
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_table(actual, expected):
    """Assert equal schemas and rows in any order, tolerating summation-order error in doubles."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        cells = zip(actual.column_names, actual_row, expected_row)
        differences = {
            name: (left, right)
            for name, left, right in cells
            if not _values_match(left, right)
        }
        assert not differences, f"{differences} in {actual_row}"


def assert_matches_sql(result_df, query_name, data_dir):
    """Assert that a DataFrame matches the named SQL statement run on the tables in ``data_dir``."""
    assert_same_table(result_df.toArrow(), run_sql(query_name, data_dir))


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
