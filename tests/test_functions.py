"""Tests for column expressions against plain Python equivalents. Malformed inputs are synthetic."""

import json
import math
import random
import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coinstrata.functions import json_text, numbers, text, times
from tests.odd_market import (
    INVALID_RESPONSE_BODIES,
    DST_GAP_TIMESTAMP,
    EDGE_CASE_NUMBERS,
    EDGE_CASE_TIMESTAMPS,
)
from tests.tables import make_df, values


def apply_column_function(spark, function, inputs):
    """Apply a column function to the inputs and return the results in input order."""
    df = spark.createDataFrame(pa.table({"at": range(len(inputs)), "value": inputs}))
    return [
        result
        for _, result in sorted(df.select("at", function(F.col("value"))).collect())
    ]


def test_parse_number_accepts_only_finite_decimal_numbers(spark):
    rng = random.Random(0)
    inputs = EDGE_CASE_NUMBERS + ["9" * 309, "0." + "0" * 400 + "1", "1e-999"]
    inputs += [
        "".join(rng.choices("0123456789..eE+- \t\ndfx", k=rng.randint(1, 6)))
        for _ in range(4000)
    ]

    def reference_parse_number(value):
        match = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
            (value or "").strip(" \t\r\n"),
        )
        return float(value) if match and math.isfinite(float(value)) else None

    assert apply_column_function(spark, numbers.parse_number, inputs) == [
        reference_parse_number(value) for value in inputs
    ]


def test_parse_whole_number_accepts_only_32_bit_integers(spark):
    cases = {
        "7": 7,
        " 007 ": 7,
        "10.0": 10,
        "1e2": 100,
        "-2147483648": -(2**31),
        "2147483647": 2**31 - 1,
    }
    cases |= dict.fromkeys(["2147483648", "10.5", "1e999", "1d", "", None])
    assert apply_column_function(
        spark, numbers.parse_whole_number, list(cases)
    ) == list(cases.values())


@pytest.mark.parametrize("precision, scale", [(20, 8), (30, 2), (10, 4), (10, 6)])
def test_to_decimal_uses_shortest_float_representation(spark, precision, scale):
    rng = random.Random(precision + scale)
    limit = 10.0 ** (precision - scale)
    boundary = limit - 10.0**-scale / 2
    doubles = [
        math.nan,
        math.inf,
        2e23,
        1.005,
        -1.00005,
        1e-9,
        limit,
        boundary,
        -boundary,
    ]
    doubles += [
        math.nextafter(start, direction)
        for start in (limit, boundary)
        for direction in (0, math.inf)
    ]
    doubles += [
        float(f"{rng.randrange(10 ** rng.randint(1, 15))}e{rng.randint(-14, 16)}")
        for _ in range(3000)
    ]

    def reference_to_decimal(value):
        if not math.isfinite(value):
            return None
        rounded = Decimal(repr(value)).quantize(
            Decimal(10) ** -scale, ROUND_HALF_UP, Context(99)
        )
        return rounded if rounded.copy_abs() < 10 ** (precision - scale) else None

    expected = [reference_to_decimal(value) for value in doubles]
    actual = apply_column_function(
        spark, lambda value: numbers.to_decimal(value, precision, scale), doubles
    )
    assert actual == expected
    fits = apply_column_function(
        spark, lambda value: numbers.fits_decimal(value, precision, scale), doubles
    )
    assert fits == [value is not None for value in expected]


def test_strip_white_space_matches_python_strip(spark):
    names = [
        f"{chr(code_point)} a{chr(code_point)}b {chr(code_point)}"
        for code_point in range(0x3100)
    ] + ["\ufeffa"]
    assert apply_column_function(spark, text.strip_white_space, names) == [
        name.strip() for name in names
    ]


def test_parse_utc_time_accepts_only_valid_timestamps_in_strict_format(spark):
    valid_cases = {
        "2025-03-09T02:30:00.00025Z": DST_GAP_TIMESTAMP,
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
    }
    cases = valid_cases | dict.fromkeys(EDGE_CASE_TIMESTAMPS[:-1])
    assert apply_column_function(spark, times.parse_utc_time, list(cases)) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "function, expected",
    [
        (times.time_stamp, "20250309_023000"),
        (times.month_label, "2025-03"),
        (
            lambda timestamp: times.floor_time(timestamp, 20),
            datetime(2025, 3, 9, 2, 20),
        ),
        (
            lambda timestamp: times.seconds_between(
                times.day_start(timestamp), timestamp + times.hours(2)
            ),
            16200.00025,
        ),
    ],
)
def test_time_functions_ignore_session_time_zone(spark, function, expected):
    df = make_df(spark, "market_snapshots", [{"fetched_at": DST_GAP_TIMESTAMP}])
    assert values(df, function(F.col("fetched_at"))) == [expected]


def test_time_literal_converts_aware_datetime_to_utc(spark):
    aware_datetime = datetime(2025, 3, 6, 12, tzinfo=timezone(timedelta(hours=2)))
    assert apply_column_function(
        spark, lambda _: times.time_literal(aware_datetime), [0]
    ) == [datetime(2025, 3, 6, 10)]


def test_json_validation_matches_strict_parser(spark):
    rng = random.Random(0)
    document = json.dumps(
        [{"id": 'a\n"é', "n": -1.5e3, "roi": {"x": [1, None, True]}}, {}]
    )
    inputs = INVALID_RESPONSE_BODIES + [
        document,
        "[]",
        " [ ]\n",
        "[{},]",
        '[{"a":NaN}]',
        '[{"a":01}]',
        '[{"a":1,"a":2}]',
    ]
    inputs += [document[:end] for end in range(len(document))]
    for _ in range(2000):
        offset = rng.randrange(len(document) + 1)
        inserted = rng.choice(["", *"[]{},:\"\\' 0e\t"])
        inputs.append(
            document[:offset] + inserted + document[offset + rng.randrange(3) :]
        )

    def try_parse_json(value):
        try:
            return [json.loads(value, parse_constant=int)]
        except (TypeError, ValueError):
            return None

    def count_objects(value):
        (content,) = try_parse_json(value) or [None]
        is_object_array = isinstance(content, list) and all(
            isinstance(item, dict) for item in content
        )
        return len(content) if is_object_array else None

    assert apply_column_function(spark, json_text.is_json, inputs) == [
        try_parse_json(value) is not None for value in inputs
    ]
    assert apply_column_function(spark, json_text.count_json_objects, inputs) == [
        count_objects(value) for value in inputs
    ]
