"""Numeric parsing, validation and conversion."""

from __future__ import annotations

import math
from decimal import Decimal, localcontext

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts 'NaN', '1d' and '0x1p3'. With input restricted to these characters,
# it accepts exactly the decimal numbers.
_NUMERIC_TEXT_PATTERN = r"\A[-+.0123456789eE \t\r\n]++\z"

# Fast path for the usual rank format, which needs no intermediate cast to double.
_PLAIN_INTEGER_PATTERN = r"\A[0123456789]{1,9}+\z"

# At or above this magnitude, the JVM may format a double with more digits than its shortest form.
_LONG_DIGITS_FROM = 1e15


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Null returns null."""
    return F.abs(number) < math.inf


def is_positive_finite(number: Column) -> Column:
    """Check that a number is positive and finite, using predicates that push down to the scan.

    Spark orders NaN above infinity, so the upper bound excludes both.
    """
    return (number > 0) & (number < math.inf)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null.

    Modulo infinity leaves finite numbers unchanged and turns the rest into NaN. Unlike a
    conditional, it references ``number`` once, which keeps the generated code small enough for
    the JVM to compile.
    """
    return F.nanvl(number % math.inf, F.lit(None))


def _to_double(text: Column) -> Column:
    return F.when(text.rlike(_NUMERIC_TEXT_PATTERN), text).try_cast("double")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number such as ``' 12.5'`` or ``'4.1e-7'``; null if invalid."""
    return finite_or_null(_to_double(text))


def to_exact_int(number: Column) -> Column:
    """Cast a double to a 32-bit integer; null if it has a fractional part or is out of range."""
    return F.when(number % 1 == 0, number.try_cast("int"))


def parse_whole_number(text: Column) -> Column:
    """Parse text such as ``'7'``, ``'10.0'`` or ``'1e2'`` as an integer; null if invalid."""
    fast_path = F.when(text.rlike(_PLAIN_INTEGER_PATTERN), text.try_cast("int"))
    return fast_path.otherwise(to_exact_int(_to_double(text)))


def percent_above(value: Column, base: Column) -> Column:
    """Return the percentage change from ``base`` to ``value``, or null if ``base`` is zero."""
    return F.try_divide(value - base, base) * 100


def fits_decimal(number: Column, precision: int, scale: int) -> Column:
    """Check that a double is finite and fits ``decimal(precision, scale)`` after rounding."""
    with localcontext(prec=precision + 2):
        overflow_threshold = (
            Decimal(10) ** (precision - scale) - Decimal(10) ** -scale / 2
        )
    limit = float(overflow_threshold)
    if Decimal(repr(limit)) < overflow_threshold:
        limit = math.nextafter(limit, math.inf)
    return F.abs(number) < limit


def to_decimal(number: Column, precision: int, scale: int) -> Column:
    """Convert a double to a decimal using its shortest round-trip representation.

    Ties round away from zero, and overflow returns null.
    """
    decimal_type = f"decimal({precision},{scale})"
    if 10 ** (precision - scale) <= _LONG_DIGITS_FROM:
        return number.try_cast(decimal_type)
    candidates = F.array(
        *(F.format_string(f"%.{digits - 1}e", number) for digits in (15, 16, 17))
    )
    shortest = F.get(
        F.filter(candidates, lambda text: text.try_cast("double") == number), 0
    )
    return F.when(
        F.abs(number) >= _LONG_DIGITS_FROM, shortest.try_cast(decimal_type)
    ).otherwise(number.try_cast(decimal_type))
