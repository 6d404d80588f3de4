"""Silver layer cleaning, implemented as a single projection over raw rows with no shuffle."""

from __future__ import annotations

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.functions import market, numbers
from coinstrata.functions.text import stable_hash, strip_white_space
from coinstrata.functions.times import parse_utc_time, time_literal
from coinstrata.schemas import (
    DECLARED_TYPES,
    NUMERIC_TEXT_COLUMNS,
    STAGING_COLUMNS,
    TIMESTAMP,
    Numeric,
    Varchar,
)
from coinstrata.settings import DEFAULT_RULES, DEFAULT_RUN_TIME, MarketRules
from coinstrata.sources.tables import Inputs, read_snapshots, read_stored_history

# Input columns required for cleaning. They are nullable, and all other columns are optional.
REQUIRED_COLUMNS = (
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "total_supply",
    "max_supply",
    "ath",
)


class MissingColumnsError(ValueError):
    """Raised when the raw input is missing a required column."""


# Building an expression takes many JVM calls, so the expressions below are cached.
@cache
def _as_number(name: str, data_type: str) -> Column:
    column = F.col(name)
    is_rank = name == "market_cap_rank"
    if data_type == "string":
        return (
            numbers.parse_whole_number(column)
            if is_rank
            else numbers.parse_number(column)
        )
    number = numbers.finite_or_null(column.cast("double"))
    return numbers.to_exact_int(number) if is_rank else number


@cache
def _normalized_and_derived_columns(rules: MarketRules) -> dict[str, Column]:
    price = F.col("current_price")
    high = F.col("high_24h")
    low = F.col("low_24h")
    return {
        "symbol": F.upper("symbol"),
        "name": strip_white_space(F.col("name")),
        "market_cap_category": market.size_category(F.col("market_cap_rank"), rules),
        "price_volatility_24h": market.range_volatility(high, low, price),
        "distance_from_ath_pct": market.distance_from_high(price, F.col("ath")),
        "volume_to_mcap_ratio": market.volume_ratio(
            F.col("total_volume"), F.col("market_cap")
        ),
    }


def _with_codegen_barrier(column: Column) -> Column:
    """Wrap ``column`` in a no-op that disables whole-stage codegen for its projection.

    Whole-stage codegen fuses all numeric parsing into one method, which takes the JVM so long to
    compile that cleaning runs at half speed. Spark excludes projections containing a lambda from
    whole-stage codegen and generates small methods instead.
    """
    return F.transform(F.array(column), lambda x: x)[0]


def clean(
    raw: DataFrame,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: MarketRules = DEFAULT_RULES,
) -> DataFrame:
    """Parse numbers, fill defaults, normalize strings and add the six derived staging columns.

    No rows are dropped, and unrecognized columns pass through unchanged.
    """
    dtypes = dict(raw.dtypes)
    if missing := [name for name in REQUIRED_COLUMNS if name not in dtypes]:
        raise MissingColumnsError(
            f"the raw rows lack these columns: {', '.join(missing)}"
        )

    parsed = {
        name: _as_number(name, dtypes[name])
        for name in NUMERIC_TEXT_COLUMNS
        if name in dtypes
    }
    defaults = {
        "total_supply": rules.missing_supply,
        "max_supply": rules.missing_supply,
        "market_cap_rank": rules.missing_rank,
    }
    parsed |= {
        name: F.coalesce(parsed[name], F.lit(value)) for name, value in defaults.items()
    }
    # Only full-row reads need this column, so narrower queries prune it and keep whole-stage codegen.
    parsed["total_supply"] = _with_codegen_barrier(parsed["total_supply"])

    # The hash is computed in the same projection as normalization, so it uses the raw symbol.
    hash_columns = [F.col(name) for name in ("id", "symbol") if name in dtypes]
    audit_columns = {
        "processed_at": time_literal(run_time),
        "record_hash": stable_hash(*hash_columns),
    }
    return raw.withColumns(parsed).withColumns(
        _normalized_and_derived_columns(rules) | audit_columns
    )


def load_cleaned_history(
    spark: SparkSession, data_dir: str | Inputs, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load the stored cleaned history if the inputs specify one; otherwise clean all snapshots."""
    stored = read_stored_history(data_dir)
    return (
        clean(read_snapshots(spark, data_dir), run_time) if stored is None else stored
    )


def to_staging(cleaned: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns`` followed by the available staging columns in schema order."""
    available = set(cleaned.columns)
    return cleaned.select(
        *leading_columns, *(name for name in STAGING_COLUMNS if name in available)
    )


def overflow_conditions(staging: DataFrame) -> dict[str, Column]:
    """Return an overflow predicate for each column with a declared length or precision."""
    conditions = {}
    for name in staging.columns:
        match DECLARED_TYPES.get(name):
            case Varchar(length):
                conditions[name] = F.length(name) > length
            case Numeric(precision, scale):
                conditions[name] = ~numbers.fits_decimal(F.col(name), precision, scale)
    return conditions


def to_declared_types(staging: DataFrame) -> DataFrame:
    """Cast to the declared decimal, timestamp and varchar types, nulling values that do not fit.

    Use this for export only. The gold layer reads the doubles, since rounding first would move
    values across band thresholds.
    """
    converted = {}
    for name, data_type in staging.dtypes:
        column = F.col(name)
        match DECLARED_TYPES.get(name):
            case Varchar(length):
                converted[name] = F.when(F.length(column) <= length, column)
            case Numeric(precision, scale):
                converted[name] = numbers.to_decimal(column, precision, scale)
            case declared_type if declared_type == TIMESTAMP and data_type == "string":
                converted[name] = parse_utc_time(column)
    return staging.withColumns(converted)
