"""Cross-column and snapshot-level consistency checks on source data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.functions.numbers import parse_number
from coinstrata.operators.joins import broadcast_if_small
from coinstrata.quality.constraints import unpivot_numeric_columns
from coinstrata.runtime import materialize
from coinstrata.schemas import NUMERIC_TEXT_COLUMNS
from coinstrata.sources.tables import read_snapshots


def _consistency_rules(tolerance: float) -> dict[str, Column]:
    """Return cross-column conditions by rule name. A condition is null if an input is missing."""

    def at_most(value: Column, limit: Column) -> Column:
        return value <= limit + tolerance * F.abs(limit)

    price, market_cap, circulating_supply = map(
        F.col, ("current_price", "market_cap", "circulating_supply")
    )
    return {
        "cap_is_price_times_supply": F.abs(market_cap - price * circulating_supply)
        <= tolerance * F.abs(market_cap),
        "circulating_within_total": at_most(circulating_supply, F.col("total_supply")),
        "total_within_max": at_most(F.col("total_supply"), F.col("max_supply")),
        "low_within_high": at_most(F.col("low_24h"), F.col("high_24h")),
        "price_within_all_time_high": at_most(price, F.col("ath")),
        "all_time_low_within_price": at_most(F.col("atl"), price),
    }


def count_inconsistencies(raw_df: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Count violations beyond ``tolerance`` (1% by default) per snapshot and rule, such as a
    market cap that differs from price times supply."""
    rule_counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count(condition).alias("checked_rows"),
            F.count_if(~condition).alias("violations"),
        )
        for name, condition in _consistency_rules(tolerance).items()
    ]
    # Parse without cleaning: defaulting a missing supply to 0 would cause false violations.
    parsed_columns = {name: parse_number(F.col(name)) for name in NUMERIC_TEXT_COLUMNS}
    return (
        raw_df.withColumns(parsed_columns)
        .groupBy("fetched_at")
        .agg(F.array(*rule_counts).alias("rules"))
        .select("fetched_at", F.inline("rules"))
        .withColumn("passed", F.col("violations") == 0)
    )


def check_field_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that prices, supplies and market cap are consistent within each raw row."""
    return count_inconsistencies(read_snapshots(spark, data_dir))


def find_lost_attributes(
    raw_df: DataFrame, min_relative_fill_rate: float = 0.25
) -> DataFrame:
    """Find snapshots in which a numeric column has become almost entirely null or zero.

    Gold does not fail on these; it silently reports heavy market losses or an empty mart. A column
    is flagged when its fill rate is below ``min_relative_fill_rate`` times its fill rate over the
    full history.
    """
    counts_df = materialize(
        unpivot_numeric_columns(raw_df)
        .groupBy("fetched_at", "column_name")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("value") != 0).alias("filled_values"),
        )
    )
    baseline_df = counts_df.groupBy("column_name").agg(
        (F.sum("filled_values") / F.sum("records")).alias("usual_share")
    )
    return (
        counts_df.join(broadcast_if_small(baseline_df), "column_name")
        .filter(
            F.col("filled_values")
            < min_relative_fill_rate * F.col("usual_share") * F.col("records")
        )
        .select("fetched_at", "column_name", "records", "filled_values", "usual_share")
    )


def check_lost_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the source did not stop sending an attribute in any snapshot."""
    return find_lost_attributes(read_snapshots(spark, data_dir))
