"""Exchange rates implied by foreign-currency listings and the base-currency price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.functions.numbers import parse_number
from coinstrata.operators.as_of import join_as_of
from coinstrata.operators.medians import aggregate_with_medians
from coinstrata.operators.prices import listed_prices
from coinstrata.runtime import materialize
from coinstrata.settings import BASE_CURRENCY
from coinstrata.sources import pages
from coinstrata.sources.pages import FETCH_KEY
from coinstrata.sources.tables import read_snapshots, read_table


def infer_rates(
    responses: DataFrame, raw: DataFrame, max_age_hours: int = 24
) -> DataFrame:
    """Infer the exchange rate, in base currency per unit, for each foreign-currency fetch.

    An as-of join to the latest base-currency quote gives one implied rate per listed asset. The
    fetch uses the median of those rates, which is robust to a few bad prices.
    """
    foreign_responses = responses.filter(F.col("vs_currency") != BASE_CURRENCY)
    deduplicated = pages.deduplicate_responses(foreign_responses)
    foreign_prices = materialize(
        pages.read_records(deduplicated, ["id", "current_price"])
        .groupBy(*FETCH_KEY, "id")
        .agg(F.max(parse_number(F.col("current_price"))).alias("foreign_price"))
        .filter(F.col("id").isNotNull() & (F.col("foreign_price") > 0))
    )
    base_prices = listed_prices(raw).filter(F.col("price") > 0)
    base_quotes = base_prices.withColumnRenamed("fetched_at", "quote_at")
    joined = join_as_of(
        foreign_prices, base_quotes, "id", "fetched_at", "quote_at", max_age_hours
    )
    rates = joined.select(
        *FETCH_KEY, (F.col("price") / F.col("foreign_price")).alias("rate")
    )
    return aggregate_with_medians(
        materialize(rates.dropna()),
        FETCH_KEY,
        {"base_per_unit": F.col("rate")},
        F.count("*").alias("assets"),
    )


def implied_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the implied USD rate of each foreign-currency listing, for price comparison."""
    responses = read_table(spark, data_dir, "api_pages")
    return infer_rates(responses, read_snapshots(spark, data_dir))
