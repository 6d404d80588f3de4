"""Per-asset price series derived from the raw or cleaned history.

Each starts with an aggregation, so an asset with many rows is reduced before the shuffle. A daily
series has at most one row per date, so windows partitioned by asset are safe from skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coinstrata.functions.numbers import parse_number


def calendar_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-asset range window between two day offsets from the current row's date."""
    day_window = Window.partitionBy("id").orderBy(F.unix_date("market_date"))
    return day_window.rangeBetween(start_offset, end_offset)


def rolling_median(column: str, start_offset: int, end_offset: int) -> Column:
    """Return the median over a ``calendar_window``, using the lower median for even counts."""
    values = F.sort_array(
        F.collect_list(column).over(calendar_window(start_offset, end_offset))
    )
    return F.get(values, F.shiftright(F.size(values) - 1, 1))


def listed_prices(raw: DataFrame) -> DataFrame:
    """Select ``id``, ``fetched_at``, ``price`` from rows with an id, without filtering on price."""
    price = F.col("current_price")
    is_string = ("current_price", "string") in raw.dtypes
    price = (parse_number(price) if is_string else price).alias("price")
    return raw.filter(F.col("id").isNotNull()).select("id", "fetched_at", price)


def market_date() -> Column:
    """Return the snapshot date as ``market_date``."""
    return F.col("fetched_at").cast("date").alias("market_date")


def get_quotes(raw: DataFrame) -> DataFrame:
    """Return the highest positive ``price`` per ``id`` and ``fetched_at``."""
    max_prices = (
        listed_prices(raw)
        .groupBy("id", "fetched_at")
        .agg(F.max("price").alias("price"))
    )
    return max_prices.filter(F.col("price") > 0)


def _last_quote() -> Column:
    # Check the price inside the aggregate so it is parsed once; a filter would parse it again.
    return F.max(F.when(F.col("price") > 0, F.struct("fetched_at", "price")))["price"]


def daily_closes(raw: DataFrame) -> DataFrame:
    """Return the last quote per ``id`` and ``market_date`` as ``close_price``."""
    closes = (
        listed_prices(raw)
        .groupBy("id", market_date())
        .agg(_last_quote().alias("close_price"))
    )
    return closes.filter(F.col("close_price").isNotNull())


def latest_prices(raw: DataFrame) -> DataFrame:
    """Return the latest quote per ``id`` as ``price``; null for assets that were never quoted."""
    return listed_prices(raw).groupBy("id").agg(_last_quote().alias("price"))


def previous_day_value(column: str) -> Column:
    """Return the asset's value on the previous calendar day, or null if that day has no row."""
    date_window = Window.partitionBy("id").orderBy("market_date")
    is_consecutive = (
        F.datediff("market_date", F.lag("market_date").over(date_window)) == 1
    )
    return F.when(is_consecutive, F.lag(column).over(date_window))


def with_daily_return(closes: DataFrame) -> DataFrame:
    """Add ``previous_close`` and ``daily_return`` (a fraction); both are null after a missing day."""
    with_previous = closes.withColumn(
        "previous_close", previous_day_value("close_price")
    )
    return with_previous.withColumn(
        "daily_return", F.col("close_price") / F.col("previous_close") - 1
    )


def daily_returns(raw: DataFrame) -> DataFrame:
    """Return the daily closes with a non-null ``daily_return``."""
    return with_daily_return(daily_closes(raw)).filter(
        F.col("daily_return").isNotNull()
    )


def forward_fill(
    rows: DataFrame, keys: list[str], date_column: str, end_date: Column | None = None
) -> DataFrame:
    """Forward-fill a daily series, repeating each row for every ``market_date`` until the next row.

    A series ends at ``end_date`` if given, otherwise at its last row.
    """
    if end_date is not None:
        rows = rows.filter(F.col(date_column) <= end_date)
    day_before_next = F.date_sub(
        F.lead(date_column).over(Window.partitionBy(*keys).orderBy(date_column)), 1
    )
    last_day = F.coalesce(
        day_before_next, date_column if end_date is None else end_date
    )
    return (
        rows.withColumn("_last_day", last_day)
        .withColumn("market_date", F.explode(F.sequence(date_column, "_last_day")))
        .drop("_last_day")
    )
