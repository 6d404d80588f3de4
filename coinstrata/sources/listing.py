"""Spark data source for the paginated market listing API.

The source yields raw responses with the ``api_pages`` schema. It does not validate them or raise
on failed requests: timeouts and HTTP errors are emitted as rows for the bronze layer to handle.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from http.client import HTTPException

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from coinstrata.functions.times import time_literal
from coinstrata.schemas import INPUT_SCHEMAS
from coinstrata.sources.tables import (
    DATE_PARTITION_COLUMN,
    append_fetches,
    read_if_present,
    table_path,
)

# Pickle the classes below by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PER_PAGE = 250

# Request path for one page, sorted by market cap descending, with 24h, 7d and 30d price changes.
_PAGE_REQUEST = (
    "/coins/markets?vs_currency={vs_currency}&order=market_cap_desc&per_page={per_page}"
    "&page={page}&sparkline=false&price_change_percentage=24h,7d,30d"
)


def page_url_template(address: str) -> str:
    """Append the default request path to ``address`` unless it already contains ``{page}``."""
    return address if "{page}" in address else address.rstrip("/") + _PAGE_REQUEST


def _request(url: str, timeout: float) -> tuple[int | None, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status or 200, response.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", "replace")
    except (OSError, HTTPException):
        return None, None


class _ListingReader(DataSourceReader):
    def __init__(self, options):
        self.url_template = options["url_template"]
        self.fetched_at = datetime.fromisoformat(options["fetched_at"])
        self.currencies = options["currencies"].split(",")
        self.pages = int(options["pages"])
        self.per_page = int(options["per_page"])
        self.timeout = float(options["timeout_seconds"])
        self.connections = int(options["connections"])
        self.requests_per_minute = float(options["requests_per_minute"])
        self.first_request_id = int(options["first_request_id"])

    def partitions(self) -> list[InputPartition]:
        num_requests = len(self.currencies) * self.pages
        num_partitions = min(self.connections, num_requests)
        return [
            InputPartition(range(i, num_requests, num_partitions))
            for i in range(num_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        start_time = time.monotonic()
        for index in partition.value:
            scheduled_time = start_time + index * 60 / self.requests_per_minute
            time.sleep(max(0.0, scheduled_time - time.monotonic()))
            currency = self.currencies[index // self.pages]
            page = index % self.pages + 1
            url = self.url_template.format(
                vs_currency=urllib.parse.quote(currency, safe=""),
                page=page,
                per_page=self.per_page,
            )
            status, body = _request(url, self.timeout)
            request = (self.first_request_id + index, self.fetched_at, currency, page)
            yield *request, self.per_page, datetime.now(UTC).replace(
                tzinfo=None
            ), status, body


class MarketListing(DataSource):
    """``spark.read.format("market_listing")``: one row per requested currency and page."""

    @classmethod
    def name(cls) -> str:
        return "market_listing"

    def schema(self) -> str:
        return INPUT_SCHEMAS["api_pages"]

    def reader(self, schema) -> DataSourceReader:
        return _ListingReader(self.options)


def read_recorded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``api_pages`` table, returning an empty DataFrame before the first fetch."""
    path = table_path(data_dir, "api_pages")
    return read_if_present(spark, path, INPUT_SCHEMAS["api_pages"]).drop(
        DATE_PARTITION_COLUMN
    )


def next_request_id(spark: SparkSession, data_dir: str) -> int:
    """Return the highest recorded request ID plus one. Assumes the table has a single writer."""
    return (
        read_recorded_responses(spark, data_dir).agg(F.max("request_id")).first()[0]
        or 0
    ) + 1


def record_fetch(
    spark: SparkSession,
    data_dir: str,
    address: str,
    fetched_at: datetime,
    *,
    currencies: Sequence[str] = ("usd",),
    pages: int = 1,
    per_page: int = 100,
    timeout_seconds: float = 30,
    connections: int = 4,
    requests_per_minute: float = 50,
) -> DataFrame:
    """Request the listing, append the responses to ``api_pages`` and return that fetch's rows.

    ``address`` is the API's base URL, or a template with ``{vs_currency}``, ``{page}`` and
    ``{per_page}``. At most ``connections`` requests run concurrently, throttled to the API's rate
    limit. Calling again with the same ``fetched_at`` records a retry.
    """
    if (
        not 1 <= per_page <= MAX_PER_PAGE
        or pages < 1
        or connections < 1
        or not currencies
    ):
        raise ValueError(
            f"ask for a currency and at least one page of 1 to {MAX_PER_PAGE} records"
        )
    if requests_per_minute <= 0:
        raise ValueError("requests_per_minute must be positive")

    # Registration fails if a different session is active and has already registered this name.
    spark.sparkContext._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
        spark._jsparkSession
    )
    spark.dataSource.register(MarketListing)
    responses = spark.read.format(MarketListing.name()).load(
        url_template=page_url_template(address),
        fetched_at=fetched_at.isoformat(),
        currencies=",".join(currencies),
        pages=pages,
        per_page=per_page,
        timeout_seconds=timeout_seconds,
        connections=connections,
        requests_per_minute=requests_per_minute,
        first_request_id=next_request_id(spark, data_dir),
    )
    append_fetches(responses, table_path(data_dir, "api_pages"))
    recorded_responses = read_recorded_responses(spark, data_dir)
    return recorded_responses.filter(F.col("fetched_at") == time_literal(fetched_at))
