"""Data quality reports on market listing responses: records, failures and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.functions.json_text import (
    json_string,
    json_type,
    deduplicate_map_keys,
    parse_json_as,
    tag_strings,
)
from coinstrata.functions.market import SEGMENTS
from coinstrata.functions.numbers import parse_number
from coinstrata.operators.cleaning import REQUIRED_COLUMNS, clean
from coinstrata.operators.gold import in_mart, in_segment
from coinstrata.runtime import materialize
from coinstrata.settings import DEFAULT_RULES
from coinstrata.sources import pages
from coinstrata.sources.pages import FETCH_KEY, PAGE_KEY
from coinstrata.sources.tables import read_table

_CORE_NUMERIC_COLUMNS = (
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "price_change_percentage_24h",
    "price_change_percentage_7d",
    "price_change_percentage_30d",
)


def typed_records(responses: DataFrame) -> DataFrame:
    """Return each record's typed core attributes from the latest valid response per page."""
    attributes = ["id", "symbol", "name", *_CORE_NUMERIC_COLUMNS, "roi", "last_updated"]
    records = pages.read_records(pages.deduplicate_responses(responses), attributes)
    parsed = records.withColumns(
        {name: parse_number(F.col(name)) for name in _CORE_NUMERIC_COLUMNS}
    )
    typed = pages.with_history_types(parsed)
    return typed.withColumn("roi", F.col("roi.times")).withColumnRenamed(
        "roi", "roi_times"
    )


def source_market_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset records in ``api_pages``, including those from incomplete fetches."""
    return typed_records(read_table(spark, data_dir, "api_pages"))


def explain_failures(responses: DataFrame) -> DataFrame:
    """Report why each invalid response failed and whether its page and fetch were recovered."""
    validated = materialize(pages.validate_responses(responses).drop("body"))
    is_valid = F.col("record_count").isNotNull()
    page_status = validated.groupBy(*PAGE_KEY).agg(
        F.bool_or(is_valid).alias("recovered")
    )
    fetch_status = page_status.groupBy(*FETCH_KEY).agg(
        F.bool_and("recovered").alias("fetch_complete")
    )
    return (
        validated.filter(~is_valid)
        .join(page_status, PAGE_KEY)
        .join(fetch_status, FETCH_KEY)
        .select(
            "request_id",
            *PAGE_KEY,
            "http_status",
            pages.failure_reason().alias("reason"),
            "recovered",
            "fetch_complete",
        )
    )


def failed_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed requests and which of them still block a fetch from landing."""
    return explain_failures(read_table(spark, data_dir, "api_pages"))


def discover_attributes(responses: DataFrame) -> DataFrame:
    """Count records per top-level attribute and JSON type, with first and last seen timestamps.

    A new row indicates schema drift: an attribute was added or changed type.
    """
    records = F.explode(
        parse_json_as(tag_strings(F.col("body")), "array<map<string, string>>")
    )
    return (
        pages.deduplicate_responses(responses)
        .select("fetched_at", records.alias("record"))
        .select("fetched_at", F.explode(deduplicate_map_keys(F.col("record"))))
        .groupBy(
            json_string(F.col("key")).alias("attribute"),
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("records"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed payload schema for comparison with the declared schema."""
    return discover_attributes(read_table(spark, data_dir, "api_pages"))


def validate_fetches(
    responses: DataFrame,
    staging_rows: int | None = None,
    mart_rows: int = DEFAULT_RULES.last_mart_rank,
    segment_rows: int = len(SEGMENTS),
    required_nulls: int = 0,
) -> DataFrame:
    """Compare expected and actual counts in each layer for every complete fetch.

    ``staging_rows`` defaults to the number of records requested across the fetch's pages.
    All four checks are reported, whether they pass or fail.
    """
    selected = materialize(pages.select_responses(responses))
    fetches = pages.summarize_fetches(selected).filter("landable")
    landable = pages.join_full_responses(
        responses, selected.join(fetches, FETCH_KEY, "left_semi")
    )

    missing_required = (
        F.col("id").isNull() | F.col("symbol").isNull() | F.col("name").isNull()
    )
    segments = F.collect_set(F.when(in_segment(), F.col("market_cap_category")))
    expected_staging_rows = (
        F.col("records_asked") if staging_rows is None else F.lit(staging_rows)
    )
    checks = {
        "staging_rows": (expected_staging_rows, F.count("*")),
        "mart_rows": (F.lit(mart_rows), F.count_if(in_mart())),
        "segment_rows": (F.lit(segment_rows), F.size(segments)),
        "required_nulls": (F.lit(required_nulls), F.count_if(missing_required)),
    }
    actual_counts = (
        clean(pages.read_records(landable, ["id", *REQUIRED_COLUMNS]))
        .groupBy(*FETCH_KEY)
        .agg(*(actual.cast("long").alias(name) for name, (_, actual) in checks.items()))
    )
    check_structs = [
        F.struct(
            F.lit(name).alias("check_name"),
            expected.cast("long").alias("expected"),
            F.col(name).alias("actual"),
        )
        for name, (expected, _) in checks.items()
    ]
    return (
        actual_counts.join(fetches, FETCH_KEY)
        .select(*FETCH_KEY, F.inline(F.array(*check_structs)))
        .withColumn("passed", F.col("actual") == F.col("expected"))
    )


def layer_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each complete fetch yields all staging rows, 50 mart rows and three segments."""
    return validate_fetches(read_table(spark, data_dir, "api_pages"))
