"""Parse recorded responses from the paginated market listing API into asset records.

A *response* is the result of one request for one page. A *fetch* is all responses with the same
``fetched_at`` and ``vs_currency``. Responses are selected using a few narrow columns, and only the
selected bodies are fully parsed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.json_text import (
    count_json_objects,
    deduplicate_map_keys,
    parse_json_as,
)
from coinstrata.functions.numbers import parse_number
from coinstrata.operators.joins import broadcast_if_small
from coinstrata.schemas import RECORD_ATTRIBUTES, ddl

FETCH_KEY = ["fetched_at", "vs_currency"]
PAGE_KEY = [*FETCH_KEY, "page"]
HTTP_OK = 200

RECORD_ORIGIN = {
    "request_id": "bigint",
    "item_index": "int",
    "fetched_at": "timestamp_ntz",
    "vs_currency": "string",
    "page": "int",
}
# Landed record schema: source metadata, declared attributes as strings, and undeclared attributes.
LANDED_RECORD_COLUMNS = {
    **RECORD_ORIGIN,
    **dict.fromkeys(RECORD_ATTRIBUTES, "string"),
    "other_attributes": "map<string, string>",
}


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add ``record_count``, which is null for invalid responses.

    A valid response has status 200 and a body that is a JSON array of objects, possibly empty.
    """
    is_ok = F.col("http_status") == HTTP_OK
    return responses.withColumn(
        "record_count", F.when(is_ok, count_json_objects(F.col("body")))
    )


def failure_reason() -> Column:
    """Return the failure reason for a response already known to be invalid."""
    status = F.col("http_status")
    return (
        F.when(status.isNull(), "timeout")
        .when(status != HTTP_OK, "http_error")
        .otherwise("bad_body")
    )


def select_responses(responses: DataFrame) -> DataFrame:
    """Return one row per page with its response count and the ``request_id``, ``per_page`` and
    ``record_count`` of its latest valid response, or nulls if it has none."""
    return select_validated_responses(validate_responses(responses))


def select_validated_responses(validated: DataFrame) -> DataFrame:
    """Like ``select_responses``, but for responses that already have ``record_count``."""
    valid_request_id = F.when(F.col("record_count").isNotNull(), F.col("request_id"))
    return validated.groupBy(*PAGE_KEY).agg(
        F.max(valid_request_id).alias("request_id"),
        F.max_by("per_page", valid_request_id).alias("per_page"),
        F.max_by("record_count", valid_request_id).alias("record_count"),
        F.count("*").alias("responses"),
    )


def summarize_fetches(selected: DataFrame) -> DataFrame:
    """Return one row per fetch, marked ``landable`` if it has records and no missing pages.

    ``revision`` is the fetch's response count, so it increases with each late-arriving response.
    """
    return (
        selected.groupBy(*FETCH_KEY)
        .agg(
            F.count_if(F.col("request_id").isNull()).alias("missing_pages"),
            F.sum("per_page").alias("records_asked"),
            F.sum("record_count").alias("records"),
            F.sum("responses").alias("revision"),
        )
        .withColumn("landable", (F.col("missing_pages") == 0) & (F.col("records") > 0))
    )


def join_full_responses(
    responses: DataFrame, selected: DataFrame, *columns: str | Column
) -> DataFrame:
    """Join full responses to ``selected`` on ``request_id``, adding ``columns`` from ``selected``.

    Response bodies are not shuffled as long as the IDs are small enough to broadcast.
    """
    return responses.join(
        broadcast_if_small(selected.select("request_id", *columns)), "request_id"
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Return the latest valid response for each page that has one."""
    return join_full_responses(responses, select_responses(responses))


def _explode_records(responses: DataFrame, item_type: str) -> DataFrame:
    records = parse_json_as(F.col("body"), f"array<{item_type}>")
    exploded = responses.select("*", F.posexplode(records).alias("at", "item"))
    return exploded.withColumn("item_index", F.col("at") + 1)


def read_records(
    responses: DataFrame,
    attributes: Iterable[str] = RECORD_ATTRIBUTES,
    *extra_columns: str,
) -> DataFrame:
    """Explode valid responses into one row per record, with ``attributes`` as strings.

    Strings preserve quoted and unquoted numbers, nested values as JSON, and unparseable values.
    """
    fields = ", ".join(f"`{name}`: string" for name in attributes)
    items = _explode_records(responses, f"struct<{fields}>")
    return items.select(*RECORD_ORIGIN, "item.*", *extra_columns)


def _select_landed_columns(items: DataFrame, *extra_columns: str) -> DataFrame:
    declared = [F.expr(f"item['{name}'] AS {name}") for name in RECORD_ATTRIBUTES]
    undeclared = F.map_filter("item", lambda name, _: ~name.isin(*RECORD_ATTRIBUTES))
    items = items.withColumn("item", deduplicate_map_keys(F.col("item")))
    return items.select(
        *RECORD_ORIGIN, *declared, undeclared.alias("other_attributes"), *extra_columns
    )


def records_to_land(responses: DataFrame, *extra_columns: str) -> DataFrame:
    """Like ``read_records``, but preserve undeclared attributes in ``other_attributes``."""
    return _select_landed_columns(
        _explode_records(responses, "map<string, string>"), *extra_columns
    )


def unpack_records(df: DataFrame) -> DataFrame:
    """Parse the JSON object in ``record`` into the same columns as ``records_to_land``."""
    item = parse_json_as(F.col("record"), "map<string, string>")
    return _select_landed_columns(df.withColumn("item", item))


def with_history_types(records: DataFrame) -> DataFrame:
    """Cast string attributes to their types in the raw history schema."""
    casts = {
        name: parse_number(F.col(name))
        for name, data_type in RECORD_ATTRIBUTES.items()
        if data_type == "double"
    }
    roi_fields = dict.fromkeys(("times", "currency", "percentage"), "string")
    roi = parse_json_as(F.col("roi"), ddl(roi_fields))
    casts["roi"] = F.when(
        F.col("roi").startswith("{"),
        F.struct(
            parse_number(roi["times"]).alias("times"),
            roi["currency"].alias("currency"),
            parse_number(roi["percentage"]).alias("percentage"),
        ),
    )
    string_columns = {
        name for name, data_type in records.dtypes if data_type == "string"
    }
    return records.withColumns(
        {name: expr for name, expr in casts.items() if name in string_columns}
    )
