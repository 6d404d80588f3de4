"""Record-level lineage from the source through bronze, silver and gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.functions.numbers import parse_number
from coinstrata.operators.cleaning import clean
from coinstrata.operators.gold import in_segment
from coinstrata.operators.joins import broadcast_if_small
from coinstrata.operators.skew import join_salted
from coinstrata.runtime import as_table, materialize
from coinstrata.schemas import NUMERIC_TEXT_COLUMNS
from coinstrata.settings import BASE_CURRENCY, DEFAULT_RULES, MarketRules
from coinstrata.sources import pages
from coinstrata.sources.pages import FETCH_KEY, RECORD_ORIGIN
from coinstrata.sources.tables import read_table


def _bronze_drop_reasons(responses_df: DataFrame, vs_currency: str) -> DataFrame:
    """Return each usable response's ``request_id`` and ``stopped``: the reason it was dropped
    before silver, or null if it was not."""
    validated_df = materialize(pages.validate_responses(responses_df).drop("body"))
    selected_df = pages.select_validated_responses(validated_df)
    fetches_df = pages.summarize_fetches(selected_df).select(*FETCH_KEY, "landable")
    usable_df = validated_df.filter(F.col("record_count").isNotNull())
    drop_reason = (
        F.when(F.col("is_chosen").isNull(), "superseded")
        .when(~F.col("landable"), "fetch_incomplete")
        .when(F.col("vs_currency") != vs_currency, "other_currency")
    )
    return (
        join_salted(usable_df, fetches_df, FETCH_KEY)
        .join(
            selected_df.select("request_id", F.lit(True).alias("is_chosen")),
            "request_id",
            "left",
        )
        .select("request_id", drop_reason.alias("stopped"))
    )


def trace_records(
    responses_df: DataFrame,
    rules: MarketRules = DEFAULT_RULES,
    vs_currency: str = BASE_CURRENCY,
) -> DataFrame:
    """Return one row per record of every usable response, with its ``outcome``: ``published``, or
    the first reason it was excluded from its fetch's mart.

    Records that reached silver also have a ``record_hash`` and ``lost_columns``, which lists the
    numeric columns whose source values were present but failed to parse.
    """
    usable_df = pages.join_full_responses(
        responses_df, _bronze_drop_reasons(responses_df, vs_currency), "stopped"
    )
    records_df = pages.read_records(
        usable_df, ["id", "symbol", "name", *NUMERIC_TEXT_COLUMNS], "stopped"
    )
    raw_values = F.map_from_arrays(
        F.lit(sorted(NUMERIC_TEXT_COLUMNS)), F.array(*sorted(NUMERIC_TEXT_COLUMNS))
    )
    unparseable_values = F.map_filter(
        raw_values, lambda _, text: text.isNotNull() & parse_number(text).isNull()
    )
    reached_silver = F.col("stopped").isNull()
    max_rank = rules.last_mart_rank
    mart_drop_reason = (
        F.when(~in_segment(), "unranked")
        .when(F.col("market_cap_rank") > max_rank, f"outside_top_{max_rank}")
        .when(F.col("market_cap").isNull(), "cap_missing")
    )
    lineage_df = as_table(
        clean(
            records_df.withColumn(
                "lost", F.array_join(F.map_keys(unparseable_values), ",")
            ),
            rules=rules,
        ).select(
            *RECORD_ORIGIN,
            "id",
            F.coalesce("stopped", mart_drop_reason).alias("outcome"),
            F.when(reached_silver, F.col("record_hash")).alias("record_hash"),
            F.when(reached_silver, F.col("lost")).alias("lost_columns"),
        )
    )

    mart_rows_by_fetch = lineage_df.filter(F.col("outcome").isNull()).groupBy(
        "fetched_at"
    )
    blocked_fetches_df = mart_rows_by_fetch.agg(
        (F.count("*") > F.count_distinct("id")).alias("blocked")
    ).filter("blocked")
    outcome = F.coalesce(
        "outcome", F.when(F.col("blocked"), "mart_blocked"), F.lit("published")
    )
    flagged_df = lineage_df.join(
        broadcast_if_small(blocked_fetches_df), "fetched_at", "left"
    )
    return flagged_df.withColumn("outcome", outcome).select(lineage_df.columns)


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's pipeline outcome or drop reason, and the columns lost in cleaning."""
    return trace_records(read_table(spark, data_dir, "api_pages"))
