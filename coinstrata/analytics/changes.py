"""Change data capture between snapshots and point-in-time views of the market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstrata.functions.times import day_start, month_label
from coinstrata.operators.cleaning import clean, load_cleaned_history
from coinstrata.operators.gold import SNAPSHOT_KEY, build_segments, in_mart
from coinstrata.operators.joins import broadcast_if_small
from coinstrata.operators.ordered import bucket_by_day, stretches, with_previous_row
from coinstrata.operators.snapshots import consecutive_snapshots, deduplicate_assets
from coinstrata.sources.tables import read_snapshots


def _latest_snapshot_per_day(raw: DataFrame) -> DataFrame:
    """Map each end-of-day midnight (``as_of``) to the latest ``fetched_at`` at or before it."""
    days = raw.groupBy(F.col("fetched_at").cast("date").alias("day")).agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    days = days.withColumn("next", F.lead("first").over(Window.orderBy("day")))
    next_day = F.date_add("day", 1)
    midnights = F.sequence(next_day, F.coalesce(F.col("next").cast("date"), next_day))
    as_of = day_start(F.col("midnight"))
    snapshot_time = F.when(F.col("next") == as_of, F.col("next")).otherwise(
        F.col("last")
    )
    return days.withColumn("midnight", F.explode(midnights)).select(
        as_of.alias("as_of"), snapshot_time.alias("fetched_at")
    )


def get_midnight_snapshots(raw: DataFrame) -> DataFrame:
    """Return the cleaned rows of the latest snapshot as of each midnight."""
    as_of_rows = raw.join(
        broadcast_if_small(_latest_snapshot_per_day(raw)), "fetched_at"
    )
    return clean(as_of_rows).select(
        "as_of",
        "fetched_at",
        "id",
        "symbol",
        "current_price",
        "market_cap",
        "market_cap_rank",
        "market_cap_category",
    )


def market_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time view of the market at each midnight in the history."""
    return get_midnight_snapshots(read_snapshots(spark, data_dir))


def _pair_consecutive_snapshots(
    df: DataFrame, snapshot_pairs: DataFrame, values: Column, agg_func
) -> DataFrame:
    """Return ``old`` and ``new`` values for each id in either of two consecutive snapshots.

    Each row joins to one pair as the new side and to the next as the old side. A single
    aggregation then matches the two sides and resolves duplicate ids with ``agg_func``.
    """
    previous = F.col("previous_fetched_at")
    current = F.col("fetched_at")
    pair_sides = F.array(
        F.struct(previous.alias("row_at"), F.lit(False).alias("is_new")),
        F.struct(current.alias("row_at"), F.lit(True).alias("is_new")),
    )
    is_new = F.col("is_new")
    return (
        df.filter(F.col("id").isNotNull())
        .select(current.alias("row_at"), "id", values.alias("values"))
        .join(
            broadcast_if_small(snapshot_pairs.select("*", F.inline(pair_sides))),
            "row_at",
        )
        .groupBy("fetched_at", "id", "previous_fetched_at")
        .agg(
            agg_func(F.when(~is_new, F.col("values"))).alias("old"),
            agg_func(F.when(is_new, F.col("values"))).alias("new"),
        )
    )


def build_change_feed(cleaned: DataFrame) -> DataFrame:
    """Return the assets added, removed, or changed in price, market cap or rank per snapshot."""
    tracked_columns = {
        "price": "current_price",
        "market_cap": "market_cap",
        "rank": "market_cap_rank",
    }
    values = F.struct("current_price", "market_cap", "total_volume", "market_cap_rank")
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(
            old.dropFields("total_volume") != new.dropFields("total_volume"), "changed"
        )
    )
    diff_columns = [
        F.col(side)[column].alias(f"{side}_{name}")
        for name, column in tracked_columns.items()
        for side in ("old", "new")
    ]
    return (
        _pair_consecutive_snapshots(
            cleaned, consecutive_snapshots(cleaned), values, F.max
        )
        .select(
            "fetched_at",
            "id",
            "previous_fetched_at",
            change_type.alias("change_type"),
            *diff_columns,
        )
        .filter(F.col("change_type").isNotNull())
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed between consecutive snapshots for incremental consumers."""
    return build_change_feed(load_cleaned_history(spark, data_dir))


def find_mart_entries_and_exits(cleaned: DataFrame) -> DataFrame:
    """Return the assets entering or leaving the mart per snapshot, with their rank as members."""
    members = cleaned.filter(in_mart())
    rank = F.col("market_cap_rank")
    old, new = F.col("old"), F.col("new")
    return (
        _pair_consecutive_snapshots(
            members, consecutive_snapshots(cleaned), rank, F.min
        )
        .filter(old.isNull() | new.isNull())
        .select(
            "fetched_at",
            "id",
            "previous_fetched_at",
            F.when(old.isNull(), "entered").otherwise("left").alias("movement"),
            F.coalesce(old, new).alias("member_rank"),
        )
    )


def mart_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the membership changes of the top-50 mart over the full history."""
    return find_mart_entries_and_exits(load_cleaned_history(spark, data_dir))


def build_identity_history(cleaned: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each asset's symbol and name, with numbered versions."""
    identity_columns = ["symbol", "name"]
    identities = deduplicate_assets(cleaned, *identity_columns).dropna(
        subset=identity_columns
    )
    versions = stretches(
        bucket_by_day(identities, cleaned), ["id"], ["fetched_at"], identity_columns
    )
    return versions.select(
        "id",
        F.col("number").cast("int").alias("version_number"),
        *identity_columns,
        F.col("first.fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"),
        F.col("length").alias("snapshots"),
    )


def asset_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's symbol and name history, for interpreting older reports."""
    return build_identity_history(load_cleaned_history(spark, data_dir))


def count_transitions(cleaned: DataFrame) -> DataFrame:
    """Count monthly market cap category transitions between an asset's consecutive observations."""
    observations = deduplicate_assets(cleaned, "market_cap_category").select(
        "id", "fetched_at", F.col("market_cap_category").alias("to_segment")
    )
    series = bucket_by_day(observations, cleaned)
    transitions = with_previous_row(series, ["id"], ["fetched_at"], "to_segment")
    from_segment_total = F.sum("transitions").over(
        Window.partitionBy("snapshot_month", "from_segment")
    )
    return (
        transitions.filter(F.col("previous").isNotNull())
        .groupBy(
            month_label(F.col("fetched_at")).alias("snapshot_month"),
            F.col("previous.to_segment").alias("from_segment"),
            "to_segment",
        )
        .agg(F.count("*").alias("transitions"), F.count_distinct("id").alias("assets"))
        .withColumn("transition_share", F.col("transitions") / from_segment_total)
    )


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly transition matrix between market cap categories."""
    return count_transitions(load_cleaned_history(spark, data_dir))


def find_streaks(cleaned: DataFrame) -> DataFrame:
    """Find runs of consecutive snapshots in which a segment stayed bullish, bearish or neutral."""
    series = bucket_by_day(build_segments(cleaned, SNAPSHOT_KEY), cleaned)
    return stretches(series, ["segment"], ["fetched_at"], ["segment_sentiment"]).select(
        "segment",
        F.col("first.fetched_at").alias("started_at"),
        F.col("last.fetched_at").alias("ended_at"),
        "segment_sentiment",
        F.col("length").alias("snapshots"),
        F.col("next").isNull().alias("is_current"),
    )


def sentiment_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's sentiment streaks, including the current one."""
    return find_streaks(load_cleaned_history(spark, data_dir))
