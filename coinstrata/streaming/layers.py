"""Streaming jobs that update bronze, staging and gold from API pages and raw snapshot rows."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coinstrata.functions.times import utc_now
from coinstrata.operators import gold
from coinstrata.operators.cleaning import clean, to_staging
from coinstrata.operators.gold import SNAPSHOT_KEY
from coinstrata.plans.upsert import (
    DISPLAY_COLUMNS,
    latest_per_asset,
    prepare_merge_source,
    to_latest_columns,
)
from coinstrata.runtime import empty_dataframe
from coinstrata.schemas import INPUT_SCHEMAS, ddl
from coinstrata.settings import DEFAULT_RULES, DEFAULT_RUN_TIME, MarketRules
from coinstrata.sources import pages
from coinstrata.sources.pages import FETCH_KEY
from coinstrata.sources.tables import read_if_present
from coinstrata.sources.warehouse import Warehouse
from coinstrata.streaming.runner import MicroBatchJob, StreamJob


def _with_snapshot_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("snapshot_date", F.col("fetched_at").cast("date"))


def _get_latest_revisions(rows: DataFrame) -> DataFrame:
    return rows.groupBy("fetched_at").agg(F.max("batch_id").alias("batch_id"))


def _keep_latest_revisions(rows: DataFrame) -> DataFrame:
    return rows.join(
        _get_latest_revisions(rows), ["fetched_at", "batch_id"], "left_semi"
    )


class BronzeStream(StreamJob):
    """Ingests records from valid responses as they arrive and quarantines invalid responses.

    Unlike the batch job, it does not wait for a fetch to complete. Both outputs are Spark file
    sinks, whose metadata logs guarantee exactly-once output for each response.
    """

    name = "bronze"
    table = "api_pages"

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        validated_df = pages.validate_responses(stream)
        is_valid = F.col("record_count").isNotNull()
        reason = pages.failure_reason().alias("reason")
        outputs = {
            "records": pages.records_to_land(validated_df.filter(is_valid)),
            "rejects": validated_df.filter(~is_valid).select(*stream.columns, reason),
        }

        def build_file_sink(sink_name: str) -> DataStreamWriter:
            writer = _with_snapshot_date(outputs[sink_name]).writeStream.format(
                "parquet"
            )
            return writer.partitionBy("snapshot_date").option(
                "path", self.path(sink_name)
            )

        return {sink_name: build_file_sink(sink_name) for sink_name in outputs}

    def records(self) -> DataFrame:
        """Return the ingested records, with all attributes as strings."""
        schema = ddl({**pages.LANDED_RECORD_COLUMNS, "snapshot_date": "date"})
        return read_if_present(self.warehouse.spark, self.path("records"), schema)

    def rejects(self) -> DataFrame:
        """Return the rejected responses, each with its ``reason``."""
        schema = f"{INPUT_SCHEMAS[self.table]}, reason string, snapshot_date date"
        return read_if_present(self.warehouse.spark, self.path("rejects"), schema)

    def result(self) -> DataFrame:
        """Return the counts of ingested records, distinct ids and rejected responses per fetch."""
        ingested_df = self.records().select(*FETCH_KEY, "id")
        rejected_df = self.rejects().select(*FETCH_KEY, "reason")
        return (
            ingested_df.unionByName(rejected_df, allowMissingColumns=True)
            .groupBy(*FETCH_KEY)
            .agg(
                F.count_if(F.col("reason").isNull()).alias("records"),
                F.count_distinct("id").alias("distinct_ids"),
                F.count("reason").alias("rejected_responses"),
            )
        )


class _CleaningJob(MicroBatchJob):
    """Base job for raw snapshot rows. ``run_time`` defaults to each batch's processing time."""

    table = "market_snapshots"

    def __init__(
        self,
        warehouse: Warehouse,
        run_time: datetime | None = None,
        rules: MarketRules = DEFAULT_RULES,
    ):
        super().__init__(warehouse)
        self._run_time = run_time
        self.rules = rules

    @property
    def run_time(self) -> datetime:
        return self._run_time or utc_now()


class StagingStream(_CleaningJob):
    """Maintains the latest cleaned row per asset. Each batch appends one row per id it contains."""

    name = "staging"

    def __init__(
        self,
        warehouse: Warehouse,
        run_time: datetime | None = None,
        rules: MarketRules = DEFAULT_RULES,
    ):
        super().__init__(warehouse, run_time, rules)
        raw_schema = f"{INPUT_SCHEMAS[self.table]}, first_fetched_at timestamp_ntz"
        empty_df = empty_dataframe(warehouse.spark, raw_schema)
        schema = to_latest_columns(empty_df, self.run_time, rules).schema
        self._latest = self.batch_log("latest", schema, latest_per_asset)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        source_df = prepare_merge_source(
            self.warehouse, batch_df, f"batch_{batch_id}", self.run_time, self.rules
        )
        self._latest.append(latest_per_asset(source_df), batch_id)

    def latest_rows(self) -> DataFrame:
        """Return the latest row per asset, with all staging columns."""
        return self._latest.merged()

    def result(self) -> DataFrame:
        """Return the display columns of the latest row per asset."""
        return self.latest_rows().select(*DISPLAY_COLUMNS)


class GoldStream(_CleaningJob):
    """Appends incoming rows to the silver history and rebuilds gold for the affected snapshots.

    Dominance depends on the whole snapshot, so gold is rebuilt from silver rather than updated in
    place. Each batch adds a revision, and compaction drops the older ones. The summary is written
    last and acts as the commit marker, so a revision becomes visible in all three models at once.
    """

    name = "gold"

    def __init__(
        self,
        warehouse: Warehouse,
        run_time: datetime | None = None,
        rules: MarketRules = DEFAULT_RULES,
    ):
        super().__init__(warehouse, run_time, rules)
        silver_df = self._silver_rows(
            empty_dataframe(warehouse.spark, INPUT_SCHEMAS["market_snapshots"]), 0
        )
        self.silver = self.dataset(
            "silver", silver_df.schema, "snapshot_date", "batch_id"
        )
        self.revisions = {
            name: self.batch_log(name, model_df.schema, _keep_latest_revisions)
            for name, model_df in self._build(silver_df, 0).items()
        }

    def _silver_rows(self, raw_df: DataFrame, batch_id: int) -> DataFrame:
        cleaned_df = to_staging(clean(raw_df, self.run_time, self.rules), "fetched_at")
        return self.stamped(_with_snapshot_date(cleaned_df), batch_id)

    def _build(self, silver_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        models = {
            "mart": gold.build_mart(silver_df, SNAPSHOT_KEY, self.rules),
            "segments": gold.with_segment_order(
                gold.build_segments(silver_df, SNAPSHOT_KEY)
            ),
            "summary": gold.build_summary(silver_df, SNAPSHOT_KEY),
        }
        return {
            name: self.stamped(model_df, batch_id) for name, model_df in models.items()
        }

    def _touched(self, dates: list[date], batch_id: int) -> DataFrame:
        """Return the silver rows between the batch's first and last snapshot on each date.

        Using one range per date keeps a few late rows from forcing a rebuild of the days between.
        """
        batch_df = self.silver.read(dates).filter(F.col("batch_id") == batch_id)
        ranges_df = batch_df.groupBy("snapshot_date").agg(
            F.min("fetched_at"), F.max("fetched_at")
        )
        range_template = "fetched_at BETWEEN TIMESTAMP_NTZ '{}' AND TIMESTAMP_NTZ '{}'"
        predicate = " OR ".join(
            range_template.format(start, end) for _, start, end in ranges_df.collect()
        )
        return self.silver.read(dates).filter(predicate)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.silver.write(self._silver_rows(batch_df, batch_id), regroup=False)
        if dates := self.silver.dates(holding=f"batch_id={batch_id}"):
            for name, model_df in self._build(
                self._touched(dates, batch_id), batch_id
            ).items():
                self.revisions[name].append(model_df, batch_id)

    def model(self, name: str) -> DataFrame:
        """Return each snapshot's latest committed ``mart``, ``segments`` or ``summary`` rows."""
        committed_df = _get_latest_revisions(self.revisions["summary"].rows())
        revisions_df = self.revisions[name].rows()
        return revisions_df.join(committed_df, committed_df.columns, "left_semi").drop(
            "batch_id"
        )

    def result(self) -> DataFrame:
        """Return the stored summary of each snapshot, joined with its mart and segment totals."""
        grouped_mart, grouped_segments = (
            self.model(name).groupBy("fetched_at") for name in ("mart", "segments")
        )
        mart_totals_df = grouped_mart.agg(
            F.count("*").alias("records_in_mart"),
            F.sum("market_dominance_pct").alias("mart_dominance_pct"),
        )
        segment_totals_df = grouped_segments.agg(
            F.count("*").alias("segments_count"),
            F.count_if(F.col("segment_sentiment") == "bullish").alias(
                "bullish_segments"
            ),
        )
        return (
            self.model("summary")
            .join(mart_totals_df, "fetched_at", "left")
            .join(segment_totals_df, "fetched_at", "left")
            .fillna(0, ["records_in_mart", "segments_count", "bullish_segments"])
        )


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all responses into bronze and return the ingested and rejected counts per fetch."""
    return BronzeStream(Warehouse.scratch(spark)).run_on_files(data_dir)


def stream_staging_upsert(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Upsert the streamed raw history into staging and return the latest row per asset."""
    return StagingStream(Warehouse.scratch(spark), run_time).run_on_files(data_dir)


def stream_gold_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Stream the raw history through silver and gold, and return a summary of each snapshot."""
    return GoldStream(Warehouse.scratch(spark), run_time).run_on_files(data_dir)
