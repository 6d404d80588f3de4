"""Catch-up processing of scheduled runs: each fetch is a run, and stages process runs in batches.

The stage log is the source of truth for completed work. A stage writes the output of its pending
runs to a new directory and only then logs them, with that directory as their target. On restart,
logged work is skipped, and directories that no entry references are never read.

Responses can arrive days late. Each entry therefore records the *revision* of its fetch (the number
of responses seen), and a run whose fetch has new responses is reprocessed through all stages.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from coinstrata.functions.times import day_start, hours, time_literal, utc_now
from coinstrata.operators.cleaning import clean, to_staging
from coinstrata.operators.gold import SNAPSHOT_KEY, build_mart, build_segments
from coinstrata.operators.joins import (
    prepare_lookup_if_nonempty,
    prepare_lookup_with_metrics,
)
from coinstrata.operators.snapshots import snapshot_at
from coinstrata.plans.bronze import BronzeStore, snapshot_from_path
from coinstrata.plans.gold import (
    MART,
    SEGMENTS,
    publish_mart,
    publish_segments,
    publish_summary_view,
)
from coinstrata.plans.silver import STAGING
from coinstrata.plans.stages import FAILED, SKIPPED, SUCCESS, StageTimer, StageResult
from coinstrata.runtime import materialize, empty_dataframe, run_concurrently
from coinstrata.settings import (
    BASE_CURRENCY,
    DEFAULT_RULES,
    DEFAULT_RUN_TIME,
    MarketRules,
)
from coinstrata.sources import filesystem
from coinstrata.sources.pages import with_history_types
from coinstrata.sources.tables import read_if_present, read_table
from coinstrata.sources.warehouse import Warehouse

_LOG_SCHEMA = (
    "fetched_at timestamp_ntz, revision bigint, stage string, status string, "
    "records_processed bigint, target string, logged_at timestamp_ntz, duration_seconds double, "
    "error_message string"
)
_RUN_KEY = ["fetched_at", "revision"]
# Stored with each output, since Spark pushes down Parquet filters on date but not on timestamp_ntz.
_RUN_DATE_COLUMN = "run_date"
_CURRENT_TABLES = {"silver": STAGING, "mart": MART, "segments": SEGMENTS}

# About a terabyte of full pages. A restart repeats at most one stage of one pass.
RESPONSES_PER_PASS = 5_000_000

StageBuilder = Callable[[DataFrame, list[str]], DataFrame]
StageValidator = Callable[[DataFrame], DataFrame]


class CatchUp:
    """Brings a warehouse up to date with all fetches of one currency.

    A run's mart and segments each depend only on its silver stage, so they can fail independently.
    The logged duration covers the whole job that processed the run.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_time: datetime,
        rules: MarketRules = DEFAULT_RULES,
        vs_currency: str = BASE_CURRENCY,
    ):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._run_time = run_time
        self._rules = rules
        self._in_currency = F.col("vs_currency") == vs_currency
        self._bronze = BronzeStore(warehouse)
        self._log_path = warehouse.path("runs", "log")

    def all_entries(self) -> DataFrame:
        """Return one entry per run, revision and finished stage. Targets are warehouse-relative."""
        return read_if_present(self._spark, self._log_path, _LOG_SCHEMA)

    def log(self) -> DataFrame:
        """Return the log entries for each run's latest revision."""
        latest_revision = F.max("revision").over(Window.partitionBy("fetched_at"))
        entries = self.all_entries().withColumn("latest", latest_revision)
        return entries.filter("revision = latest").drop("latest")

    def run(
        self, responses: DataFrame, batch_size: int = RESPONSES_PER_PASS
    ) -> StageResult:
        """Process all unlogged work, then publish the latest successful output of each stage.

        A failed run is logged instead of raising an error. The result counts all entries.
        """
        timer = StageTimer("catch_up")
        pending = materialize(self._open_runs(responses))
        # With no new fetches, one empty pass completes any stages left pending by an interruption.
        for pass_filter in _plan_passes(pending, batch_size) or [F.lit(False)]:
            self.land(responses.filter(pass_filter), pending.filter(pass_filter))
            self.clean()
            self.build_marts()
            self.build_segments()
        self.make_current()
        counts = dict(self.log().groupBy("status").count().collect())
        return timer.succeeded(
            sum(counts.values()), target=self._log_path, entries=counts
        )

    def land(self, responses: DataFrame, pending: DataFrame | None = None) -> None:
        """Land new and revised fetches in bronze, logging incomplete or empty ones as failed.

        The runs to process are derived from ``responses`` unless provided as ``pending``.
        """
        timer = StageTimer("bronze")
        pending = prepare_lookup_if_nonempty(
            self._open_runs(responses) if pending is None else pending
        )
        if pending is None:
            return
        currency_responses = responses.filter(self._in_currency)
        fetches = self._bronze.land(
            currency_responses.join(pending, "fetched_at", "left_semi")
        )
        copies = self._bronze.manifest().filter(self._in_currency & F.col("is_primary"))
        missing = F.col("missing_pages")
        error = F.when(
            missing > 0, F.format_string("%d pages have no usable response", missing)
        )
        error = error.when(~F.col("landable"), "the fetch has no records")
        runs = fetches.join(copies.select("fetched_at", "path"), "fetched_at", "left")
        self._append(
            runs.withColumns({"ready": F.lit(True), "error": error}),
            timer,
            F.col("path"),
        )

    def clean(self) -> None:
        """Run the silver stage: clean the landed records of the pending runs."""

        def build(runs: DataFrame, source_paths: list[str]) -> DataFrame:
            landed = self._bronze.copies().read_folders(source_paths)
            matched = landed.join(
                runs.select(snapshot_from_path("target")), "snapshot", "left_semi"
            )
            records = with_history_types(matched)
            return to_staging(clean(records, self._run_time, self._rules), "fetched_at")

        def validate(output: DataFrame) -> DataFrame:
            return output.groupBy("fetched_at").agg(
                F.count("*").alias("records"), _null_error_column()
            )

        date_partition_path = F.regexp_replace("target", "/[^/]*$", "")
        self._advance(
            "silver", "bronze", date_partition_path, build, validate, keeps_records=True
        )

    def build_marts(self) -> None:
        """Build the marts of the pending runs. A run fails if its mart has null or duplicate ids."""

        def build(runs: DataFrame, source_paths: list[str]) -> DataFrame:
            return build_mart(
                self._staging_of(runs, source_paths), SNAPSHOT_KEY, self._rules
            )

        def validate(output: DataFrame) -> DataFrame:
            key_violations = F.count("*") - F.count_distinct("id")
            message = F.format_string(
                "%d mart rows have a null id or repeat one", key_violations
            )
            error = F.when(key_violations > 0, message).alias("error")
            return output.groupBy("fetched_at").agg(
                F.count("*").alias("records"), error
            )

        self._advance("mart", "silver", F.col("target"), build, validate)

    def build_segments(self) -> None:
        """Build the segments of the pending runs, counting the rows that fall into any segment."""

        def build(runs: DataFrame, source_paths: list[str]) -> DataFrame:
            return build_segments(self._staging_of(runs, source_paths), SNAPSHOT_KEY)

        def validate(output: DataFrame) -> DataFrame:
            record_count = F.sum("crypto_count").alias("records")
            return output.groupBy("fetched_at").agg(record_count, _null_error_column())

        self._advance("segments", "silver", F.col("target"), build, validate)

    def make_current(self) -> None:
        """Publish staging, mart and segments, each from its latest successful run."""
        publishers = {
            "silver": self._publish_staging,
            "mart": lambda df: publish_mart(self._warehouse, df),
            "segments": lambda df: publish_segments(
                self._warehouse, df, self._run_time
            ),
        }
        succeeded = self.log().filter(
            (F.col("status") == SUCCESS) & F.col("stage").isin(*publishers)
        )
        latest = succeeded.groupBy("stage").agg(
            F.max("fetched_at"), F.max_by("target", "fetched_at")
        )

        def publish(entry: tuple[str, datetime, str]) -> None:
            stage, fetched_at, target = entry
            # A marker file in each published table records which output it was built from.
            marker = f"_FROM_{target.rpartition('/')[2]}_{fetched_at:%Y%m%d_%H%M%S_%f}"
            table_path = self._warehouse.location(_CURRENT_TABLES[stage])
            if table_path is None or not filesystem.exists(
                self._spark, f"{table_path}/{marker}"
            ):
                output = self._spark.read.parquet(self._warehouse.path(target))
                publishers[stage](_filter_to_run(output, fetched_at))
                table_path = self._warehouse.location(_CURRENT_TABLES[stage])
                filesystem.touch(self._spark, f"{table_path}/{marker}")

        run_concurrently(self._spark, publish, latest.collect())

    def _publish_staging(self, df: DataFrame) -> None:
        self._warehouse.publish(STAGING, df)
        publish_summary_view(self._warehouse)

    def _entries(self, stage: str) -> DataFrame:
        return self.all_entries().filter(F.col("stage") == stage)

    def _open_runs(self, responses: DataFrame) -> DataFrame:
        """Return the fetches whose current revision has no bronze log entry."""
        runs = (
            responses.filter(self._in_currency)
            .groupBy("fetched_at")
            .count()
            .toDF(*_RUN_KEY)
        )
        return runs.join(self._entries("bronze"), _RUN_KEY, "left_anti")

    def _staging_of(self, runs: DataFrame, source_paths: list[str]) -> DataFrame:
        # After an interruption, a directory may also contain runs that were never logged for it.
        def read_logged_runs(source_path: str) -> DataFrame:
            logged_runs = runs.filter(F.col("source") == source_path)
            staging = self._spark.read.parquet(source_path).drop(_RUN_DATE_COLUMN)
            return staging.join(logged_runs, "fetched_at", "left_semi")

        return reduce(DataFrame.unionByName, map(read_logged_runs, source_paths))

    def _advance(
        self,
        stage: str,
        upstream_stage: str,
        source_path: Column,
        build: StageBuilder,
        validate: StageValidator,
        keeps_records: bool = False,
    ) -> None:
        """Run ``stage`` for the runs logged for ``upstream_stage`` but not yet for ``stage``.

        ``build`` produces the output from the ready runs and their input directories.
        ``validate`` reads the stored output and returns each run's ``records`` and ``error``. With
        ``keeps_records``, validation is skipped when the input and output row counts match.
        """
        timer = StageTimer(stage)
        upstream_entries = self.log().filter(F.col("stage") == upstream_stage)
        pending = upstream_entries.join(self._entries(stage), _RUN_KEY, "left_anti")
        runs = pending.select(
            *_RUN_KEY,
            "target",
            "records_processed",
            (F.col("status") == SUCCESS).alias("ready"),
            F.concat(F.lit(self._warehouse.path("")), source_path).alias("source"),
        )
        runs, metrics = prepare_lookup_with_metrics(
            runs,
            runs=F.count("*"),
            sources=F.collect_set("source"),
            records=F.sum("records_processed"),
        )
        if not metrics["runs"]:
            return
        target = f"runs/{stage}/load-{filesystem.unique_token()}"
        outcomes = empty_dataframe(
            self._spark, "fetched_at timestamp_ntz, records bigint, error string"
        )
        if metrics["sources"]:
            output = build(runs.filter("ready"), metrics["sources"])
            observation = Observation()
            dated = output.withColumn(
                _RUN_DATE_COLUMN, F.col("fetched_at").cast("date")
            )
            output_path = self._warehouse.path(target)
            dated.observe(observation, F.count("*").alias("records")).write.parquet(
                output_path
            )
            if keeps_records and observation.get["records"] == metrics["records"]:
                record_count = F.col("records_processed").alias("records")
                self._append(
                    runs.select("*", record_count, _null_error_column()),
                    timer,
                    F.lit(target),
                )
                return
            outcomes = validate(
                self._spark.read.schema(output.schema).parquet(output_path)
            )
        self._append(runs.join(outcomes, "fetched_at", "left"), timer, F.lit(target))

    def _append(self, runs: DataFrame, timer: StageTimer, target: Column) -> None:
        ready, error = F.col("ready"), F.col("error")
        succeeded = ready & error.isNull()
        entries = runs.select(
            *_RUN_KEY,
            F.lit(timer.stage).alias("stage"),
            F.when(succeeded, SUCCESS)
            .when(ready, FAILED)
            .otherwise(SKIPPED)
            .alias("status"),
            F.when(succeeded, F.coalesce("records", F.lit(0))).alias(
                "records_processed"
            ),
            F.when(succeeded, target).alias("target"),
            time_literal(utc_now()).alias("logged_at"),
            F.lit(timer.seconds).alias("duration_seconds"),
            error.alias("error_message"),
        )
        entries.write.parquet(self._log_path, mode="append")


def _plan_passes(pending: DataFrame, batch_size: int) -> list[Column]:
    """Return one filter per pass in time order, packing whole days up to ``batch_size`` responses.

    The filters are pushed down to the scan, so response bodies from other days are not read.
    """
    fetched_at = F.col("fetched_at")
    batches = []
    batch_total = 0
    responses_by_day = pending.groupBy(day_start(fetched_at)).sum("revision").collect()
    for day, count in sorted(responses_by_day):
        if not batches or batch_total + count > batch_size:
            batches.append([])
            batch_total = 0
        batches[-1].append(day)
        batch_total += count
    return [
        (fetched_at >= time_literal(days[0]))
        & (fetched_at < time_literal(days[-1]) + hours(24))
        for days in batches
    ]


def _filter_to_run(output: DataFrame, fetched_at: datetime) -> DataFrame:
    """Filter a stored output to one run, using its date column for data skipping if present."""
    if _RUN_DATE_COLUMN in output.columns:
        output = output.filter(
            F.col(_RUN_DATE_COLUMN) == time_literal(fetched_at).cast("date")
        )
    return snapshot_at(output, fetched_at).drop("fetched_at", _RUN_DATE_COLUMN)


def _null_error_column() -> Column:
    return F.lit(None).cast("string").alias("error")


def scheduled_runs_resume(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run every fetch in the base currency through all stages and return each stage's outcome."""
    catch_up = CatchUp(Warehouse.scratch(spark), run_time)
    catch_up.run(read_table(spark, data_dir, "api_pages"))
    return catch_up.log().select("fetched_at", "stage", "status", "records_processed")
