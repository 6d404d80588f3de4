"""Command-line interface with one command per job, for scheduled or manual runs.

Each stage prints its result as a JSON line and appends it to the run log. Failed commands exit
with code 1.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from coinstrata.analytics.ranges import report_range
from coinstrata.catalog import AREAS, QUERIES
from coinstrata.functions.times import as_utc, time_literal, utc_now
from coinstrata.operators.cleaning import clean
from coinstrata.operators.gold import SNAPSHOT_KEY, build_mart
from coinstrata.plans import end_to_end, gold
from coinstrata.plans.backfill import backfill_history, read_cleaned_history
from coinstrata.plans.bronze import FORMAT_CHOICES, BronzeStore, ingest
from coinstrata.plans.catch_up import CatchUp
from coinstrata.plans.database_load import load_database, publish_gold
from coinstrata.plans.file_archive import (
    CATALOGUE,
    RETENTION_DAYS,
    FileArchive,
    write_files,
)
from coinstrata.plans.mart_layout import MART_HISTORY, store_mart_history
from coinstrata.plans.quarantine import (
    VALIDATED,
    define_quarantine_views,
    load_with_quarantine,
)
from coinstrata.plans.raw_archive import archive_history
from coinstrata.plans.raw_history import extend_history
from coinstrata.plans.raw_import import IMPORT_REPORT, ImportedHistory, import_raw_files
from coinstrata.plans.run_log import RunLog, publish_activity_view
from coinstrata.plans.silver import STAGING, newest_in_history, refresh_staging
from coinstrata.plans.stages import StageResult, run_in_order
from coinstrata.plans.upsert import LATEST_ROWS, upsert_staging
from coinstrata.quality.scorecard import check_snapshot
from coinstrata.runtime import build_session, empty_dataframe
from coinstrata.schemas import INPUT_SCHEMAS
from coinstrata.settings import BASE_CURRENCY, DEFAULT_RULES, MarketRules
from coinstrata.sources import filesystem, pages
from coinstrata.sources.database import Database
from coinstrata.sources.listing import record_fetch
from coinstrata.sources.raw_files import (
    RAW_FORMATS,
    find_latest_file,
    list_files,
    read_raw,
)
from coinstrata.sources.tables import (
    Inputs,
    read_if_present,
    read_snapshots,
    read_table,
    table_path,
)
from coinstrata.sources.warehouse import Warehouse
from coinstrata.streaming.alerts import AlertStream
from coinstrata.streaming.layers import BronzeStream, GoldStream, StagingStream
from coinstrata.streaming.runner import StreamJob
from coinstrata.streaming.signals import OutageStream, SpreadStream
from coinstrata.streaming.ticks import CandleStream, FeedGapStream, VolumeSpikeStream

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int | None]

_PUBLISHED_TABLES = (
    STAGING,
    gold.MART,
    gold.SEGMENTS,
    MART_HISTORY,
    LATEST_ROWS,
    VALIDATED,
    IMPORT_REPORT,
    CATALOGUE,
)
_STREAMS = {
    job.name: job
    for job in (
        BronzeStream,
        StagingStream,
        GoldStream,
        CandleStream,
        VolumeSpikeStream,
        FeedGapStream,
        AlertStream,
        SpreadStream,
        OutageStream,
    )
}


def _time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


_OPTIONS = {
    "--data": dict(
        required=True, help="folder with the input tables, each as NAME.parquet"
    ),
    "--warehouse": dict(required=True, help="folder that holds the layers"),
    "--run-time": dict(
        type=_time, help="UTC time to stamp on the output (default: now)"
    ),
    "--rules": dict(
        type=MarketRules.from_toml, default=DEFAULT_RULES, help="TOML file of rules"
    ),
    "--currency": dict(default=BASE_CURRENCY, help="currency of the listing"),
    "--history": dict(
        help="take the snapshot from this raw history instead of from bronze"
    ),
    "--raw-files": dict(
        help="take the newest loose raw file below this folder instead"
    ),
    "--as-of": dict(type=_time, help="take the snapshot that was newest at this time"),
    "--since": dict(type=_time, help="do not read the fetches before this time"),
    "--first-month": dict(help="yyyy-MM (default: the earliest)"),
    "--last-month": dict(help="yyyy-MM (default: the latest)"),
    "--first-date": dict(
        type=date.fromisoformat, help="yyyy-MM-dd (default: the earliest)"
    ),
    "--last-date": dict(
        type=date.fromisoformat, help="yyyy-MM-dd (default: the latest)"
    ),
    "--cleaned": dict(
        help="read the cleaned history that 'backfill' stored in this warehouse"
    ),
    "--keep-days": dict(
        type=int, default=RETENTION_DAYS, help="archive date folders older than this"
    ),
    "--target": dict(
        required=True, help="folder below which the files get their paths back"
    ),
    "--redo": dict(action="store_true", help="also replace months that are finished"),
    "--copies": dict(choices=FORMAT_CHOICES, default="both", help="formats to land"),
    "--format": dict(choices=RAW_FORMATS, default="json"),
    "--table": dict(default=STAGING.name, help="database table to replace"),
    "--url": dict(
        required=True, help="base URL of the API, or a template that holds {page}"
    ),
    "--pages": dict(type=int, default=1),
    "--per-page": dict(type=int, default=100),
    "--rate": dict(type=float, default=50, help="most requests per minute"),
    "--interval": dict(
        help="such as '1 minute' (default: work off what has arrived and stop)"
    ),
    "--output": dict(
        help="write all rows to this new Parquet folder instead of showing some"
    ),
    "--rows": dict(type=int, default=20, help="how many rows to show"),
    "root": dict(help="folder with raw files named like listing_20250306_090004.json"),
    "query": dict(choices=QUERIES, metavar="NAME", help="see the command 'list'"),
    "statement": dict(help="Spark SQL over the published tables and views"),
    "stream": dict(choices=_STREAMS),
}
_DATE_RANGE_OPTIONS = ("--first-date", "--last-date")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _report(results: Sequence[StageResult]) -> int:
    for result in results:
        print(json.dumps(result.as_dict(), default=str))
    return int(any(result.error for result in results))


def _stage_command(name: str, *options: str):
    """Register a function taking ``(warehouse, args)`` as a command that runs one stage."""

    def register(stage: Callable[[Warehouse, Arguments], StageResult]):
        def run(spark: SparkSession, args: Arguments) -> int:
            warehouse = _warehouse(spark, args)
            args.run_time = args.run_time or utc_now()
            results = run_in_order(
                {name.replace("-", "_"): lambda: stage(warehouse, args)}
            )
            RunLog(warehouse).log_results(results)
            return _report(results)

        run.__doc__ = stage.__doc__
        return _command(name, "--warehouse", "--run-time", *options)(run)

    return register


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _read_latest_snapshot(
    warehouse: Warehouse, args: Arguments
) -> tuple[DataFrame, str]:
    if args.history:
        return newest_in_history(warehouse.spark, args.history, args.as_of)
    return BronzeStore(warehouse).newest(args.currency, args.as_of)


@_command(
    "fetch",
    "--data",
    "--url",
    "--currency",
    "--pages",
    "--per-page",
    "--rate",
    "--run-time",
)
def _fetch(spark: SparkSession, args: Arguments) -> int:
    """Fetch the market listing and store the API responses; fail if any page is unusable."""
    responses = record_fetch(
        spark,
        args.data,
        args.url,
        args.run_time or utc_now(),
        currencies=args.currency.split(","),
        pages=args.pages,
        per_page=args.per_page,
        requests_per_minute=args.rate,
    )
    fetches = pages.summarize_fetches(pages.select_responses(responses)).collect()
    for fetch in fetches:
        print(json.dumps(fetch.asDict(), default=str))
    return int(not all(fetch.landable for fetch in fetches))


@_command("run", "--data", "--warehouse", "--run-time", "--rules", "--currency")
def _run(spark: SparkSession, args: Arguments) -> int:
    """Run the bronze, silver and gold stages on the latest complete fetch."""
    responses = read_table(spark, args.data, "api_pages")
    run_time = args.run_time or utc_now()
    warehouse = _warehouse(spark, args)
    return _report(
        end_to_end.run_market(warehouse, responses, run_time, args.rules, args.currency)
    )


@_stage_command("bronze", "--data", "--copies", "--since")
def _bronze(warehouse: Warehouse, args: Arguments) -> StageResult:
    """Ingest every complete fetch that is not yet in the bronze layer."""
    responses = read_table(warehouse.spark, args.data, "api_pages")
    if args.since:
        responses = responses.filter(responses.fetched_at >= time_literal(args.since))
    return ingest(warehouse, responses, args.copies)


@_stage_command("import-files", "root", "--data", "--currency")
def _import_files(warehouse: Warehouse, args: Arguments) -> StageResult:
    """Import an external collector's raw files as fetches for bronze ingestion."""
    return import_raw_files(warehouse.spark, args.root, args.data, args.currency)


@_stage_command("import-history", "root")
def _import_history(warehouse: Warehouse, args: Arguments) -> StageResult:
    """Add a collector's raw files to the imported history; 'import_report' lists their outcomes."""
    return ImportedHistory(warehouse).add(list_files(warehouse.spark, args.root))


@_stage_command("archive-files", "--data", "--keep-days")
def _archive_files(warehouse: Warehouse, args: Arguments) -> StageResult:
    """Copy new rows from raw_files and compact old date partitions into monthly archives."""
    archive = FileArchive(warehouse)
    archive.take_copy(read_table(warehouse.spark, args.data, "raw_files"))
    return archive.pack(args.run_time.date(), args.keep_days)


@_command("restore-files", "--warehouse", "--target", *_DATE_RANGE_OPTIONS)
def _restore_files(spark: SparkSession, args: Arguments) -> None:
    """Restore archived files in a date range to their paths under --target and print the count."""
    restored = FileArchive(_warehouse(spark, args)).restore(
        args.first_date, args.last_date
    )
    print(write_files(restored, args.target))


@_stage_command("history", "--data", "--currency")
def _history(warehouse: Warehouse, args: Arguments) -> StageResult:
    """Append bronze snapshots to the raw history used by the reports."""
    return extend_history(warehouse, args.data, args.currency)


@_stage_command("check", "--data", "--currency", "--as-of", "--history")
def _check(warehouse: Warehouse, args: Arguments) -> StageResult:
    """Run all data quality checks on the latest snapshot; fail on a constraint violation."""
    path = table_path(args.data, "tracked_assets")
    schema = INPUT_SCHEMAS["tracked_assets"]
    snapshot, source = _read_latest_snapshot(warehouse, args)
    return check_snapshot(
        snapshot, read_if_present(warehouse.spark, path, schema), source
    )


@_stage_command(
    "silver", "--rules", "--currency", "--as-of", "--history", "--raw-files"
)
def _silver(warehouse: Warehouse, args: Arguments) -> StageResult:
    """Clean the latest snapshot, write an audit copy and overwrite the staging table."""
    if args.raw_files:
        source = find_latest_file(warehouse.spark, args.raw_files)
        snapshot = read_raw(warehouse.spark, source)
    else:
        snapshot, source = _read_latest_snapshot(warehouse, args)
    return refresh_staging(warehouse, snapshot, source, args.run_time, args.rules)


@_stage_command("gold", "--rules")
def _gold(warehouse: Warehouse, args: Arguments) -> StageResult:
    """Rebuild the mart, the segment table and the summary view from staging."""
    return gold.refresh_gold(warehouse, args.run_time, args.rules)


@_stage_command("catch-up", "--data", "--rules", "--currency")
def _catch_up(warehouse: Warehouse, args: Arguments) -> StageResult:
    """Run the pending stages for every fetch."""
    catch_up = CatchUp(warehouse, args.run_time, args.rules, args.currency)
    return catch_up.run(read_table(warehouse.spark, args.data, "api_pages"))


@_stage_command(
    "backfill", "--data", "--rules", "--first-month", "--last-month", "--redo"
)
def _backfill(warehouse: Warehouse, args: Arguments) -> StageResult:
    """Backfill the cleaned history into monthly partitions, skipping completed months."""
    raw = read_snapshots(warehouse.spark, args.data)
    months = {"first_month": args.first_month, "last_month": args.last_month}
    return backfill_history(
        warehouse, raw, args.run_time, args.rules, redo=args.redo, **months
    )


@_stage_command("upsert", "--rules", "--currency", "--as-of", "--history")
def _upsert(warehouse: Warehouse, args: Arguments) -> StageResult:
    """Upsert the latest snapshot into the table holding the latest row per asset."""
    snapshot, _ = _read_latest_snapshot(warehouse, args)
    load_id = f"{args.run_time:%Y%m%d_%H%M%S}"
    return upsert_staging(warehouse, snapshot, load_id, args.run_time, args.rules)


@_stage_command("quarantine", "--data", "--rules")
def _quarantine(warehouse: Warehouse, args: Arguments) -> StageResult:
    """Load the history, quarantining rows that violate any declared constraint."""
    raw = read_snapshots(warehouse.spark, args.data)
    return load_with_quarantine(warehouse, raw, args.run_time, args.rules)


@_stage_command("mart-history", "--data", "--rules")
def _mart_history(warehouse: Warehouse, args: Arguments) -> StageResult:
    """Write the mart for every snapshot, clustered for fast lookups."""
    cleaned = clean(
        read_snapshots(warehouse.spark, args.data), args.run_time, args.rules
    )
    return store_mart_history(warehouse, build_mart(cleaned, SNAPSHOT_KEY, args.rules))


def _database() -> Database:
    database = Database.from_environment()
    if database is None:
        raise ValueError("COINSTRATA_JDBC_URL is not set")
    return database


@_stage_command("database-load", "--table")
def _database_load(warehouse: Warehouse, args: Arguments) -> StageResult:
    """Load the staging table into the database at COINSTRATA_JDBC_URL."""
    return load_database(_database(), warehouse.read(STAGING), args.table)


@_stage_command("database-publish")
def _database_publish(warehouse: Warehouse, args: Arguments) -> StageResult:
    """Overwrite the mart, segments and summary in the database at COINSTRATA_JDBC_URL."""
    return publish_gold(_database(), warehouse)


@_command("archive", "--data", "--warehouse", "--format")
def _archive(spark: SparkSession, args: Arguments) -> None:
    """Archive the raw history, partitioned by date, and print the output path."""
    print(
        archive_history(
            _warehouse(spark, args), read_snapshots(spark, args.data), args.format
        )
    )


@_command("append-reports", "--data", "--warehouse", "--run-time")
def _append_reports(spark: SparkSession, args: Arguments) -> None:
    """Validate the pending stage reports and append them to the run log."""
    reports = read_table(spark, args.data, "stage_reports")
    RunLog(_warehouse(spark, args)).append_reports(reports, args.run_time or utc_now())


def _create_stream_job(
    name: str,
    warehouse: Warehouse,
    data_dir: str | None = None,
    rules: MarketRules = DEFAULT_RULES,
) -> StreamJob:
    """Create the named streaming job. Without ``data_dir``, use it only to read stored results."""
    spark, job_type = warehouse.spark, _STREAMS[name]
    if job_type is AlertStream and data_dir is None:
        return AlertStream(
            warehouse, empty_dataframe(spark, INPUT_SCHEMAS["alert_rules"])
        )
    if job_type is AlertStream:
        return AlertStream(warehouse, read_table(spark, data_dir, "alert_rules"))
    if job_type in (StagingStream, GoldStream):
        return job_type(warehouse, rules=rules)
    return job_type(warehouse)


@_command(
    "stream",
    "stream",
    "--data",
    "--warehouse",
    "--interval",
    "--rules",
    "--output",
    "--rows",
)
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on its input files, resuming from its checkpoint, and show the result."""
    job = _create_stream_job(
        args.stream, _warehouse(spark, args), args.data, args.rules
    )
    _write_or_show(job.run_on_files(args.data, args.interval), args)


@_command("status", "--warehouse", "--output", "--rows")
def _status(spark: SparkSession, args: Arguments) -> None:
    """Show the row count and build time of the staging, mart and segment tables."""
    _write_or_show(gold.warehouse_status(_warehouse(spark, args)), args)


@_command("sql", "statement", "--warehouse", "--output", "--rows")
def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL statement on the published tables and views, including the stream_NAME views."""
    warehouse = _warehouse(spark, args)
    for table in filter(warehouse.has, _PUBLISHED_TABLES):
        warehouse.attach(table)
    for name in _STREAMS:
        if filesystem.exists(spark, warehouse.path("streams", name)):
            _create_stream_job(name, warehouse).result().createOrReplaceTempView(
                f"stream_{name}"
            )
    if warehouse.has(STAGING):
        gold.publish_summary_view(warehouse)
    if warehouse.has(VALIDATED):
        define_quarantine_views(warehouse)
    if filesystem.exists(spark, log_path := RunLog(warehouse).path):
        publish_activity_view(warehouse, log_path)
    spark.catalog.setCurrentDatabase(args.database)
    _write_or_show(spark.sql(args.statement), args)


@_command(
    "range-report", "--warehouse", *_DATE_RANGE_OPTIONS, "--rules", "--output", "--rows"
)
def _range_report(spark: SparkSession, args: Arguments) -> None:
    """Show each asset's performance over a date range, using the history written by 'backfill'."""
    history = read_cleaned_history(_warehouse(spark, args))
    _write_or_show(
        report_range(history, args.first_date, args.last_date, args.rules), args
    )


@_command(
    "query", "query", "--data", *_DATE_RANGE_OPTIONS, "--cleaned", "--output", "--rows"
)
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on the input tables, optionally filtering fetches by date range."""
    history = (
        read_cleaned_history(Warehouse(spark, args.cleaned)) if args.cleaned else None
    )
    inputs = Inputs(args.data, args.first_date, args.last_date, history)
    _write_or_show(QUERIES[args.query](spark, inputs), args)


def _list_queries() -> None:
    for area, queries in AREAS.items():
        print(area)
        for query in queries:
            summary = " ".join(inspect.getdoc(query).split("\n\n")[0].split())
            print(f"  {query.__name__}: {summary}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coinstrata", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--database", default="coinstrata", help="catalog database for the tables"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="List the named queries with their purposes.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in ``spark`` or in a new session, and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    return handler(spark or build_session(args.master), args) or 0
