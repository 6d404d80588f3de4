"""Test that streams match batch results regardless of batching, arrival order and restarts."""

import random
from datetime import timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from coinstrata.functions.times import utc_now
from coinstrata.settings import DEFAULT_RUN_TIME
from coinstrata.sources import filesystem
from coinstrata.sources.tables import read_table
from coinstrata.sources.warehouse import Warehouse
from coinstrata.streaming import batch_log, signals
from coinstrata.streaming.alerts import AlertStream
from coinstrata.streaming.batch_log import BatchLog
from coinstrata.streaming.layers import BronzeStream, GoldStream, StagingStream
from coinstrata.streaming.signals import OutageStream, SpreadStream
from coinstrata.streaming.ticks import CandleStream, FeedGapStream, VolumeSpikeStream
from tests.comparing import assert_matches_sql
from tests.faults import SimulatedCrash, get_data_file_mtimes, stop_at
from tests.tables import (
    at,
    make_df,
    record,
    make_snapshot,
    read_table_rows,
    make_tick,
    values,
    write_table,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes rows to a new input file and restarts a job to process it."""

    def run(job, rows):
        job.run_on_files(write_table(tmp_path / "inbox", job.table, rows))

    return run


@pytest.fixture
def replay(deliver, odd_dir, monkeypatch):
    """Return a function that replays an edge-case table in four batches, with about 10% of rows out
    of order. If a crash point is given, the second batch fails there and the job restarts with an
    additional empty batch. State is compacted after every second batch."""
    monkeypatch.setattr(batch_log, "FOLDERS_PER_LEVEL", 2)

    def run(job, time_column, crash_point=None):
        rng, batches = random.Random(0), [[], [], [], []]
        rows = sorted(
            read_table_rows(odd_dir, job.table), key=lambda row: row[time_column]
        )
        for position, row in enumerate(rows):
            ordered_index = position * 4 // len(rows)
            random_index = rng.choice([0, 3]) if rng.random() < 0.1 else None
            batches[ordered_index if random_index is None else random_index].append(row)
        for batch_index, batch in enumerate(batches):
            if crash_point and batch_index == 1:
                with stop_at(*crash_point), pytest.raises(
                    StreamingQueryException, match="stopped at"
                ):
                    deliver(job, batch)
                batch = []
            deliver(job, batch)

    return run


def test_bronze(warehouse, replay, odd_dir):
    job = BronzeStream(warehouse)
    replay(job, "received_at")
    assert_matches_sql(job.result(), "stream_bronze_ingest", odd_dir)
    assert set(values(job.rejects(), "reason")) == {"timeout", "http_error", "bad_body"}


def test_staging(warehouse, replay, odd_dir):
    job = StagingStream(warehouse)
    replay(job, "fetched_at", (filesystem, "touch"))
    assert_matches_sql(job.result(), "stream_staging_upsert", odd_dir)


def test_gold(warehouse, replay, odd_dir):
    job = GoldStream(warehouse, DEFAULT_RUN_TIME)
    replay(job, "fetched_at", (BatchLog, "append", 2))
    assert_matches_sql(job.result(), "stream_gold_refresh", odd_dir)
    assert_matches_sql(job.model("mart"), "mart_history", odd_dir)
    assert_matches_sql(job.model("segments"), "segment_history", odd_dir)
    assert_matches_sql(job.model("summary"), "summary_history", odd_dir)


def test_late_row_updates_only_its_snapshot_atomically_across_models(
    warehouse, deliver
):
    job = GoldStream(warehouse, DEFAULT_RUN_TIME)
    same_day_rows = make_snapshot(at(), record("a", cap=30)) + make_snapshot(
        at(hours=1), record("a")
    )
    deliver(job, same_day_rows)
    with stop_at(BatchLog, "append", 3), pytest.raises(StreamingQueryException):
        deliver(job, make_snapshot(at(), record("late", rank=70, cap=10)))
    assert values(job.model("mart"), "market_dominance_pct") == [100, 100]

    deliver(job, [])
    assert values(job.model("mart"), "market_dominance_pct") == [75, 100]
    revised_df = job.revisions["summary"].rows().filter("batch_id > 0")
    assert values(revised_df, "fetched_at", "total_cryptocurrencies") == [(at(), 2)]


def test_candles(warehouse, replay, odd_dir):
    job = CandleStream(warehouse)
    replay(job, "traded_at", (filesystem, "touch", 2))
    assert_matches_sql(job.result(), "stream_tick_candles", odd_dir)


def test_volume_spikes(warehouse, replay, odd_dir):
    job = VolumeSpikeStream(warehouse)
    replay(job, "traded_at", (filesystem, "touch", 4))
    assert_matches_sql(job.result(), "stream_volume_spikes", odd_dir)


def test_feed_gaps(warehouse, replay, odd_dir):
    job = FeedGapStream(warehouse)
    replay(job, "traded_at", (filesystem, "touch"))
    assert_matches_sql(job.result(), "stream_feed_gaps", odd_dir)


def test_alerts(spark, warehouse, replay, odd_dir):
    job = AlertStream(warehouse, read_table(spark, odd_dir, "alert_rules"))
    replay(job, "traded_at", (filesystem, "touch"))
    assert_matches_sql(job.result(), "stream_price_alerts", odd_dir)


def test_late_ticks_trigger_and_retract_spike_on_another_day(warehouse, deliver):
    job = VolumeSpikeStream(warehouse)
    spike_tick = make_tick(2, at(10, hours=5), quantity=10)
    deliver(job, [make_tick(1, at(10)), spike_tick])
    assert job.result().isEmpty()
    deliver(job, [make_tick(3, at(0))])
    deliver(job, [spike_tick])
    assert values(job.result(), "hour_start", "turnover") == [(at(10, hours=5), 100)]
    deliver(job, [make_tick(4, at(9, hours=5), quantity=1000)])
    assert job.result().isEmpty()


def test_feed_gap_spans_empty_days_without_rewriting_existing_files(warehouse, deliver):
    job = FeedGapStream(warehouse)
    deliver(job, [make_tick(1, at(0)), make_tick(2, at(3), venue="south")])
    files_before = get_data_file_mtimes(warehouse.root)
    deliver(job, [make_tick(3, at(9)), make_tick(4, at(9, hours=2))])
    assert files_before.items() <= get_data_file_mtimes(warehouse.root).items()
    assert values(job.result(), "gap_start", "gap_end") == [
        (at(0), at(9)),
        (at(9), at(9, hours=2)),
    ]
    deliver(job, [make_tick(5, at(5)), make_tick(6, at(9, hours=1))])
    assert values(job.result(), "gap_start", "gap_end") == [
        (at(0), at(5)),
        (at(5), at(9)),
    ]


def test_spread_accepts_late_ticks_until_finalized_by_watermark(
    warehouse, deliver, caplog
):
    job = SpreadStream(warehouse)
    deliver(job, [make_tick(1, at(), price=100.0), make_tick(2, at(minutes=9))])
    assert job.result().isEmpty()
    accepted_tick = make_tick(3, at(seconds=5), price=102.0, venue="south")
    deliver(job, [accepted_tick, accepted_tick, make_tick(4, at(minutes=11))])
    assert "too late" not in caplog.text
    deliver(job, [make_tick(5, at(seconds=9), price=1.0, venue="east")])
    assert "too late" in caplog.text
    actual = values(
        job.result(), "minute_start", "buy_venue", "sell_venue", "spread_pct"
    )
    assert actual == [(at(), "north", "south", 2)]
    assert values(job.set_aside(), "tick_id", "reason") == [(5, "late")]


def test_ongoing_outage_is_reported_exactly_once(warehouse, deliver):
    def make_ticks(venue, *minutes):
        return [
            make_tick(minute, at(minutes=minute), venue=venue) for minute in minutes
        ]

    job = OutageStream(warehouse)
    deliver(job, make_ticks("south", 0, 20) + make_ticks("north", 30, 90))
    assert job.result().isEmpty()
    for batch in (make_ticks("north", 91), make_ticks("south", 100, 140)):
        deliver(job, batch)
        actual = values(
            job.result(), "venue", "active_since", "silent_since", "active_minutes"
        )
        assert actual == [("south", at(), at(minutes=20), 2)]


def alerts_above_15(warehouse):
    rules = [
        {
            "rule_id": i,
            "asset_id": f"asset-{i}",
            "direction": "above",
            "threshold": 15.0,
        }
        | {"user_id": 1, "created_at": at()}
        for i in range(20)
    ]
    return AlertStream(warehouse, make_df(warehouse.spark, "alert_rules", rules))


def read_added_rows(warehouse, files_before):
    new_files = get_data_file_mtimes(warehouse.root).keys() - files_before
    return [
        row for file in new_files for row in pq.ParquetFile(file).read().to_pylist()
    ]


@pytest.mark.parametrize(
    "make_job, most_rows",
    [
        (CandleStream, 2),
        (VolumeSpikeStream, 6),
        (FeedGapStream, 2),
        (alerts_above_15, 1),
    ],
)
def test_late_tick_writes_bounded_rows_for_affected_asset_only(
    warehouse, deliver, make_job, most_rows
):
    job = make_job(warehouse)
    deliver(
        job,
        [
            make_tick(n, at(hours=n // 20 * 12), asset=f"asset-{n % 20}")
            for n in range(200)
        ],
    )
    files_before = get_data_file_mtimes(warehouse.root)
    deliver(
        job,
        [make_tick(999, at(2, hours=3), price=20.0, quantity=50.0, asset="asset-7")],
    )
    added_rows = read_added_rows(warehouse, files_before)
    assert 0 < len(added_rows) <= most_rows
    assert {row["asset_id"] for row in added_rows} == {"asset-7"}


def test_staging_upsert_writes_only_updated_row(warehouse, deliver):
    job = StagingStream(warehouse)
    deliver(job, make_snapshot(at(), *(record(f"asset-{i}") for i in range(50))))
    files_before = get_data_file_mtimes(warehouse.root)
    deliver(job, make_snapshot(at(1), record("asset-7", price=20)))
    assert [row["id"] for row in read_added_rows(warehouse, files_before)] == [
        "asset-7"
    ]
    assert values(job.result(), "current_price") == [10] * 49 + [20]


def test_compaction_drops_stale_rows_and_deletes_only_current_run_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_log, "FOLDERS_PER_LEVEL", 2)

    def append_batches(batch_ids):
        log = BatchLog(
            spark, str(tmp_path), "id bigint, batch_id int", batch_log.latest_by("id")
        )
        for batch_id in batch_ids:
            df = spark.range(3, numPartitions=1).selectExpr(
                "id", f"{batch_id} AS batch_id"
            )
            log.append(df, batch_id)
        return log

    append_batches([0])
    (other_run_dir,) = tmp_path.iterdir()
    log = append_batches([0, 1, 2, 3, 3, 4, 5, 6, 7, 8])
    assert values(log.rows(), "batch_id") == [7] * 3 + [8] * 3
    assert values(log.merged(), "id", "batch_id") == [(0, 8), (1, 8), (2, 8)]
    assert other_run_dir.exists() and len(list(tmp_path.iterdir())) < 12


@pytest.mark.parametrize(
    "job_type, signals_due", [(SpreadStream, 79), (OutageStream, 0)]
)
def test_future_dated_tick_is_quarantined_without_affecting_results(
    warehouse, deliver, job_type, signals_due
):
    job = job_type(warehouse)
    deliver(job, [make_tick(0, at(365)) | {"received_at": at()}])
    valid_ticks = [
        make_tick(
            2 * minute + venue_index,
            at(minutes=minute),
            price=10.0 + venue_index,
            venue=venue,
        )
        for minute in range(1, 91)
        for venue_index, venue in enumerate(("north", "south"))
    ]
    deliver(job, valid_ticks)
    assert job.result().count() == signals_due
    assert values(job.set_aside(), "tick_id", "reason") == [(0, "future")]


def test_outage_on_all_venues_is_reported_once_despite_crash(
    warehouse, deliver, monkeypatch
):
    deliver(
        OutageStream(warehouse),
        [make_tick(1, at()), make_tick(2, at(minutes=5), venue="south")],
    )
    job = OutageStream(Warehouse(warehouse.spark, warehouse.root))
    assert job.result().isEmpty()
    monkeypatch.setattr(signals, "utc_now", lambda: utc_now() + timedelta(minutes=75))
    with stop_at(OutageStream, "detect", call=2), pytest.raises(SimulatedCrash):
        deliver(job, [])
    deliver(job, [])
    actual = values(job.result(), "venue", "silent_since")
    assert actual == [("north", at()), ("south", at(minutes=5))]


def test_signal_stream_with_interval_emits_results_before_sleeping(warehouse, tmp_path):
    data_dir = write_table(
        tmp_path, "exchange_ticks", [make_tick(1, at()), make_tick(2, at(1))]
    )
    job = OutageStream(warehouse)
    mock_time = mock.Mock(**{"sleep.side_effect": SimulatedCrash})
    with mock.patch.object(signals, "time", mock_time), pytest.raises(SimulatedCrash):
        job.run_on_files(data_dir, "10 minutes")
    assert 500 < mock_time.sleep.call_args.args[0] < 600
    assert values(job.result(), "silent_since") == [at()]
