"""Test appending entries to the run log."""

import pytest

from coinstrata.plans.run_log import ACTIVITY, RunLog, publish_activity_view
from coinstrata.settings import DEFAULT_RUN_TIME
from coinstrata.sources.tables import read_table
from tests.comparing import assert_matches_sql, run_sql
from tests.faults import SimulatedCrash, stop_at
from tests.tables import values


def test_appending_and_rejecting_reports_is_idempotent(spark, warehouse, odd_dir):
    run_log = RunLog(warehouse)
    reports_df = read_table(spark, odd_dir, "stage_reports")
    for _ in range(2):
        run_log.import_entries(read_table(spark, odd_dir, "run_log"))
    run_log.append_reports(reports_df.orderBy("report_id").limit(40), DEFAULT_RUN_TIME)
    with stop_at(RunLog, "_append"), pytest.raises(SimulatedCrash):
        run_log.append_reports(reports_df, DEFAULT_RUN_TIME)
    for _ in range(2):
        run_log.append_reports(reports_df, DEFAULT_RUN_TIME)

    assert_matches_sql(run_log.entries(), "run_log_append", odd_dir)
    rejected = run_sql("refused_stage_reports", odd_dir).to_pylist()
    expected = sorted((report["report_id"], report["reason"]) for report in rejected)
    assert values(run_log.refused(), "report_id", "reason") == expected


def test_logged_entries_get_sequential_ids_and_appear_in_activity_view(warehouse):
    run_log = RunLog(warehouse)
    assert run_log.log("bronze", "running") == 1
    publish_activity_view(warehouse, run_log.path)
    assert run_log.log("bronze", "success", 100, 1.005, metadata={"files": []}) == 2
    actual = values(
        warehouse.read_view(ACTIVITY), "list_position", "run_id", "records_processed"
    )
    assert actual == [(1, 2, 100), (2, 1, None)]
    entry = run_log.entries().filter("run_id = 2").first()
    assert (str(entry.duration_seconds), entry.metadata) == ("1.01", '{"files": []}')
    with pytest.raises(ValueError):
        run_log.log("s" * 51, "success")
