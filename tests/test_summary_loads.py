"""Tests for hourly summary loads: reruns, late events, failures and the audit log."""

import time
from datetime import timedelta
from functools import partial
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from linemetrics.jobs import summary
from linemetrics.jobs.audit import audited
from linemetrics.jobs.full_run import run_batch_pipeline
from linemetrics.jobs.ingest import append_events
from linemetrics.jobs.monitor import AlertMonitor
from linemetrics.operators.events import enrich
from linemetrics.operators.oee import hourly_oee
from linemetrics.operators.summary import load_violations, filter_summarisable
from linemetrics.schemas import (
    HOURLY_OEE_SCHEMA,
    MACHINE_HOUR_KEYS,
    PERCENT_COLUMNS,
    STAGING_SCHEMA,
)
from linemetrics.session import run_concurrently
from linemetrics.sources.dataset import Dataset
from linemetrics.sources.store import Store
from linemetrics.streaming.periodic import start_summary_loads
from tests.builders import (
    STATUS_ROWS,
    parse_decimals,
    event,
    make_example_events,
    make_daily_fleet_events,
    make_df,
    collect_tuples,
    values,
    write_tables,
)
from tests.failures import crash_before_publishing, unreadable

CNC_B = ("LINE_01", "CNC_B")
LATE_EVENT = event(19, 40, "45", 2, 0, machine=CNC_B)


@pytest.fixture
def filled(store):
    append_events(store, make_df(make_example_events()))
    return store


def read_run_outcomes(store):
    return collect_tuples(
        store.runs.read().orderBy("log_id"), "status", "rows_processed"
    )


def assert_summary_is_current(store):
    expected_df = hourly_oee(enrich(store.events.read(), store.statuses.read()))
    assert values(store.summary.read(), *HOURLY_OEE_SCHEMA.names) == values(expected_df)


def test_rerun_preserves_ids_and_metrics_and_updates_created_at(filled):
    summary.load_summary(filled)
    first_df = filled.summary.read()
    summary.load_summary(filled)
    second_df = filled.summary.read()
    assert values(first_df.drop("created_at")) == values(second_df.drop("created_at"))
    assert max(values(first_df, "created_at")) < min(values(second_df, "created_at"))
    assert read_run_outcomes(filled) == [("SUCCESS", 7)] * 2
    timestamps = [
        ts for run in values(filled.runs.read(), "start_time", "end_time") for ts in run
    ]
    assert timestamps == sorted(timestamps)


def test_load_does_not_delete_existing_rows(filled):
    summary.load_summary(filled)
    assert (
        summary.load_summary(
            filled, make_df([*make_example_events()[:9], event(20, 24 * 60)])
        )
        == 3
    )
    assert filled.summary.read().select("summary_id").distinct().count() == 8


def test_late_event_upsert_updates_only_affected_hour(filled):
    summary.load_summary(filled)
    before_df = filled.summary.read()
    assert (
        summary.upsert_hourly_summary(
            filled, summary.compute_affected_hours(filled, make_df([LATE_EVENT]))
        )
        == 1
    )
    after_df = filled.summary.read()
    assert collect_tuples(after_df.subtract(before_df), *PERCENT_COLUMNS) == [
        parse_decimals("50 66.67 100 33.34")
    ]
    assert values(after_df, "summary_id", *MACHINE_HOUR_KEYS) == values(
        before_df, "summary_id", *MACHINE_HOUR_KEYS
    )


@pytest.mark.parametrize(
    ("events", "fault"),
    [
        ([event(1, defect=None)], "null_total"),
        ([event(1, good=10, defect=-9)], "percentage_out_of_range"),
        ([event(1, machine=("x" * 51, "M"))], "name_too_long"),
    ],
)
def test_invalid_hour_fails_entire_load_and_is_logged(store, events, fault):
    with pytest.raises(summary.LoadRejectedError, match=fault):
        summary.load_summary(store, make_df([LATE_EVENT, *events]))
    assert store.summary.version() == 0
    assert read_run_outcomes(store) == [("FAILED", 0)]
    assert fault in store.runs.read().first()["error_message"]


def test_max_long_counts_report_violation_without_overflow(store):
    max_long = 2**63 - 1
    rows = [
        event(1, good=max_long, defect=1 - max_long),
        *[event(2, 60, good=max_long, defect=max_long)] * 2,
    ]
    hourly_df = hourly_oee(
        enrich(
            filter_summarisable(make_df(rows, STAGING_SCHEMA)), store.statuses.read()
        )
    )
    assert collect_tuples(load_violations(hourly_df), "violation") == [
        ("percentage_out_of_range",)
    ]


def test_crash_during_write_preserves_existing_rows(filled):
    summary.load_summary(filled)
    rows_before = values(filled.summary.read())
    append_events(filled, make_df([LATE_EVENT]))
    with crash_before_publishing("hourly_production_summary"):
        summary.load_summary(filled)
    assert values(filled.summary.read()) == rows_before
    summary.load_summary(filled)
    assert_summary_is_current(filled)
    assert read_run_outcomes(filled) == [("SUCCESS", 7), ("FAILED", 0), ("SUCCESS", 7)]


def test_incremental_load_recovers_from_failure_and_applies_status_updates(filled):
    loader = summary.IncrementalSummaryLoader(filled)
    loader.run()
    append_events(filled, make_df([LATE_EVENT, event(20, 600, defect=None)]))
    with pytest.raises(summary.LoadRejectedError):
        loader.run()
    append_events(filled, make_df([event(21, 601)]))
    loader.run()
    loader.run()
    assert_summary_is_current(filled)

    filled.statuses.replace(
        filled.statuses.read().withColumn("category", F.lit("Idle"))
    )
    loader.run()
    assert_summary_is_current(filled)
    assert read_run_outcomes(filled) == [
        ("SUCCESS", 7),
        ("FAILED", 0),
        *[("SUCCESS", 8)] * 3,
    ]


def test_restarted_incremental_load_reads_only_new_data(spark, store):
    def run_new_loader():
        return summary.IncrementalSummaryLoader(Store(spark, store.root.path)).run()

    append_events(store, make_df(make_daily_fleet_events()))
    assert run_new_loader() == 32
    files_before = set(store.summary.read().inputFiles())
    with unreadable(store.events.folder):
        with unreadable(store.summary.folder):
            assert run_new_loader() == 32
        append_events(
            store,
            make_df(event(99 + n, 70 * n, machine=("LINE_0", "M")) for n in (0, 1)),
        )
        assert run_new_loader() == 33
    assert len(files_before - set(store.summary.read().inputFiles())) == 1
    assert len(files_before) > 4
    assert_summary_is_current(store)


def test_load_reads_only_affected_summary_partitions(store):
    summary.load_summary(store, make_df(make_daily_fleet_events()))
    with unreadable(store.summary.folder):
        summary.load_summary(store, make_df([event(99, -24 * 60)]))
    assert store.summary.read().select("summary_id").distinct().count() == 33


def test_concurrent_jobs_get_unique_log_ids(spark, store):
    barrier = Barrier(4)
    logs = (Store(spark, store.root.path).runs for _ in range(4))
    run_concurrently(
        spark, *(partial(audited, log, "job", barrier.wait) for log in logs)
    )
    assert values(store.runs.read(), "log_id") == [(1,), (2,), (3,), (4,)]
    assert values(store.runs.read(), "rows_processed") == [(0,), (1,), (2,), (3,)]


def test_incremental_load_overwrites_hour_with_missing_source_events(store):
    summary.load_summary(store, make_df([event(1, good=50), event(2, 60, good=50)]))
    loader = summary.IncrementalSummaryLoader(store)
    assert loader.run() == 0
    append_events(store, make_df([event(3, good=2)]))
    assert loader.run() == 1
    assert values(store.summary.read(), "total_good_units") == [(2,), (50,)]


def test_scheduled_loads_start_immediately_and_survive_failures_and_restarts(store):
    def run_until(expected_outcomes, every):
        query = start_summary_loads(store, every)
        try:
            deadline = time.monotonic() + 120
            while (
                read_run_outcomes(store)[-len(expected_outcomes) :] != expected_outcomes
            ):
                assert query.isActive and time.monotonic() < deadline
        finally:
            query.stop()

    append_events(store, make_df([event(1, defect=None)]))
    run_until([("FAILED", 0)] * 2, every=timedelta(seconds=1))
    append_events(store, make_df([event(2)]))
    run_until([("SUCCESS", 1)], every=timedelta(days=1))
    assert_summary_is_current(store)


def test_batch_pipeline_is_idempotent(spark, tmp_path):
    feed = [
        LATE_EVENT | {"batch_no": 1},
        LATE_EVENT | {"batch_no": 2, "good_units": 9},
        event(1, batch_no=1),
    ]
    tables = {"machine_telemetry": make_example_events(), "telemetry_feed": feed}
    dataset = Dataset(
        spark, write_tables(tmp_path / "in", downtime_reasons=STATUS_ROWS, **tables)
    )
    store = Store(spark, str(tmp_path / "store"))
    with crash_before_publishing("defect_streaks"):
        run_batch_pipeline(dataset, store)
    first_results = run_batch_pipeline(dataset, store)
    second_results = run_batch_pipeline(dataset, store)

    assert {name: values(df) for name, df in first_results.items()} == {
        name: values(df) for name, df in second_results.items()
    }
    events_df = store.events.read().drop("message_id")
    assert values(events_df) == values(make_df([*make_example_events(), LATE_EVENT]))
    assert AlertMonitor(store).alerts.read().count() == 18
    # The summary load runs concurrently with the monitor, so it succeeded even when the monitor crashed.
    assert read_run_outcomes(store) == [("SUCCESS", 7)] * 3
    assert_summary_is_current(store)
