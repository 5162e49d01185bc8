"""Tests for streaming jobs under restarts, crashes, backlogs and late-arriving data."""

from datetime import timedelta
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linemetrics.jobs.ingest import append_events
from linemetrics.jobs.monitor import AlertMonitor
from linemetrics.operators import alerts
from linemetrics.operators.oee import hourly_oee
from linemetrics.operators.recovery import with_recoveries
from linemetrics.schemas import FEED_SCHEMA, STATUS_SCHEMA
from linemetrics.session import setting
from linemetrics.sources.files import Location
from linemetrics.streaming import (
    activity,
    drift,
    ingest,
    live_state,
    monitor,
    recovery,
    totals,
)
from linemetrics.streaming.replay import Replay
from linemetrics.streaming.runner import start_foreach_batch
from tests.builders import (
    JAM,
    NO_MATERIAL,
    timestamp_at,
    make_enriched_df,
    event,
    make_example_events,
    make_daily_fleet_events,
    make_df,
    values,
)
from tests.failures import crash_after_batch, crash_before_publishing, unreadable

OTHER_MACHINE = ("LINE_02", "CNC_A")


@pytest.fixture
def deliver(store):
    """Return a helper that appends rows to the landing table, then starts or resumes a job until caught up."""
    landing = store.append_table("landing", FEED_SCHEMA)

    def run(job, *rows):
        if rows:
            landing.append(make_df(reversed(rows), FEED_SCHEMA))
        job(store, landing.stream(), every=None).awaitTermination()

    return run


@pytest.fixture
def deliver_badly(deliver):
    """Like ``deliver``, but crash before ``table`` is published and again after the batch, then retry."""

    def run(job, table, *rows):
        with crash_before_publishing(table):
            deliver(job, *rows)
        with crash_after_batch():
            deliver(job)
        deliver(job)

    return run


def read_streak_alerts(store, *monitor_args):
    return values(
        AlertMonitor(store, *monitor_args).alerts.read(), "event_id", "streak"
    )


@pytest.mark.parametrize("table", ["alerts", "defect_streaks"])
def test_streaming_monitor_matches_batch_results(store, deliver, deliver_badly, table):
    events = make_example_events()
    deliver(monitor.start_monitor, *events[:3])
    deliver_badly(monitor.start_monitor, table, *events[3:8])
    deliver(monitor.start_monitor, events[3], *events[8:])

    expected_df = alerts.classify(alerts.with_streaks(make_enriched_df(events)))
    actual_df = AlertMonitor(store).alerts.read()
    assert values(actual_df, *alerts.ALERT_VIEW_COLUMNS) == values(
        expected_df, *alerts.ALERT_VIEW_COLUMNS
    )
    progress = AlertMonitor(store).progress()
    assert (progress.cursor, progress.classified, progress.skipped) == (18, 17, 1)


@pytest.mark.parametrize("atomic_renames", [True, False])
def test_replay_emits_one_chunk_per_micro_batch(store, monkeypatch, atomic_renames):
    monkeypatch.setattr(Location, "renames_atomically", lambda _: atomic_renames)
    batches = []

    def job(store, stream_df, every):
        def record_batch(batch_df, _):
            batches.append([event_id for (event_id,) in values(batch_df, "event_id")])

        return start_foreach_batch(stream_df, record_batch, store, "note", every)

    replay = Replay(make_df(map(event, [9, 1, 5, 2])), "event_id", cuts=[2, 3, 5])
    replay.play(job, store, through=3)
    assert batches == [[1, 2]]
    replay.play(job, store)
    assert batches == [[1, 2], [5], [9]]


def test_stream_completes_step_from_interrupted_batch_run(store):
    append_events(store, make_df(make_example_events()[:3]))
    with crash_before_publishing("defect_streaks"):
        AlertMonitor(store).catch_up()
    append_events(store, make_df(make_example_events()[3:6]))
    monitor.start_monitor(store, store.events.stream(), every=None).awaitTermination()
    assert read_streak_alerts(store) == [(1, 0), (2, 1), (3, 1), (4, 2), (5, 2), (6, 3)]


def test_start_position_persists_across_restarts(store):
    def run_monitor_from_latest():
        monitor.start_monitor(
            store, store.events.stream(), None, "latest"
        ).awaitTermination()

    append_events(store, make_df(make_example_events()[:3]))
    run_monitor_from_latest()
    append_events(store, make_df(make_example_events()[3:6]))
    run_monitor_from_latest()
    assert read_streak_alerts(store, "latest") == [(4, 1), (5, 1), (6, 2)]


@pytest.mark.parametrize("deliveries_per_batch", [1, 3])
def test_feed_monitor_cursor_is_independent_of_batch_size(
    store, deliver, deliveries_per_batch
):
    deliveries = [
        [
            event(2, defect=1),
            event(2, defect=1),
            event(5, machine=OTHER_MACHINE),
            event(9, status=None),
        ],
        [event(4), event(5, machine=OTHER_MACHINE), event(6, defect=1)],
        [event(3), event(7, defect=1)],
    ]
    numbered = [
        [row | {"batch_no": n} for row in rows] for n, rows in enumerate(deliveries)
    ]
    for offset in range(0, 3, deliveries_per_batch):
        backlog = numbered[offset : offset + deliveries_per_batch]
        deliver(monitor.start_feed_monitor, *(row for rows in backlog for row in rows))
    assert read_streak_alerts(store, "earliest", monitor.FEED_JOB) == [
        (2, 1),
        (5, 0),
        (6, 2),
        (7, 3),
    ]
    assert AlertMonitor(store, job=monitor.FEED_JOB).progress().skipped == 4


def test_catch_up_counts_event_behind_cursor_as_skipped(store):
    append_events(store, make_df([event(1), event(10)]))
    AlertMonitor(store).catch_up()
    with unreadable(store.events.folder):
        append_events(store, make_df([event(11)]))
        store.events.append(make_df([event(5, status=JAM)], store.events.schema))
        AlertMonitor(store).catch_up()
    progress = AlertMonitor(store).progress()
    assert (progress.cursor, progress.classified, progress.skipped) == (11, 3, 1)


def test_monitors_have_independent_start_positions_cursors_and_alerts(store):
    append_events(store, make_df([event(1, defect=1)]))
    AlertMonitor(store).catch_up()
    assert AlertMonitor(store, "latest").start_position == 1
    append_events(store, make_df([event(2, defect=1)]))
    for start in ("latest", "earliest"):
        AlertMonitor(store, start).catch_up()
    assert (read_streak_alerts(store), read_streak_alerts(store, "latest")) == (
        [(1, 1), (2, 2)],
        [(2, 1)],
    )


@pytest.mark.parametrize("job", [monitor.start_monitor, monitor.start_feed_monitor])
def test_monitor_scans_each_micro_batch_once(store, job):
    landing = store.append_table("landing", FEED_SCHEMA)
    landing.append(
        make_df((event(n, batch_no=n // 10) for n in range(1, 100)), FEED_SCHEMA)
    )
    query = job(store, landing.stream(), every=None)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 99


def test_running_alert_and_state_streams_pick_up_new_status(store):
    landing = store.append_table("landing", FEED_SCHEMA)
    jobs = (monitor.start_breakdown_alerts, live_state.start_machine_state)
    queries = [job(store, landing.stream(), every=timedelta(0)) for job in jobs]

    def append_and_process(row):
        landing.append(make_df([row], FEED_SCHEMA))
        for query in queries:
            query.processAllAvailable()

    try:
        append_and_process(event(1, batch_no=1))
        new_status = {
            "status_code": 9,
            "status_name": "Power Cut",
            "category": "Unplanned Downtime",
        }
        store.statuses.replace(
            store.statuses.read().union(make_df([new_status], STATUS_SCHEMA))
        )
        append_and_process(event(2, status=9, batch_no=2))
    finally:
        for query in queries:
            query.stop()
    for table in (
        monitor.get_breakdown_alert_table(store),
        live_state.machine_state_table(store),
    ):
        assert values(table.read(), "event_id", "status_name") == [(2, "Power Cut")]


@pytest.mark.parametrize(
    ("job", "table_of"),
    [
        (activity.start_sessions, activity.session_table),
        (totals.start_hourly_oee, totals.live_oee_table),
        (totals.start_sliding_defect_rate, totals.defect_window_table),
        (recovery.start_recovery_matching, recovery.recovery_table),
        (live_state.start_machine_state, live_state.machine_state_table),
    ],
)
def test_late_event_rewrites_only_affected_partition(store, deliver, job, table_of):
    deliver(job, *make_daily_fleet_events(status=JAM))
    files_before = set(table_of(store).read().inputFiles())
    deliver(job, event(99, 5, machine=("LINE_0", "M")))
    files_after = set(table_of(store).read().inputFiles())
    assert (
        len(files_before - files_after)
        == len(files_after - files_before)
        == 1
        < len(files_after)
    )


def test_breakdown_alerts_are_written_exactly_once(store, deliver, deliver_badly):
    assert monitor.get_breakdown_alert_table(store).read().isEmpty()
    deliver(monitor.start_breakdown_alerts, *make_example_events()[:9])
    deliver(monitor.start_breakdown_alerts)
    deliver_badly(
        monitor.start_breakdown_alerts, "breakdown_alerts", *make_example_events()[9:]
    )
    assert values(monitor.get_breakdown_alert_table(store).read(), "event_id") == [
        (3,),
        (10,),
        (15,),
    ]


def test_feed_append_deduplicates_and_keeps_first_version(
    store, deliver, deliver_badly
):
    append_events(store, make_df([event(5, good=50)]))
    deliver(
        ingest.start_feed_append, event(5, batch_no=1), event(7, good=70, batch_no=1)
    )
    later_events = [
        event(7, batch_no=2),
        event(2, good=20, batch_no=2),
        event(2, batch_no=3),
    ]
    deliver_badly(ingest.start_feed_append, "machine_telemetry", *later_events)
    assert values(store.events.read(), "event_id", "good_units") == [
        (2, 20),
        (5, 50),
        (7, 70),
    ]


def test_live_oee_does_not_double_count_events(store, deliver, deliver_badly):
    events = [*make_example_events(), event(19, -9000)]
    deliver(totals.start_hourly_oee, events[13], *events[:4])
    assert (
        totals.live_oee_table(store).read().where("total_defect_units IS NULL").count()
        == 1
    )
    deliver_badly(
        totals.start_hourly_oee, "job_execution_logs", *events[4:13], *events[14:]
    )
    assert values(totals.live_oee_table(store).read()) == values(
        hourly_oee(make_enriched_df(events))
    )
    assert values(store.runs.read(), "status", "rows_processed") == [
        ("SUCCESS", 2),
        ("SUCCESS", 8),
    ]


def test_late_event_updates_sliding_windows(store, deliver, deliver_badly):
    job = partial(totals.start_sliding_defect_rate, length=timedelta(minutes=10))
    deliver(job, event(1, 5, good=3))
    deliver_badly(job, "sliding_defect_rate", event(2, 4, good=0, defect=1))
    windows_df = totals.defect_window_table(store).read()
    assert values(windows_df, "window_start", "window_end", "defect_rate_pct") == [
        (timestamp_at(-5), timestamp_at(5), 100),
        (timestamp_at(0), timestamp_at(10), 25),
        (timestamp_at(5), timestamp_at(15), 0),
    ]


def test_lower_event_id_does_not_overwrite_machine_state(store, deliver, deliver_badly):
    job = live_state.start_machine_state
    table = live_state.machine_state_table(store)
    deliver(
        job, event(5, good=50, batch_no=1), event(6, machine=OTHER_MACHINE, batch_no=1)
    )
    assert values(table.read(), "event_id", "good_units") == [(5, 50), (6, 1)]
    later_events = [
        event(4, 99),
        event(5),
        event(9, status=None),
        event(8, good=None, machine=OTHER_MACHINE),
    ]
    deliver_badly(
        job, "machine_state", *(row | {"batch_no": 2} for row in later_events)
    )
    assert values(table.read(), "event_id", "good_units") == [(5, 50), (8, None)]


def test_running_enrichment_applies_status_update_to_new_rows_only(store):
    landing = store.append_table("landing", FEED_SCHEMA)
    query = live_state.start_enrichment(store, landing.stream(), every=timedelta(0))
    try:
        landing.append(
            make_df([event(1, status=NO_MATERIAL, batch_no=1)] * 2, FEED_SCHEMA)
        )
        query.processAllAvailable()
        store.statuses.replace(
            store.statuses.read().withColumn("category", F.lit("Edited"))
        )
        landing.append(make_df([event(1, status=NO_MATERIAL, batch_no=2)], FEED_SCHEMA))
        query.processAllAvailable()
    finally:
        query.stop()
    enriched_df = live_state.get_enriched_feed_table(store).read()
    assert values(enriched_df, "batch_no", "category") == [(1, "Idle"), (2, "Edited")]


def test_late_event_merges_sessions_across_midnight(store, deliver, deliver_badly):
    midnight = 16 * 60
    table = activity.session_table(store)
    deliver(activity.start_sessions, event(1, midnight - 5), event(2, midnight + 15))
    assert table.read().count() == 2
    late_events = [event(3, midnight + 5), event(4, midnight + 25.01)]
    deliver_badly(activity.start_sessions, "production_sessions", *late_events)
    assert values(table.read(), "started_at", "last_event_at", "event_count") == [
        (timestamp_at(midnight - 5), timestamp_at(midnight + 15), 3),
        (timestamp_at(midnight + 25.01), timestamp_at(midnight + 25.01), 1),
    ]


def test_late_event_extends_start_of_multi_day_session(store, deliver):
    deliver(activity.start_sessions, *(event(n, 10 * n) for n in range(500)))
    deliver(activity.start_sessions, event(500, -10))
    sessions = values(activity.session_table(store).read(), "started_at", "event_count")
    assert sessions == [(timestamp_at(-10), 501)]


@pytest.mark.parametrize("deliveries_per_batch", [1, 5])
def test_each_inactivity_period_alerts_once(
    store, deliver, deliver_badly, deliveries_per_batch
):
    later_events = [
        event(3, 120, machine=OTHER_MACHINE, batch_no=2),
        event(4, 121, machine=OTHER_MACHINE, batch_no=3),
        event(5, -30, batch_no=4),
        event(6, 500, machine=OTHER_MACHINE, batch_no=5),
        event(7, 10, batch_no=6),
    ]
    job = activity.start_silence_alerts
    deliver(job, event(1, 0, batch_no=1))
    for index in range(0, len(later_events) - deliveries_per_batch):
        deliver(job, later_events[index])
    deliver_badly(job, "last_seen", *later_events[-deliveries_per_batch:])
    actual = values(
        activity.get_inactivity_alert_table(store).read(),
        "last_seen_at",
        "batch_no",
        "clock_time",
    )
    assert actual == [
        (timestamp_at(0), 3, timestamp_at(121)),
        (timestamp_at(10), 6, timestamp_at(500)),
    ]


def test_large_delivery_backlog_is_processed_in_one_batch(store, deliver):
    backlog = [event(n, n, machine=OTHER_MACHINE, batch_no=n) for n in range(1, 5000)]
    deliver(monitor.start_feed_monitor, event(0, batch_no=0), *backlog)
    deliver(activity.start_silence_alerts)
    assert AlertMonitor(store, job=monitor.FEED_JOB).progress().classified == 5000
    assert values(activity.get_inactivity_alert_table(store).read(), "batch_no") == [
        (121,)
    ]


def test_recoveries_are_matched_regardless_of_arrival_order(
    store, deliver, deliver_badly
):
    def read_matches():
        return values(
            recovery.recovery_table(store).read(), "event_id", "recovery_event_id"
        )

    job = recovery.start_recovery_matching
    midnight = 16 * 60
    deliver(
        job, event(1, 0, status=JAM), event(2, 0), event(3, 15), event(4, midnight + 5)
    )
    assert read_matches() == [(1, 3)]
    breakdowns = [event(7, midnight - 10, status=JAM), event(8, 99, status=JAM)]
    deliver_badly(job, "breakdown_recoveries", event(5, 9), event(6, 9), *breakdowns)
    assert read_matches() == [(1, 5), (7, 4), (8, None)]


def test_new_cycles_are_joined_once_and_reread_only_for_late_breakdowns(
    deliver, monkeypatch
):
    cycle_ids_per_call = []

    def spy_with_recoveries(breakdowns, cycles, within):
        cycle_ids_per_call.append(
            [event_id for (event_id,) in values(cycles, "event_id")]
        )
        return with_recoveries(breakdowns, cycles, within)

    monkeypatch.setattr(recovery, "with_recoveries", spy_with_recoveries)
    job = recovery.start_recovery_matching
    deliver(
        job,
        event(1, 0, status=JAM),
        event(2, 5),
        event(3, 65),
        event(4, 65, machine=OTHER_MACHINE),
    )
    deliver(job, event(5, 60, status=JAM), event(6, 200, status=JAM), event(7, 205))
    assert cycle_ids_per_call == [[2, 3, 4], [3, 7]]


@pytest.mark.parametrize("minutes", [2, 15])
def test_out_of_order_recoveries_match_brute_force_results(store, deliver, minutes):
    rng = Random(5)
    within = timedelta(minutes=minutes)
    times = [16 * 60 + rng.randrange(-40 * minutes, 40 * minutes) for _ in range(300)]
    cycles = [event(n, times[n]) for n in range(100)]
    breakdowns = [event(n, times[n], status=JAM) for n in [*range(100, 300), 299]]
    shuffled_events = rng.sample(cycles + breakdowns, 301)
    for batch in (shuffled_events[:150], shuffled_events[150:]):
        deliver(partial(recovery.start_recovery_matching, within=within), *batch)

    def find_first_cycle_after(start):
        candidate_ids = [n for n in range(100) if 0 < times[n] - start <= minutes]
        return min(candidate_ids, key=times.__getitem__, default=None)

    expected = [
        (row["event_id"], find_first_cycle_after(times[row["event_id"]]))
        for row in breakdowns
    ]
    actual_df = recovery.recovery_table(store).read()
    assert values(actual_df, "event_id", "recovery_event_id") == expected


def test_cycle_files_have_timestamp_statistics_despite_int96_config(store, deliver):
    with setting(store.spark, "spark.sql.parquet.outputTimestampType", "INT96"):
        deliver(recovery.start_recovery_matching, event(1, 0), event(2, 5))
    (file,) = Path(store.root.path).glob("production_cycles/append=*/*/*.parquet")
    timestamp_stats = pq.read_metadata(file).row_group(0).column(3).statistics
    assert (timestamp_stats.min, timestamp_stats.max) == (
        timestamp_at(0),
        timestamp_at(5),
    )


def test_drift_sums_persist_across_restarts(store, deliver, deliver_badly):
    # CNC_A is allowed 15 seconds per unit and alerts when its cumulative excess is over 120 seconds.
    job = drift.start_drift_alerts
    deliver(job, event(1, cycle="1"), event(2, cycle="75"))
    deliver_badly(
        job,
        "drift_sums",
        event(3, cycle="75"),
        event(4, cycle="200", machine=OTHER_MACHINE),
    )
    deliver(job, event(5, cycle="16"), event(6, cycle="135"))
    actual = values(drift.get_drift_alert_table(store).read(), "event_id", "excess_sec")
    assert actual == [(4, 185), (5, 121)]
