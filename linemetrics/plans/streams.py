"""Run each streaming job on a replay of an input table and return its output table."""

from functools import partial
from statistics import median_low

from pyspark.sql import DataFrame, SparkSession

from linemetrics.jobs.monitor import AlertMonitor
from linemetrics.operators.alerts import ALERT_VIEW_COLUMNS
from linemetrics.operators.events import EVENT_VIEW_COLUMNS, deduplicate_feed
from linemetrics.schemas import EVENT_SCHEMA
from linemetrics.sources.dataset import EVENT_TABLE, STATUS_TABLE, Dataset
from linemetrics.sources.store import Store
from linemetrics.streaming import (
    activity,
    drift,
    ingest,
    live_state,
    monitor,
    recovery,
    totals,
)
from linemetrics.streaming.replay import StreamingJob, Replay


def _create_store(data: Dataset) -> Store:
    store = Store.scratch(data, EVENT_TABLE, STATUS_TABLE)
    store.runs.create()
    return store


def _run_job_on_events(spark: SparkSession, data_dir: str, job: StreamingJob) -> Store:
    """Replay all stored events through ``job`` in event id order and return the store."""
    data = Dataset(spark, data_dir)
    store = _create_store(data)
    Replay.in_parts(data.events(), "event_id").play(job, store)
    return store


def _run_job_on_feed(spark: SparkSession, data_dir: str, job: StreamingJob) -> Store:
    """Replay the feed through ``job`` a few batches at a time and return the store."""
    data = Dataset(spark, data_dir)
    store = _create_store(data)
    Replay.in_parts(data.feed(), "batch_no").play(job, store)
    return store


def _appended_events(store: Store) -> DataFrame:
    return store.events.read_appends(store.events.appends())


def stream_telemetry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the gateway message stream and return the resulting events."""
    data = Dataset(spark, data_dir)
    store = _create_store(data)
    Replay.in_parts(data.inbox(), "message_id").play(ingest.start_message_ingest, store)
    return _appended_events(store).select("message_id", *EVENT_SCHEMA.names)


def stream_feed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the at-least-once feed to the event table, and return the new events."""
    store = _run_job_on_feed(spark, data_dir, ingest.start_feed_append)
    return _appended_events(store).select(*EVENT_SCHEMA.names)


def stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag invalid readings, breakdowns, defects and defect spikes in the event stream."""
    store = _run_job_on_events(spark, data_dir, monitor.start_monitor)
    return AlertMonitor(store).alerts.read().select(*ALERT_VIEW_COLUMNS)


def stream_monitor_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed's events in id order, starting after the latest stored event."""
    data = Dataset(spark, data_dir)
    store = _create_store(data)
    start_from_latest = partial(monitor.start_monitor, start="latest")
    Replay.in_parts(deduplicate_feed(data.feed()), "event_id").play(
        start_from_latest, store
    )
    return (
        AlertMonitor(store, "latest")
        .alerts.read()
        .select(*ALERT_VIEW_COLUMNS)
        .drop("message")
    )


def stream_monitor_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed one batch at a time, stopping and restarting the job halfway through."""
    data = Dataset(spark, data_dir)
    store = _create_store(data)
    replay = Replay.by_delivery(data.feed())
    start_from_zero = partial(monitor.start_feed_monitor, start=0)
    if replay.cuts:
        replay.play(start_from_zero, store, through=median_low(replay.cuts))
    replay.play(start_from_zero, store)
    alerts = AlertMonitor(store, 0, monitor.FEED_JOB).alerts.read()
    return alerts.select(*ALERT_VIEW_COLUMNS, "batch_no").drop("message")


def stream_breakdown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert with the lost time for every breakdown as it arrives."""
    store = _run_job_on_events(spark, data_dir, monitor.start_breakdown_alerts)
    return monitor.get_breakdown_alert_table(store).read()


def stream_hourly_oee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly OEE incrementally; late events update their hour with no lateness limit."""
    return totals.live_oee_table(
        _run_job_on_events(spark, data_dir, totals.start_hourly_oee)
    ).read()


def stream_sliding_defect_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each line's defect rate over 15-minute sliding windows."""
    store = _run_job_on_events(spark, data_dir, totals.start_sliding_defect_rate)
    return totals.defect_window_table(store).read()


def stream_machine_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest event per machine from a feed with duplicate and late events."""
    store = _run_job_on_feed(spark, data_dir, live_state.start_machine_state)
    return live_state.machine_state_table(store).read().select(*EVENT_VIEW_COLUMNS)


def stream_production_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each machine's event stream using a ten-minute inactivity gap."""
    return activity.session_table(
        _run_job_on_events(spark, data_dir, activity.start_sessions)
    ).read()


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once when a machine is inactive for two hours, measured in fleet-wide event time."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(data)
    Replay.by_delivery(data.feed()).play(activity.start_silence_alerts, store)
    return activity.get_inactivity_alert_table(store).read()


def stream_breakdown_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each arriving breakdown with the machine's return to production within 15 minutes."""
    store = _run_job_on_events(spark, data_dir, recovery.start_recovery_matching)
    return recovery.recovery_table(store).read()


def stream_cycle_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a machine's cycle time persistently exceeds its standard."""
    return drift.get_drift_alert_table(
        _run_job_on_events(spark, data_dir, drift.start_drift_alerts)
    ).read()
