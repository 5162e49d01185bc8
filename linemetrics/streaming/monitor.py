"""Streaming alert monitors and stateless breakdown alerts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linemetrics.jobs.monitor import AlertMonitor, StartPosition
from linemetrics.operators.alerts import breakdown_alerts
from linemetrics.operators.events import enrich
from linemetrics.schemas import CYCLE_SECONDS, LONG, MACHINE_KEYS, TEXT, build_schema
from linemetrics.sources.store import Store
from linemetrics.sources.tables import AppendTable
from linemetrics.streaming.runner import (
    POLL_INTERVAL,
    TriggerInterval,
    start_foreach_batch,
)

FEED_JOB = "feed_monitor"

BREAKDOWN_ALERT_SCHEMA = build_schema(
    event_id=LONG,
    line_id=TEXT,
    machine_id=TEXT,
    status_code=LONG,
    status_name=TEXT,
    loss_time_sec=CYCLE_SECONDS,
)


def start_monitor(
    store: Store,
    events: DataFrame,
    every: TriggerInterval = POLL_INTERVAL,
    start: StartPosition = "earliest",
) -> StreamingQuery:
    """Start classifying a stream of events that arrive in id order."""
    monitor = AlertMonitor(store, start)
    return start_foreach_batch(events, monitor.watch_events, store, monitor.name, every)


def start_feed_monitor(
    store: Store,
    feed: DataFrame,
    every: TriggerInterval = POLL_INTERVAL,
    start: StartPosition = "earliest",
) -> StreamingQuery:
    """Start classifying a feed with duplicate and late rows, skipping any at or below the cursor."""
    monitor = AlertMonitor(store, start, FEED_JOB)
    return start_foreach_batch(feed, monitor.watch_feed, store, monitor.name, every)


def get_breakdown_alert_table(store: Store) -> AppendTable:
    """Return the alert table, which holds one row per breakdown."""
    return store.append_table("breakdown_alerts", BREAKDOWN_ALERT_SCHEMA)


def start_breakdown_alerts(
    store: Store, events: DataFrame, every: TriggerInterval = POLL_INTERVAL
) -> StreamingQuery:
    """Start appending an alert for each breakdown, using the status table as of processing time."""
    table = get_breakdown_alert_table(store)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.append(
            breakdown_alerts(enrich(batch_df, store.status_lookup())), name=batch_name
        )

    input_df = events.select("event_id", *MACHINE_KEYS, "status_code", "cycle_time_sec")
    return start_foreach_batch(
        input_df, process_batch, store, "breakdown_alerts", every
    )
