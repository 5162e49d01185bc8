"""Streaming sessionization and machine inactivity alerts."""

from datetime import timedelta
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linemetrics.functions.clock import to_micros, add_micros, utc_date
from linemetrics.operators.activity import (
    merge_sessions,
    build_partial_sessions,
    find_affected_sessions,
    detect_silences,
)
from linemetrics.schemas import INSTANT, INT, LONG, MACHINE_KEYS, TEXT, build_schema
from linemetrics.session import cached
from linemetrics.sources.store import Store
from linemetrics.sources.tables import AppendTable, VersionedTable
from linemetrics.streaming.runner import (
    POLL_INTERVAL,
    TriggerInterval,
    start_foreach_batch,
)

SESSION_SCHEMA = build_schema(
    line_id=TEXT,
    machine_id=TEXT,
    started_at=INSTANT,
    last_event_at=INSTANT,
    event_count=LONG,
    good_units=LONG,
    defect_units=LONG,
)
LAST_SEEN_SCHEMA = build_schema(line_id=TEXT, machine_id=TEXT, last_seen_at=INSTANT)
INACTIVITY_ALERT_SCHEMA = build_schema(
    LAST_SEEN_SCHEMA, batch_no=INT, clock_time=INSTANT
)


def session_table(store: Store) -> VersionedTable:
    """Return the table of machine sessions, including open ones, partitioned by end date."""
    return store.versioned_table(
        "production_sessions", SESSION_SCHEMA, "last_event_at", store.line_buckets
    )


def start_sessions(
    store: Store,
    events: DataFrame,
    every: TriggerInterval = POLL_INTERVAL,
    max_pause: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Start the sessionization query. Arbitrarily late events can extend or merge sessions.

    Only partitions containing new or changed sessions are rewritten.
    """
    table = session_table(store)
    # A session that ended more than max_pause before a partial session began cannot merge with it.
    earliest_part = table.part_on(
        utc_date(add_micros("started_at", -to_micros(max_pause)))
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if table.notes().get("last_batch") == batch_id:
            return
        with cached(build_partial_sessions(batch_df, max_pause)) as partial_df:
            (start_parts,) = partial_df.agg(F.collect_set(earliest_part)).first()
            if not start_parts:
                return
            affected_df = find_affected_sessions(
                table.read(table.parts_from(start_parts)), partial_df, max_pause
            )
            _, parts = table.extent_of(affected_df.unionByName(partial_df))
            merged_df = merge_sessions(
                table.read(parts).unionByName(partial_df), max_pause
            )
            table.replace(merged_df, parts, last_batch=batch_id)

    input_df = events.select(*MACHINE_KEYS, "event_time", "good_units", "defect_units")
    return start_foreach_batch(
        input_df, process_batch, store, "production_sessions", every
    )


def get_inactivity_alert_table(store: Store) -> AppendTable:
    """Return the inactivity alert table, with one alert per machine and last-seen timestamp."""
    return store.append_table("silence_alerts", INACTIVITY_ALERT_SCHEMA)


def start_silence_alerts(
    store: Store,
    feed: DataFrame,
    every: TriggerInterval = POLL_INTERVAL,
    limit: timedelta = timedelta(hours=2),
) -> StreamingQuery:
    """After each feed batch, alert on machines over ``limit`` behind the fleet's max event time."""
    alert_table = get_inactivity_alert_table(store)
    state_table = store.versioned_table("last_seen", LAST_SEEN_SCHEMA)
    last_seen = F.max("last_seen_at").alias("last_seen_at")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        metadata = state_table.notes()
        if metadata.get("last_batch") == batch_id:
            return
        max_times = dict(
            sorted(batch_df.groupBy("batch_no").agg(F.unix_micros(last_seen)).collect())
        )
        if not max_times:
            return
        prev_watermark = metadata.get("clock")
        times = (
            ts if prev_watermark is None else max(ts, prev_watermark)
            for ts in max_times.values()
        )
        watermarks = dict(zip(max_times, accumulate(times, max)))
        last_seen_df = (
            batch_df.groupBy(*MACHINE_KEYS, "batch_no")
            .agg(last_seen)
            .unionByName(state_table.read(), allowMissingColumns=True)
        )
        alerts_df = detect_silences(last_seen_df, watermarks, prev_watermark, limit)
        alert_table.append(alerts_df, name=batch_id)
        state_table.replace(
            last_seen_df.groupBy(*MACHINE_KEYS).agg(last_seen),
            last_batch=batch_id,
            clock=max(watermarks.values()),
        )

    input_df = feed.select(
        *MACHINE_KEYS, "batch_no", F.col("event_time").alias("last_seen_at")
    )
    return start_foreach_batch(input_df, process_batch, store, "silence_alerts", every)
