"""Streaming job that matches each breakdown to the machine's return to production."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linemetrics.functions.clock import to_micros, add_micros, utc_date
from linemetrics.functions.events import has_valid_cycle, is_breakdown, is_running
from linemetrics.operators.events import enrich
from linemetrics.operators.recovery import (
    EVENT_REF_COLUMNS,
    prefilter_recovery_cycles,
    with_recoveries,
)
from linemetrics.schemas import INSTANT, LONG, TEXT, build_schema
from linemetrics.session import cached, use_microsecond_timestamps
from linemetrics.sources.store import Store
from linemetrics.sources.tables import AppendTable, VersionedTable
from linemetrics.streaming.runner import (
    POLL_INTERVAL,
    TriggerInterval,
    start_foreach_batch,
)

EVENT_TIME_SCHEMA = build_schema(
    event_id=LONG, line_id=TEXT, machine_id=TEXT, event_time=INSTANT
)
RECOVERY_SCHEMA = build_schema(
    EVENT_TIME_SCHEMA, recovery_event_id=LONG, recovered_at=INSTANT
)


def recovery_table(store: Store) -> VersionedTable:
    """Return the table of all breakdowns. Recovery columns are null until a match arrives."""
    return store.versioned_table(
        "breakdown_recoveries", RECOVERY_SCHEMA, "event_time", store.line_buckets
    )


def _get_daily_time_ranges(rows: DataFrame, offset: timedelta) -> DataFrame:
    """Return, per line, every UTC ``day`` between ``event_time`` and ``event_time + offset``.

    ``first`` and ``last`` are the min and max times, in microseconds, of the events in each group.
    """
    event_micros = F.unix_micros("event_time")
    event_day, offset_day = (
        F.unix_date(utc_date(add_micros("event_time", delta)))
        for delta in (0, to_micros(offset))
    )
    grouped = rows.groupBy("line_id", event_day.alias("own"), offset_day.alias("moved"))
    ranges_df = grouped.agg(
        F.min(event_micros).alias("first"), F.max(event_micros).alias("last")
    )
    daily_df = ranges_df.withColumn("day", F.explode(F.sequence("own", "moved")))
    return daily_df.withColumn("day", F.date_from_unix_date("day"))


def _read_cycles_after_breakdowns(
    history: AppendTable, breakdowns: DataFrame, within: timedelta
) -> DataFrame:
    """Read a superset of the stored cycles that start at most ``within`` after any breakdown.

    Each day is filtered to the time range of its breakdowns, which skips most of its files. Only
    breakdowns older than the latest cycle read are looked up, usually few enough to broadcast.
    """
    by_day = _get_daily_time_ranges(breakdowns, within).groupBy("day")
    time_ranges = by_day.agg(
        F.min("first"), F.max("last") + to_micros(within)
    ).collect()
    if not time_ranges:
        return history.read_appends([])
    days, starts, ends = zip(*time_ranges)
    range_predicate = " OR ".join(
        f"event_time >= timestamp_micros({start}) AND event_time <= timestamp_micros({end})"
        for start, end in zip(starts, ends)
    )
    cycles = history.read(days).where(range_predicate)
    event_micros = F.unix_micros("event_time")
    latest_cycle_micros = cycles.agg(F.max(event_micros)).first()[0]
    if latest_cycle_micros is None:
        return history.read_appends([])
    late_breakdowns = breakdowns.where(event_micros < latest_cycle_micros)
    return prefilter_recovery_cycles(
        cycles, late_breakdowns, late_breakdowns.count(), within
    )


def start_recovery_matching(
    store: Store,
    events: DataFrame,
    every: TriggerInterval = POLL_INTERVAL,
    within: timedelta = timedelta(minutes=15),
) -> StreamingQuery:
    """Start matching breakdowns to recoveries incrementally, regardless of arrival order.

    Either can be days late, which rules out a watermarked stream-stream join. New cycles are matched
    against stored breakdowns in the affected partitions, and new breakdowns against cycles from
    earlier batches that start shortly after them. Nothing else is reprocessed.
    """
    table = recovery_table(store)
    history = store.append_table(
        "production_cycles", EVENT_TIME_SCHEMA, dated_by="event_time"
    )
    partitions_agg = F.collect_set(table.part_on(F.col("day")))

    def process_batch(rows: DataFrame, batch_name: str) -> None:
        if table.notes().get("last_batch") == batch_name:
            return
        breakdowns = enrich(rows, store.status_lookup()).where(is_breakdown())
        # List the history files before appending this batch's cycles, or they would be read twice.
        with (
            use_microsecond_timestamps(rows.sparkSession),
            cached(breakdowns.select(*EVENT_REF_COLUMNS)) as new_breakdowns,
            cached(
                _read_cycles_after_breakdowns(history, new_breakdowns, within)
            ) as stored_cycles,
        ):
            new_cycles = history.append(rows.where(is_running()), name=batch_name)
            lookback_df = _get_daily_time_ranges(
                new_cycles.union(new_breakdowns), -within
            )
            partitions = lookback_df.agg(partitions_agg).first()[0]
            matched_df = with_recoveries(
                table.read(partitions).unionByName(
                    new_breakdowns, allowMissingColumns=True
                ),
                new_cycles.union(stored_cycles),
                within,
            )
            table.replace(matched_df, partitions, last_batch=batch_name)

    input_df = events.where(has_valid_cycle()).select(*EVENT_REF_COLUMNS, "status_code")
    return start_foreach_batch(
        input_df, process_batch, store, "breakdown_recovery", every
    )
