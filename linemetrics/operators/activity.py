"""Machine activity: sessionization, inactivity detection and sliding-window defect totals."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemetrics.functions.clock import to_micros, period_index, add_micros
from linemetrics.functions.events import produced_units
from linemetrics.functions.literals import array_literal
from linemetrics.operators.intervals import group_overlapping_intervals
from linemetrics.operators.sequences import Sequences
from linemetrics.schemas import MACHINE_KEYS


def build_partial_sessions(events: DataFrame, max_gap: timedelta) -> DataFrame:
    """Aggregate events into one partial session per machine and time bucket.

    Buckets are ``max_gap`` long, so no gap within a bucket can split a session.
    """
    partial_sessions = events.groupBy(
        *MACHINE_KEYS, period_index("event_time", max_gap).alias("period")
    ).agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("last_event_at"),
        F.count("*").alias("event_count"),
        F.sum("good_units").alias("good_units"),
        F.sum("defect_units").alias("defect_units"),
    )
    return partial_sessions.drop("period")


def merge_sessions(partial_sessions: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each machine's sessions that overlap or are at most ``max_gap`` apart.

    The number of partial sessions per machine is bounded by the time span, not by event volume.
    """
    by_start = Sequences.uncut(
        partial_sessions, MACHINE_KEYS, ["started_at", "last_event_at"]
    )
    return group_overlapping_intervals(
        by_start, "started_at", "last_event_at", max_gap
    ).agg(
        F.max("last_event_at").alias("last_event_at"),
        *(
            F.sum(name).alias(name)
            for name in ("event_count", "good_units", "defect_units")
        ),
    )


def find_affected_sessions(
    sessions: DataFrame, partial_sessions: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return the sessions that :func:`merge_sessions` would merge with any partial session."""
    merge_ranges = partial_sessions.select(
        *MACHINE_KEYS,
        add_micros("started_at", -to_micros(max_gap)).alias("reach_from"),
        add_micros("last_event_at", to_micros(max_gap)).alias("reach_until"),
    )
    same_machine = " AND ".join(
        f"session.{name} = piece.{name}" for name in MACHINE_KEYS
    )
    join_condition = F.expr(
        f"{same_machine} AND last_event_at >= reach_from AND started_at <= reach_until"
    )
    return sessions.alias("session").join(
        merge_ranges.alias("piece"), join_condition, "left_semi"
    )


def sliding_line_totals(
    events: DataFrame, length: timedelta, slide: timedelta
) -> DataFrame:
    """Return event and unit totals per line and sliding window.

    Events are pre-aggregated per ``slide``, so only these totals are exploded across windows.
    """
    if length % slide:
        raise ValueError("a window must last a whole number of slides")
    panes = events.groupBy(
        "line_id", period_index("event_time", slide).alias("pane")
    ).agg(
        F.count("*").alias("event_count"),
        F.sum("defect_units").alias("defect_units"),
        F.sum(produced_units()).alias("produced_units"),
    )
    first_pane = F.explode(F.sequence(F.col("pane") - (length // slide - 1), "pane"))
    window_start = F.timestamp_micros(F.col("pane") * to_micros(slide)).alias(
        "window_start"
    )
    aggregates = (
        F.sum(name).alias(name)
        for name in ("event_count", "defect_units", "produced_units")
    )
    return (
        panes.withColumn("pane", first_pane)
        .groupBy("line_id", window_start)
        .agg(*aggregates)
    )


def detect_silences(
    last_seen: DataFrame,
    watermarks: Mapping[int, int],
    previous_watermark: int | None,
    timeout: timedelta,
) -> DataFrame:
    """Return each ``last_seen_at`` of a machine with the first batch after which it timed out.

    ``last_seen`` holds each machine's latest event time per ``batch_no``; a null ``batch_no``
    represents all earlier batches. ``watermarks`` gives the fleet's latest event time after each
    batch, and ``previous_watermark`` the one before these batches, both in microseconds. Timeouts
    that had already occurred by ``previous_watermark`` are excluded.
    """
    window_spec = (
        f"PARTITION BY {', '.join(MACHINE_KEYS)} ORDER BY batch_no NULLS FIRST"
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    last_seen_updates = (
        last_seen.selectExpr(
            "*",
            f"max(last_seen_at) OVER ({window_spec} {preceding_frame}) AS seen_before",
        )
        .where("seen_before IS NULL OR last_seen_at > seen_before")
        .selectExpr(
            "*",
            f"lead(batch_no) OVER ({window_spec}) AS next_batch_no",
            f"unix_micros(last_seen_at) + {to_micros(timeout)} AS deadline",
        )
    )
    if previous_watermark is not None:
        last_seen_updates = last_seen_updates.where(
            f"batch_no IS NOT NULL OR deadline >= {previous_watermark}"
        )
    batches = array_literal(
        [
            {"number": batch_no, "clock": watermark}
            for batch_no, watermark in sorted(watermarks.items())
        ],
        "struct<number: int, clock: long>",
    )

    def is_timed_out(batch: Column) -> Column:
        batch_no = batch["number"]
        is_out_of_range = (F.col("batch_no") > batch_no) | (
            F.col("next_batch_no") <= batch_no
        )
        return (F.col("deadline") < batch["clock"]) & ~is_out_of_range.eqNullSafe(True)

    detections = last_seen_updates.withColumn(
        "noticed", F.get(F.filter(batches, is_timed_out), 0)
    )
    return detections.where("noticed IS NOT NULL").select(
        *MACHINE_KEYS,
        "last_seen_at",
        F.col("noticed.number").alias("batch_no"),
        F.timestamp_micros("noticed.clock").alias("clock_time"),
    )
