"""Downtime analysis: stoppage causes, episodes, and their impact on machines and lines."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemetrics.functions.clock import SECOND, event_end, to_micros, period_index
from linemetrics.functions.events import (
    is_breakdown,
    is_idle,
    is_running,
    sum_duration_where,
)
from linemetrics.functions.exact import percentage, quotient
from linemetrics.operators.events import TIME_ORDER, machine_timelines, filter_stoppages
from linemetrics.operators.intervals import group_overlapping_intervals
from linemetrics.operators.scans import LastNonNull, Lag, RunningSum
from linemetrics.operators.sequences import Sequences
from linemetrics.schemas import MACHINE_KEYS, STORED_PERCENT, TOTAL_SECONDS


def downtime_pareto(valid: DataFrame) -> DataFrame:
    """Rank each line's stoppage reasons by lost time, with individual and cumulative shares."""
    reasons = (
        filter_stoppages(valid)
        .groupBy("line_id", "status_code", "status_name")
        .agg(F.sum("cycle_time_sec").alias("lost_sec"))
    )
    window = Window.partitionBy("line_id").orderBy(F.desc("lost_sec"), "status_code")
    line_loss = F.sum("lost_sec").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    cumulative_loss = F.sum("lost_sec").over(window)
    return reasons.withColumns(
        {
            "loss_rank": F.row_number().over(window),
            "share_pct": percentage(F.col("lost_sec"), line_loss).cast(STORED_PERCENT),
            "cumulative_pct": percentage(cumulative_loss, line_loss).cast(
                STORED_PERCENT
            ),
        }
    )


def downtime_episodes(valid: DataFrame) -> DataFrame:
    """Return one row per run of a machine's consecutive stoppage events with the same status."""
    is_start = ~F.col("status_code").eqNullSafe(F.col("previous_status"))
    stops = (
        machine_timelines(valid)
        .scan(previous_status=Lag("status_code"))
        .where(~is_running())
        .scan(
            first_event_id=LastNonNull(F.when(is_start, F.col("event_id"))),
            place=RunningSum(F.lit(1)),
        )
    )
    episodes = stops.rows.groupBy(
        *MACHINE_KEYS, "first_event_id", "status_code", "category"
    ).agg(
        F.max_by("event_id", "place").alias("last_event_id"),
        F.min("event_time").alias("started_at"),
        F.count("*").alias("event_count"),
        F.sum("cycle_time_sec").alias("lost_sec"),
    )
    return episodes.select(
        *MACHINE_KEYS,
        "first_event_id",
        "last_event_id",
        "status_code",
        "category",
        "started_at",
        "event_count",
        "lost_sec",
    )


def machine_reliability(valid: DataFrame) -> DataFrame:
    """Compute MTBF and MTTR per machine. Consecutive breakdown events count as one failure."""
    events = machine_timelines(valid).scan(was_down=Lag(is_breakdown())).rows
    machines = events.groupBy(*MACHINE_KEYS).agg(
        F.count_if(is_breakdown() & ~F.col("was_down").eqNullSafe(True)).alias(
            "failures"
        ),
        sum_duration_where(is_running()).alias("operating_sec"),
        sum_duration_where(is_breakdown()).alias("repair_sec"),
    )
    return machines.withColumns(
        {
            "mtbf_sec": quotient(F.col("operating_sec"), F.col("failures")).cast(
                TOTAL_SECONDS
            ),
            "mttr_sec": quotient(F.col("repair_sec"), F.col("failures")).cast(
                TOTAL_SECONDS
            ),
        }
    )


def line_outages(valid: DataFrame, max_gap: timedelta = SECOND) -> DataFrame:
    """Return the intervals in which at least one machine on a line was broken down."""
    breakdowns = valid.where(is_breakdown()).withColumn("end_time", event_end())
    by_line = Sequences.of(breakdowns, ["line_id"], TIME_ORDER)
    return group_overlapping_intervals(by_line, "event_time", "end_time", max_gap).agg(
        F.max("end_time").alias("ended_at"),
        F.count("*").alias("event_count"),
        F.count_distinct("machine_id").alias("machine_count"),
    )


def _join_recent_peer_events(
    events: DataFrame, peer_events: DataFrame, timestamp: Column, within: timedelta
) -> DataFrame:
    """Return one row per event and ``other_machine_id`` on its line with a recent prior peer event.

    To avoid an event-to-event range join, time is bucketed into periods of length ``within``. Only
    a peer's first event in the same period and its last event in the previous one are needed.
    """
    time_columns = {
        "at": F.unix_micros(timestamp),
        "period": period_index(timestamp, within),
    }
    is_same_period = F.col("ahead") == 0
    peer_bounds = (
        peer_events.withColumns(time_columns)
        .withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(
            "line_id",
            (F.col("period") + F.col("ahead")).alias("period"),
            F.col("machine_id").alias("other_machine_id"),
        )
        .agg(
            F.min(F.when(is_same_period, F.col("at"))).alias("first_in_period"),
            F.max(F.when(~is_same_period, F.col("at"))).alias("last_before_period"),
        )
    )
    is_recent = (F.col("first_in_period") < F.col("at")) | (
        F.col("at") - F.col("last_before_period") <= to_micros(within)
    )
    return (
        events.withColumns(time_columns)
        .join(peer_bounds, ["line_id", "period"])
        .where(is_recent & (F.col("machine_id") != F.col("other_machine_id")))
    )


def breakdown_knock_on(valid: DataFrame, within: timedelta = 120 * SECOND) -> DataFrame:
    """Count, per machine pair on a line, how often one went idle soon after the other broke down."""
    breakdowns = valid.where(is_breakdown())
    idle_events = valid.where(is_idle())
    machine_id = F.col("machine_id")
    peer_id = F.col("other_machine_id")
    idle_stats = (
        _join_recent_peer_events(idle_events, breakdowns, F.col("event_time"), within)
        .groupBy(
            "line_id",
            peer_id.alias("broken_machine_id"),
            machine_id.alias("idle_machine_id"),
        )
        .agg(
            F.count("*").alias("idle_events"), F.sum("cycle_time_sec").alias("idle_sec")
        )
    )
    # Negate the timestamps so that the same lookback join finds idle events after a breakdown.
    negated_time = F.timestamp_micros(-F.unix_micros("event_time"))
    breakdown_stats = (
        _join_recent_peer_events(breakdowns, idle_events, negated_time, within)
        .groupBy(
            "line_id",
            machine_id.alias("broken_machine_id"),
            peer_id.alias("idle_machine_id"),
        )
        .agg(F.count("*").alias("breakdown_events"))
    )
    return breakdown_stats.join(
        idle_stats, ["line_id", "broken_machine_id", "idle_machine_id"]
    )
