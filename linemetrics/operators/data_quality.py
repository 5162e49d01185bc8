"""Data quality profiles of the stored events: gaps, duplicates and late arrivals."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemetrics.functions.clock import (
    HOUR,
    SECOND,
    micros_to_seconds,
    event_date,
    event_end,
    event_hour,
    to_micros,
    period_index,
)
from linemetrics.functions.events import has_valid_cycle, produced_units
from linemetrics.functions.exact import percentage
from linemetrics.operators.events import machine_timelines, apply_quality_gate
from linemetrics.operators.scans import RunningMax, RunningMin, RunningSum
from linemetrics.operators.sequences import Sequences
from linemetrics.schemas import EVENT_SCHEMA, MACHINE_KEYS, STORED_PERCENT

# Two events are duplicates of one reading if they match on every column except the id.
READING_COLUMNS = [name for name in EVENT_SCHEMA.names if name != "event_id"]


def quality_profile(events: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return each check's failure count and the percentage of clean events per UTC date and line."""
    checks = {
        "unknown_status": F.col("category").isNull(),
        "bad_cycle": ~has_valid_cycle(),
        "missing_count": produced_units().isNull(),
        "negative_count": F.least("good_units", "defect_units", F.lit(0)) < 0,
    }
    clean_count = F.count_if(~F.greatest(*checks.values()))
    return (
        events.join(statuses, "status_code", "left")
        .groupBy(event_date().alias("event_date"), "line_id")
        .agg(
            F.count("*").alias("event_count"),
            *(
                F.count_if(is_violated).alias(name)
                for name, is_violated in checks.items()
            ),
            percentage(clean_count, F.count("*"))
            .cast(STORED_PERCENT)
            .alias("clean_pct"),
        )
    )


def resent_events(events: DataFrame) -> DataFrame:
    """Return the duplicates of earlier readings, with the original id and their ``copy_no``."""
    numbered = Sequences.of(events, READING_COLUMNS, ["event_id"]).scan(
        original_event_id=RunningMin("event_id"), copy_no=RunningSum(F.lit(1))
    )
    return numbered.rows.where(F.col("copy_no") > 1).select(
        "event_id", "original_event_id", *MACHINE_KEYS, "copy_no"
    )


def deduplicate_readings(events: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the id of the first arrival."""
    return events.groupBy(*READING_COLUMNS).agg(F.min("event_id").alias("event_id"))


def reporting_gaps(
    events: DataFrame,
    tolerance: timedelta = SECOND,
    max_gap: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Return the working time not covered by any event, per UTC date and machine.

    OEE sums event durations, so it misses this time. A gap runs from the latest end so far to the
    next start, and is attributed to that start's date. Gaps longer than ``max_gap`` are treated as
    pauses and excluded.
    """
    valid = apply_quality_gate(events).valid
    coverage = (
        machine_timelines(valid)
        .scan(covered_until=RunningMax(event_end(), before=True))
        .rows
    )
    gap = F.unix_micros("event_time") - F.unix_micros("covered_until")
    unreported = F.when((gap > to_micros(tolerance)) & (gap <= to_micros(max_gap)), gap)
    return coverage.groupBy(event_date().alias("event_date"), *MACHINE_KEYS).agg(
        F.sum("cycle_time_sec").alias("reported_sec"),
        F.count(unreported).alias("gaps"),
        micros_to_seconds(F.coalesce(F.sum(unreported), F.lit(0))).alias(
            "unreported_sec"
        ),
    )


def late_event_profile(events: DataFrame) -> DataFrame:
    """Summarise each machine's late events, measured against its running maximum event time."""
    arrivals = (
        Sequences.of(events, MACHINE_KEYS, ["event_id"])
        .scan(front=RunningMax("event_time"))
        .rows
    )
    lateness = F.unix_micros("front") - F.unix_micros("event_time")
    in_earlier_hour = event_hour() < period_index("front", HOUR)
    return arrivals.groupBy(*MACHINE_KEYS).agg(
        F.count("*").alias("event_count"),
        F.count_if(lateness > 0).alias("late_events"),
        F.count_if(in_earlier_hour).alias("earlier_hour_events"),
        micros_to_seconds(F.max(lateness)).alias("max_lateness_sec"),
    )
