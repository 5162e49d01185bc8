"""Alerting rules: defect streaks, and an alert type, severity and message for every event.

A machine's streak counts its consecutive defect events in arrival order. Invalid readings,
breakdowns and events without a defect count carry no quality signal and leave it unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemetrics.functions.clock import event_date
from linemetrics.functions.events import has_defects, has_valid_cycle, is_breakdown
from linemetrics.functions.reuse import reused
from linemetrics.functions.text import fill
from linemetrics.operators.scans import RunningSumWithReset
from linemetrics.operators.sequences import Sequences
from linemetrics.operators.streaks import group_streaks
from linemetrics.schemas import MACHINE_KEYS

# Minimum streak length at which a defect event is classified as a spike.
SPIKE_THRESHOLD = 2

ALERT_VIEW_COLUMNS = [
    "event_id",
    *MACHINE_KEYS,
    "alert_type",
    "severity",
    "streak",
    "message",
]


@reused
def _has_quality_signal() -> Column:
    return has_valid_cycle() & ~is_breakdown() & F.col("defect_units").isNotNull()


@reused
def _streak_step() -> dict[str, Column]:
    return {
        "_gain": (_has_quality_signal() & has_defects()).cast("long"),
        "_resets": _has_quality_signal() & ~has_defects(),
    }


def with_streaks(
    enriched: DataFrame,
    initial_state: DataFrame | None = None,
    max_key_rows: int | None = None,
) -> DataFrame:
    """Add the machine's ``streak`` after each event.

    ``initial_state`` holds each machine's ``streak`` before these events; machines not in it start
    at 0. It is unioned in as the first row of each sequence to avoid a join on the machine keys.
    """
    steps = enriched.withColumns(_streak_step())
    if initial_state is not None:
        seed_rows = initial_state.select(*MACHINE_KEYS, F.col("streak").alias("_gain"))
        steps = steps.unionByName(seed_rows, allowMissingColumns=True)
    sequences = Sequences.of(steps, MACHINE_KEYS, ["event_id"], max_key_rows)
    scanned = sequences.scan(
        streak=RunningSumWithReset("_gain", restart="_resets")
    ).rows
    return scanned.where(F.col("event_id").isNotNull()).select(
        *enriched.columns, "streak"
    )


@reused
def _classification_columns(threshold: int) -> dict[str, Column]:
    # Rules in order of precedence: (condition, alert type, severity, message template).
    rules = [
        (
            ~has_valid_cycle(),
            "DATA_QUALITY_ERROR",
            "ERROR",
            "Invalid cycle time ({cycle_time_sec}s) at Event ID: {event_id}",
        ),
        (
            is_breakdown(),
            "CRITICAL_BREAKDOWN",
            "WARNING",
            "{status_name} (Status: {status_code}) | Loss Time: {cycle_time_sec}s",
        ),
        (
            F.col("defect_units").isNull(),
            "DATA_QUALITY_ERROR",
            "ERROR",
            "Missing defect count at Event ID: {event_id}",
        ),
        (
            has_defects() & (F.col("streak") >= threshold),
            "QUALITY_SPIKE",
            "ERROR",
            "{streak} CONSECUTIVE DEFECT EVENTS! (Latest: {defect_units} defect units)",
        ),
        (
            has_defects(),
            "DEFECT_DETECTED",
            "WARNING",
            "Defect Units: {defect_units} | Good Units: {good_units}",
        ),
        (
            F.lit(True),
            "HEALTHY",
            "INFO",
            "Output: {good_units} units ({cycle_time_sec}s)",
        ),
    ]
    conditions, *outcomes = zip(*rules)
    return {
        name: F.coalesce(
            *(F.when(cond, fill(text)) for cond, text in zip(conditions, templates))
        )
        for name, templates in zip(["alert_type", "severity", "message"], outcomes)
    }


def classify(streaks: DataFrame, threshold: int = SPIKE_THRESHOLD) -> DataFrame:
    """Add ``alert_type``, ``severity`` and ``message`` from each event's first matching rule."""
    return streaks.withColumns(_classification_columns(threshold))


def breakdown_alerts(enriched: DataFrame) -> DataFrame:
    """Return one alert per valid breakdown, with its duration as loss time. Supports streaming."""
    return enriched.where(has_valid_cycle() & is_breakdown()).select(
        "event_id",
        *MACHINE_KEYS,
        "status_code",
        "status_name",
        F.col("cycle_time_sec").alias("loss_time_sec"),
    )


def quality_spikes(enriched: DataFrame, threshold: int = SPIKE_THRESHOLD) -> DataFrame:
    """Return the defect events at which the machine's streak is at least ``threshold``."""
    streaks = with_streaks(enriched.where(_has_quality_signal()))
    return streaks.where(has_defects() & (F.col("streak") >= threshold)).select(
        "event_id", *MACHINE_KEYS, "event_time", "streak", "defect_units"
    )


def defect_runs(enriched: DataFrame, threshold: int = SPIKE_THRESHOLD) -> DataFrame:
    """Summarise each streak that reached ``threshold``: event range, defects and reset event."""
    sequences = Sequences.of(
        enriched.where(_has_quality_signal()), MACHINE_KEYS, ["event_id"]
    )
    is_defective = has_defects()
    runs = group_streaks(sequences, is_defective).agg(
        F.min("event_id").alias("first_event_id"),
        F.max(F.when(is_defective, F.col("event_id"))).alias("last_event_id"),
        F.count_if(is_defective).alias("streak_length"),
        F.sum(F.when(is_defective, F.col("defect_units"))).alias("defect_units"),
        F.min(F.when(is_defective, F.col("event_time"))).alias("started_at"),
        F.max(F.when(~is_defective, F.col("event_id"))).alias("reset_event_id"),
    )
    return runs.where(F.col("streak_length") >= threshold).drop("streak_no")


def daily_alert_summary(classified: DataFrame) -> DataFrame:
    """Return event and machine counts and the longest streak per UTC date, line and alert type."""
    keys = ["event_date", "line_id", "alert_type", "severity"]
    per_machine = (
        classified.withColumn("event_date", event_date())
        .groupBy(*keys, "machine_id")
        .agg(F.count("*").alias("event_count"), F.max("streak").alias("max_streak"))
    )
    return per_machine.groupBy(*keys).agg(
        F.sum("event_count").alias("event_count"),
        F.count("*").alias("machine_count"),
        F.max("max_streak").alias("max_streak"),
    )
