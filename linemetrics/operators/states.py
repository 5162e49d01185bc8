"""Machine status transitions and hourly state snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemetrics.functions.clock import HOUR, hour_start, period_index, add_micros
from linemetrics.operators.events import TIME_ORDER, machine_timelines
from linemetrics.operators.scans import Lag
from linemetrics.schemas import MACHINE_KEYS


def status_transitions(enriched: DataFrame) -> DataFrame:
    """Compute status transition counts and probabilities per ``machine_id``."""
    transitions = machine_timelines(enriched).scan(from_status=Lag("status_code")).rows
    counts = (
        transitions.where(F.col("from_status").isNotNull())
        .groupBy("machine_id", "from_status", F.col("status_code").alias("to_status"))
        .agg(F.count("*").alias("transitions"))
    )
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy("machine_id", "from_status")
    )
    return counts.withColumn("probability", F.col("transitions") / total_outgoing)


def fleet_state_by_hour(enriched: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Count machines per line and category at each UTC hour boundary.

    A machine's latest category is forward-filled until the event is ``max_age_hours`` old. Only the
    last event up to each boundary affects a snapshot, so the window processes one row per machine
    and hour.
    """
    next_full_hour = period_index(add_micros("event_time", -1), HOUR) + 1
    hourly_states = enriched.groupBy(
        *MACHINE_KEYS, next_full_hour.alias("first_hour")
    ).agg(F.max_by("category", F.struct(*TIME_ORDER)).alias("category"))
    replaced_at = F.lead("first_hour").over(
        Window.partitionBy(*MACHINE_KEYS).orderBy("first_hour")
    )
    last_hour = F.least(replaced_at, F.col("first_hour") + max_age_hours) - 1
    return (
        hourly_states.withColumn("last_hour", last_hour)
        .withColumn("snapshot_time", F.explode(F.sequence("first_hour", "last_hour")))
        .groupBy("snapshot_time", "line_id", "category")
        .agg(F.count("*").alias("machine_count"))
        .withColumn("snapshot_time", hour_start(F.col("snapshot_time")))
    )
