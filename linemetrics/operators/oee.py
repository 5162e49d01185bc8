"""Aggregate events into totals and compute Overall Equipment Effectiveness (OEE).

Totals are additive. They are partially aggregated before the single shuffle, so high-volume
machines do not skew it, and totals of disjoint sets of events can be merged later.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemetrics.functions import clock, oee
from linemetrics.functions.events import (
    is_breakdown,
    is_idle,
    is_maintenance,
    is_running,
    produced_units,
    sum_duration_where,
)
from linemetrics.functions.reuse import reused
from linemetrics.schemas import MACHINE_KEYS, MACHINE_HOUR_KEYS, PERCENT_COLUMNS


@reused
def _event_totals() -> tuple[Column, ...]:
    return (
        F.count("*").alias("total_cycles"),
        F.sum("good_units").alias("total_good_units"),
        F.sum("defect_units").alias("total_defect_units"),
        F.sum(produced_units()).alias("total_produced_units"),
        sum_duration_where(is_running()).alias("operating_time_sec"),
        sum_duration_where(is_breakdown()).alias("unplanned_downtime_sec"),
        sum_duration_where(is_maintenance()).alias("planned_downtime_sec"),
        sum_duration_where(is_idle()).alias("idle_time_sec"),
    )


def hourly_totals(enriched: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate event counts, units and seconds in each state per UTC hour and machine.

    Each event is attributed entirely to the hour in which it started. If either unit count is
    null, the event is excluded from produced units, but its other count is still summed.
    """
    hour = clock.event_hour().alias("hour_bucket")
    totals = enriched.groupBy(hour, *MACHINE_KEYS).agg(*_event_totals(), *extra_aggs)
    return totals.withColumn("hour_bucket", clock.hour_start(F.col("hour_bucket")))


def merge_totals(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum both inputs per key, using the columns of ``right``. An all-null sum stays null."""
    sum_exprs = (
        F.expr(
            f"CAST(sum({field.name}) AS {field.dataType.simpleString()}) AS {field.name}"
        )
        for field in right.schema
        if field.name not in keys
    )
    return left.select(*right.columns).union(right).groupBy(*keys).agg(*sum_exprs)


def _pillars(ideal_time: Column) -> dict[str, Column]:
    operating_time = F.col("operating_time_sec")
    return {
        "availability_pct": oee.availability(
            operating_time, F.col("unplanned_downtime_sec")
        ),
        "performance_pct": oee.performance(ideal_time, operating_time),
        "quality_pct": oee.quality(
            F.col("total_good_units"), F.col("total_produced_units")
        ),
    }


@reused
def _standard_pillars() -> dict[str, Column]:
    return _pillars(oee.ideal_time())


@reused
def _effectiveness() -> Column:
    return oee.effectiveness(
        *map(F.col, ["availability_pct", "performance_pct", "quality_pct"])
    )


def with_oee(totals: DataFrame, ideal_time: Column | None = None) -> DataFrame:
    """Add availability, performance, quality and their product, OEE, to ``totals``.

    ``ideal_time`` is how long the produced units should have taken. By default it is derived from
    the machine's standard cycle time.
    """
    oee_factors = _standard_pillars() if ideal_time is None else _pillars(ideal_time)
    return totals.withColumns(oee_factors).withColumn("oee_pct", _effectiveness())


def hourly_oee(
    enriched: DataFrame, standards: oee.CycleTimeStandards | None = None
) -> DataFrame:
    """Compute totals and OEE per UTC hour and machine, using given or default ideal cycle times."""
    ideal_time = None if standards is None else oee.ideal_time(standards)
    return with_oee(hourly_totals(enriched), ideal_time)


def daily_oee(enriched: DataFrame, time_zone: str) -> DataFrame:
    """Compute totals and OEE per machine and day in ``time_zone``. DST days can have 25 hours."""
    local_date = clock.local_date("event_time", time_zone).alias("local_date")
    return with_oee(enriched.groupBy(local_date, *MACHINE_KEYS).agg(*_event_totals()))


def with_effective_standard(events: DataFrame, standards: DataFrame) -> DataFrame:
    """Add the ``ideal_cycle_sec`` in effect for each event's ``machine_id`` at its start time.

    Revisions are converted to non-overlapping validity periods, so the point-in-time join matches
    at most one per event. A revision superseded by a correction gets an empty period.
    """
    valid_from = clock.epoch_seconds(F.col("valid_from"))
    revision_window = Window.partitionBy("machine_id").orderBy(
        "valid_from", "standard_id"
    )
    validity_periods = standards.select(
        F.col("machine_id").alias("standard_for"),
        F.timestamp_seconds(valid_from).alias("holds_from"),
        F.timestamp_seconds(F.lead(valid_from).over(revision_window)).alias(
            "holds_until"
        ),
        "ideal_cycle_sec",
    )
    join_condition = (
        (F.col("machine_id") == F.col("standard_for"))
        & (F.col("event_time") >= F.col("holds_from"))
        & (F.col("holds_until").isNull() | (F.col("event_time") < F.col("holds_until")))
    )
    ideal_cycle_sec = F.coalesce("ideal_cycle_sec", oee.ideal_cycle_sec(standards={}))
    return events.join(validity_periods, join_condition, "left").select(
        *events.columns, ideal_cycle_sec.alias("ideal_cycle_sec")
    )


def hourly_oee_by_standards(enriched: DataFrame, standards: DataFrame) -> DataFrame:
    """Compute hourly OEE, taking each event's ideal time from effective-dated ``standards``."""
    ideal_time = F.sum(F.col("ideal_cycle_sec") * produced_units()).cast(
        "decimal(24,2)"
    )
    totals = hourly_totals(
        with_effective_standard(enriched, standards), ideal_time.alias("ideal_time_sec")
    )
    return with_oee(totals, F.col("ideal_time_sec")).select(
        *MACHINE_HOUR_KEYS, "ideal_time_sec", "operating_time_sec", *PERCENT_COLUMNS
    )
