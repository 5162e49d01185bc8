"""Predicates and metrics for machine events. Category predicates require the status table join."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemetrics.functions.reuse import reused

# Normal running is a single status code; the other states are categories in the status table.
RUNNING_STATUS = 1
BREAKDOWN_CATEGORY = "Unplanned Downtime"
MAINTENANCE_CATEGORY = "Planned Maintenance"
IDLE_CATEGORY = "Idle"


@reused
def is_running() -> Column:
    """Match normal production cycles, excluding other codes in the Production category."""
    return F.col("status_code") == RUNNING_STATUS


@reused
def is_breakdown() -> Column:
    """Match unplanned downtime events."""
    return F.col("category") == BREAKDOWN_CATEGORY


@reused
def is_maintenance() -> Column:
    """Match planned maintenance events."""
    return F.col("category") == MAINTENANCE_CATEGORY


@reused
def is_idle() -> Column:
    """Match events where the machine is idle for external reasons."""
    return F.col("category") == IDLE_CATEGORY


@reused
def has_valid_cycle() -> Column:
    """Match events with a positive cycle time. Never null, so it is safe to negate."""
    return F.col("cycle_time_sec").isNotNull() & (F.col("cycle_time_sec") > 0)


@reused
def has_defects() -> Column:
    """Match events with at least one defective unit. Never null, so it is safe to negate."""
    return F.col("defect_units").isNotNull() & (F.col("defect_units") > 0)


@reused
def produced_units() -> Column:
    """Return the sum of good and defective units, or null if either count is null."""
    return F.col("good_units").cast("long") + F.col("defect_units")


def sum_duration_where(condition: Column) -> Column:
    """Sum the durations of events matching ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, F.col("cycle_time_sec")).otherwise(F.expr("0.00")))
