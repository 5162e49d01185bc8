"""Overall Equipment Effectiveness (OEE) and its three factors, as percentages.

A metric is null only if it overflows its type, which requires unrealistically large counts.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemetrics.functions.exact import percentage
from linemetrics.schemas import COMPUTED_PERCENT_TYPE, CYCLE_SECONDS

# Ideal seconds per unit by machine name (on any line), with a default for unlisted machines.
IDEAL_CYCLE_SEC = {"CNC_A": 12, "CNC_B": 15, "ROBOT_ARM": 8}
DEFAULT_IDEAL_CYCLE_SEC = 10

CycleTimeStandards = Mapping[str, int | Decimal]


def ideal_cycle_sec(
    standards: CycleTimeStandards = IDEAL_CYCLE_SEC,
    default: int | Decimal = DEFAULT_IDEAL_CYCLE_SEC,
) -> Column:
    """Look up the ideal cycle time, in seconds per unit, for the row's ``machine_id``."""
    seconds = F.lit(default)
    for machine_id, standard in standards.items():
        seconds = F.when(F.col("machine_id") == machine_id, standard).otherwise(seconds)
    return seconds.cast(CYCLE_SECONDS)


def ideal_time(standards: CycleTimeStandards = IDEAL_CYCLE_SEC) -> Column:
    """Return the ideal production time, in seconds, for the row's ``total_produced_units``."""
    return ideal_cycle_sec(standards) * F.col("total_produced_units")


def availability(operating: Column, unplanned_downtime: Column) -> Column:
    """Return operating time as a percentage of planned production time, or 0 if there is none."""
    return percentage(operating, operating + unplanned_downtime, undefined=0)


def performance(ideal: Column, operating: Column) -> Column:
    """Return ideal time as a percentage of operating time, capped at 100, or 100 if undefined."""
    is_faster = F.when(operating > 0, ideal > operating).otherwise(ideal < operating)
    return F.when(is_faster, 100).otherwise(percentage(ideal, operating, undefined=100))


def quality(good: Column, produced: Column) -> Column:
    """Return the percentage of good units (0 if no output). May exceed 100 if defect counts are null."""
    return percentage(good, produced, undefined=0)


def effectiveness(
    availability_pct: Column, performance_pct: Column, quality_pct: Column
) -> Column:
    """Compute OEE as the product of the three factors, using their rounded, reported values."""
    product = F.try_multiply(availability_pct * performance_pct, quality_pct)
    return (F.round(product, -2) * Decimal("0.0001")).try_cast(COMPUTED_PERCENT_TYPE)
