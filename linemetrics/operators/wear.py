"""Tool wear: cycle time and defect rate by number of cycles since the last planned maintenance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemetrics.functions.events import (
    has_defects,
    is_maintenance,
    is_running,
    produced_units,
)
from linemetrics.functions.exact import mean, percentage
from linemetrics.operators.events import machine_timelines
from linemetrics.operators.scans import RunningMax, LastNonNull, RunningSumWithReset
from linemetrics.schemas import CYCLE_SECONDS, MACHINE_KEYS


def cycles_with_wear(valid_events: DataFrame) -> DataFrame:
    """Return production cycles with ``wear``, the count of prior cycles since the last maintenance.

    Cycles before a machine's first maintenance are excluded because their wear is unknown.
    ``follows_defect`` is true if the previous cycle had a defect, ignoring stoppages in between.
    """
    scanned = machine_timelines(
        valid_events.where(is_running() | is_maintenance())
    ).scan(
        cycles=RunningSumWithReset(is_running().cast("int"), restart=is_maintenance()),
        was_maintained=RunningMax(is_maintenance()),
        follows_defect=LastNonNull(F.when(is_running(), has_defects()), before=True),
    )
    return scanned.rows.where(is_running() & F.col("was_maintained")).select(
        *valid_events.columns,
        (F.col("cycles") - 1).alias("wear"),
        F.coalesce("follows_defect", F.lit(False)).alias("follows_defect"),
    )


def wear_curve(cycles: DataFrame, bucket_size: int = 10) -> DataFrame:
    """Compute mean cycle time and defect rate per ``machine_id`` and wear bucket."""
    wear_bucket = (F.col("wear") - F.col("wear") % bucket_size).alias("wear_from")
    total_defects = F.sum(F.when(produced_units().isNotNull(), F.col("defect_units")))
    return cycles.groupBy("machine_id", wear_bucket).agg(
        F.count("*").alias("cycles"),
        mean("cycle_time_sec").cast(CYCLE_SECONDS).alias("avg_cycle_sec"),
        percentage(total_defects, F.sum(produced_units())).alias("defect_rate_pct"),
    )


def wear_regression(cycles: DataFrame) -> DataFrame:
    """Fit a least-squares linear regression of cycle time on wear for each machine."""
    cycle_time = F.col("cycle_time_sec").cast("double")
    wear = F.col("wear")
    fits = cycles.groupBy(*MACHINE_KEYS).agg(
        F.count("*").alias("cycles"),
        F.regr_intercept(cycle_time, wear).alias("fresh_cycle_sec"),
        F.regr_slope(cycle_time, wear).alias("slope"),
        F.regr_r2(cycle_time, wear).alias("explained"),
        (F.min(wear) < F.max(wear)).alias("wear_varies"),
        (F.min(cycle_time) < F.max(cycle_time)).alias("time_varies"),
    )
    return fits.where("wear_varies").select(
        *MACHINE_KEYS,
        "cycles",
        "fresh_cycle_sec",
        F.when(F.col("time_varies"), F.col("slope")).otherwise(0.0).alias("slope_sec"),
        F.when(F.col("time_varies"), F.col("explained")).alias("r_squared"),
    )
