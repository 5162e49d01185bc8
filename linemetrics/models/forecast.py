"""Hourly OEE forecasts: a per-machine baseline plus an hour-of-day effect.

Both are medians, which minimize absolute error and are robust to outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemetrics.operators.keys import materialize_join_side
from linemetrics.schemas import MACHINE_KEYS


def _median(column: Column | str) -> Column:
    return F.percentile_approx(column, 0.5, 1000)


def forecast_oee(history: DataFrame, target_hours: DataFrame) -> DataFrame:
    """Add ``forecast_oee`` to each target machine-hour, based on the summary rows in ``history``.

    For a machine with no history, the baseline falls back to the median of machines with the same
    ``machine_id``, then to the fleet median, then to 0.
    """
    oee = F.col("oee_pct").cast("double")
    hour_of_day = F.hour("hour_bucket").alias("hour_of_day")
    machine_baselines = materialize_join_side(
        history.groupBy(*MACHINE_KEYS).agg(_median(oee).alias("machine_level"))
    )
    machine_id_baselines = machine_baselines.groupBy("machine_id").agg(
        _median("machine_level").alias("kind_level")
    )
    fleet_baseline = machine_baselines.agg(_median("machine_level")).scalar()
    # At most 24 rows, so it is always broadcast.
    hour_effects = (
        history.join(machine_baselines, MACHINE_KEYS)
        .groupBy(hour_of_day)
        .agg(_median(oee - F.col("machine_level")).alias("hour_effect"))
    )
    baseline = F.coalesce("machine_level", "kind_level", fleet_baseline, F.lit(0.0))
    forecast = baseline + F.coalesce("hour_effect", F.lit(0.0))
    return (
        target_hours.select("*", hour_of_day)
        .join(machine_baselines, MACHINE_KEYS, "left")
        .join(materialize_join_side(machine_id_baselines), "machine_id", "left")
        .join(F.broadcast(hour_effects), "hour_of_day", "left")
        .withColumn(
            "forecast_oee", F.greatest(F.least(forecast, F.lit(100.0)), F.lit(0.0))
        )
        .select(*target_hours.columns, "forecast_oee")
    )
