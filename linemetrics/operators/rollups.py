"""Roll up the hourly summary by day, shift and loss category, weighted by time and units."""

from collections.abc import Mapping
from datetime import time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemetrics.functions.clock import interval_literal
from linemetrics.functions.exact import quotient
from linemetrics.functions.oee import ideal_time
from linemetrics.operators.oee import with_oee
from linemetrics.schemas import MACHINE_KEYS, PERCENT_COLUMNS

# Shift start times. Each shift ends when the next one starts.
THREE_SHIFTS = {"early": time(6), "late": time(14), "night": time(22)}

_WEIGHT_COLUMNS = [
    "machine_hours",
    "total_good_units",
    "total_produced_units",
    "operating_time_sec",
    "unplanned_downtime_sec",
    "ideal_time_sec",
]


def _with_weights(summary: DataFrame) -> DataFrame:
    return summary.withColumns(
        {"machine_hours": F.lit(1), "ideal_time_sec": ideal_time()}
    )


def _summed_weights() -> list[Column]:
    return [F.sum(name).alias(name) for name in _WEIGHT_COLUMNS]


def _weighted_oee(totals: DataFrame, *keys: str) -> DataFrame:
    return with_oee(totals, F.col("ideal_time_sec")).select(
        *keys,
        "machine_hours",
        F.col("total_produced_units").alias("produced_units"),
        *PERCENT_COLUMNS
    )


def daily_rollup(summary: DataFrame) -> DataFrame:
    """Compute daily OEE at machine, line and fleet level, identified by the ``grain`` column."""
    date_column, line_column, machine_column = keys = ["production_date", *MACHINE_KEYS]
    daily_machine_totals = (
        _with_weights(summary)
        .withColumn(date_column, F.to_date("hour_bucket"))
        .groupBy(*keys)
        .agg(*_summed_weights())
    )
    grain = (
        F.when(F.grouping(line_column) == 1, "fleet")
        .when(F.grouping(machine_column) == 1, "line")
        .otherwise("machine")
    )
    totals = daily_machine_totals.groupingSets(
        [keys, [date_column, line_column], [date_column]], *keys
    ).agg(grain.alias("grain"), *_summed_weights())
    return _weighted_oee(totals, date_column, "grain", line_column, machine_column)


def shift_oee(
    summary: DataFrame, shifts: Mapping[str, time] = THREE_SHIFTS
) -> DataFrame:
    """Compute OEE per line and shift. A shift crossing midnight is attributed to its start date."""
    shift_starts = sorted(
        (timedelta(hours=start.hour, minutes=start.minute), name)
        for name, start in shifts.items()
    )
    day_start, first_shift = shift_starts[0]
    # Offset timestamps so the day starts with the first shift and no shift crosses midnight.
    adjusted_time = F.col("hour_bucket") - interval_literal(day_start)
    time_of_day = adjusted_time - F.to_date(adjusted_time).cast("timestamp_ntz")
    shift_name = F.lit(first_shift)
    for start, name in shift_starts[1:]:
        shift_name = F.when(
            time_of_day >= interval_literal(start - day_start), name
        ).otherwise(shift_name)

    keys = ["line_id", "shift_date", "shift_name"]
    hourly_df = _with_weights(summary).withColumns(
        {"shift_date": F.to_date(adjusted_time), "shift_name": shift_name}
    )
    return _weighted_oee(hourly_df.groupBy(*keys).agg(*_summed_weights()), *keys)


def loss_breakdown(summary: DataFrame) -> DataFrame:
    """Split each machine's planned production time exactly into OEE losses and productive time."""
    operating_time = F.col("operating_time_sec")
    unplanned_downtime = F.col("unplanned_downtime_sec")
    produced_units = F.col("total_produced_units")
    net_time = F.col("net_sec")
    scrap_time = quotient(
        net_time * (produced_units - F.col("total_good_units")), produced_units
    )
    hourly_df = summary.withColumn(
        "net_sec", F.least(operating_time, ideal_time())
    ).withColumn("scrap_sec", F.coalesce(scrap_time, F.lit(0)))
    measures = {
        "planned_production_sec": operating_time + unplanned_downtime,
        "availability_loss_sec": unplanned_downtime,
        "speed_loss_sec": operating_time - net_time,
        "quality_loss_sec": F.col("scrap_sec"),
        "productive_sec": net_time - F.col("scrap_sec"),
    }
    return hourly_df.groupBy(*MACHINE_KEYS).agg(
        *(
            F.sum(seconds).cast("decimal(24,2)").alias(name)
            for name, seconds in measures.items()
        )
    )
