"""Per-machine cycle time baselines and outlier detection.

Both statistics use a count per machine and distinct cycle time. A ``decimal(6,2)`` has under a
million positive values, so that histogram is bounded however many cycles a machine runs.
"""

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemetrics.functions.events import has_valid_cycle, is_running
from linemetrics.functions.shipping import shipped
from linemetrics.operators.keys import materialize_join_side
from linemetrics.operators.medians import with_median
from linemetrics.schemas import MACHINE_KEYS

# Scale factor and recommended threshold for the modified z-score of Iglewicz and Hoaglin.
MAD_TO_SIGMA = Decimal("0.6745")
MAX_Z_SCORE = Decimal("3.5")

_STATISTIC_TYPE = "decimal(8,4)"
_TRIM_TOLERANCE_SEC = 1e-9


def production_cycles(events: DataFrame) -> DataFrame:
    """Return the running events that have a valid cycle time."""
    return events.where(is_running() & has_valid_cycle())


def cycle_time_outliers(
    events: DataFrame, max_z_score: Decimal = MAX_Z_SCORE
) -> DataFrame:
    """Return each machine's outlier cycles, based on the median absolute deviation (MAD)."""
    cycles = production_cycles(events)
    keys = [*MACHINE_KEYS, "cycle_time_sec"]
    deviations = (
        with_median(
            cycles.groupBy(*keys).count(), MACHINE_KEYS, "cycle_time_sec", "median_sec"
        )
        .withColumn("median_sec", F.col("median_sec").cast(_STATISTIC_TYPE))
        .withColumn("distance", F.abs(F.col("cycle_time_sec") - F.col("median_sec")))
    )
    mad = F.col("mad_sec")
    outliers = (
        with_median(deviations, MACHINE_KEYS, "distance", "mad_sec")
        .withColumn("mad_sec", mad.cast(_STATISTIC_TYPE))
        .where((mad > 0) & (F.col("distance") * MAD_TO_SIGMA > mad * max_z_score))
        .select(*keys, "median_sec", "mad_sec")
    )
    return cycles.join(materialize_join_side(outliers), keys).select(
        "event_id", *outliers.columns
    )


@shipped
def _sigma_clip(
    hundredths: np.ndarray, counts: np.ndarray, sigmas: float
) -> dict[str, float]:
    """Sigma-clip one histogram at ``sigmas`` standard deviations until it converges."""
    iterations = 0
    while True:
        mean = np.average(hundredths, weights=counts)
        deviations = np.abs(hundredths - mean) / 100
        stddev = np.sqrt(np.average(deviations**2, weights=counts))
        is_inlier = deviations - sigmas * stddev <= _TRIM_TOLERANCE_SEC
        if is_inlier.all():
            return {
                "kept_cycles": counts.sum(),
                "mean_sec": mean / 100,
                "stddev_sec": stddev,
                "rounds": iterations,
            }
        hundredths = hundredths[is_inlier]
        counts = counts[is_inlier]
        iterations = iterations + 1


def cycle_time_baseline(events: DataFrame, sigmas: float = 3) -> DataFrame:
    """Return each machine's cycle time mean and standard deviation after sigma clipping."""
    if sigmas < 1:
        raise ValueError(
            "a limit below one standard deviation can trim every cycle away"
        )

    @F.pandas_udf("kept_cycles long, mean_sec double, stddev_sec double, rounds int")
    def sigma_clip_udf(hundredths: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(*histogram, sigmas) for histogram in zip(hundredths, counts)]
        )

    bucket = F.struct(
        (F.col("cycle_time_sec") * 100).cast("double").alias("hundredths"), "count"
    )
    histograms = (
        production_cycles(events)
        .groupBy(*MACHINE_KEYS, "cycle_time_sec")
        .count()
        .groupBy(*MACHINE_KEYS)
        .agg(
            F.sum("count").alias("cycles"),
            F.sort_array(F.collect_list(bucket)).alias("bars"),
        )
    )
    clipped = histograms.withColumn(
        "kept", sigma_clip_udf("bars.hundredths", "bars.count")
    )
    return clipped.select(*MACHINE_KEYS, "cycles", "kept.*")
