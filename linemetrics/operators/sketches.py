"""Fleet-wide statistics computed from mergeable sketches to avoid shuffling raw events."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemetrics.functions.clock import event_date
from linemetrics.operators.events import filter_stoppages
from linemetrics.schemas import MACHINE_KEYS

_PERCENTILES = [50, 90, 99]


def duration_quantiles(valid_events: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 durations per machine and category, without interpolation."""
    fractions = [percentile / 100 for percentile in _PERCENTILES]
    stats = valid_events.groupBy(*MACHINE_KEYS, "category").agg(
        F.count("*").alias("event_count"),
        F.percentile_approx("cycle_time_sec", fractions, round(1 / rank_error)).alias(
            "quantiles"
        ),
    )
    return stats.withColumns(
        {
            f"p{percentile}_sec": F.col("quantiles")[i]
            for i, percentile in enumerate(_PERCENTILES)
        }
    ).drop("quantiles")


def active_machines(enriched: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate distinct machines per status and UTC date, plus overall rows with a null date.

    The daily HyperLogLog sketches are merged for the overall rows. With 15 bits a sketch takes at
    most 32 kB and has a standard error of 0.6%.
    """
    status_col, date_col = "status_code", "event_date"
    daily = enriched.groupBy(status_col, event_date().alias(date_col)).agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_agg(F.xxhash64(*MACHINE_KEYS), precision_bits).alias("machines"),
    )
    return daily.groupingSets(
        [[status_col, date_col], [status_col]], status_col, date_col
    ).agg(
        F.sum("event_count").alias("event_count"),
        F.hll_sketch_estimate(F.hll_union_agg("machines")).alias("approx_machines"),
    )


def frequent_stoppages(
    enriched: DataFrame, min_share: Decimal = Decimal("0.001")
) -> DataFrame:
    """Return the (machine, status) pairs with at least ``min_share`` of all stoppage events.

    There is one counter per machine and status. That cardinality is low enough to aggregate
    without approximation, so the counts are exact.
    """
    stoppages = filter_stoppages(enriched)
    counts = stoppages.groupBy(*MACHINE_KEYS, "status_code").agg(
        F.count("*").alias("approx_count")
    )
    return counts.where(
        F.col("approx_count") >= stoppages.agg(F.count("*") * min_share).scalar()
    )
