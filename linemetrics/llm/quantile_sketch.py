"""Mergeable quantile sketches with logarithmic buckets (DDSketch; Masson, Rim and Lee, VLDB 2019).

A sketch is a set of rows with a ``bucket`` and its ``count``. Sketches from different partitions,
groups or days are merged by summing counts, so the result is independent of merge order.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

# Added to every value so that 0 maps to a bucket and tiny values don't need their own buckets.
SHIFT = 1e-3

_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch of non-negative ``value`` per key (under 1,500 rows for values < 10^10)."""
    bucket = F.ceil(F.log(value + SHIFT) / math.log(_GROWTH_FACTOR)).alias("bucket")
    return df.where(value.isNotNull()).groupBy(*keys, bucket).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return the value ``count`` and one column for each named quantile, per key.

    The error of a quantile value ``q`` is at most ``RELATIVE_ERROR * (q + SHIFT)``.
    """

    def quantile(probability: float) -> Column:
        def accumulate(acc: Column, row: Column) -> Column:
            next_acc = row.withField("count", acc["count"] + row["count"])
            return F.when(acc["count"] >= probability * F.col("count"), acc).otherwise(
                next_acc
            )

        rows = F.col("rows")
        quantile_row = F.aggregate(F.slice(rows, 2, F.size(rows)), rows[0], accumulate)
        return (
            F.pow(F.lit(_GROWTH_FACTOR), quantile_row["bucket"]) * (1 - RELATIVE_ERROR)
            - SHIFT
        )

    histograms = sketches.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("bucket", "count"))).alias("rows"),
        F.sum("count").alias("count"),
    )
    return histograms.select(
        *keys,
        "count",
        *(quantile(probabilities[name]).alias(name) for name in probabilities)
    )
