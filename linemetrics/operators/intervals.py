"""Merge overlapping or nearly adjacent time intervals."""

from datetime import timedelta

from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from linemetrics.functions.clock import to_micros
from linemetrics.operators.scans import RunningMax, LastNonNull
from linemetrics.operators.sequences import Sequences


def group_overlapping_intervals(
    intervals: Sequences, start: str, end: str, max_gap: timedelta
) -> GroupedData:
    """Group intervals, ordered by ``start``, that overlap or are at most ``max_gap`` apart.

    The grouping keys are the sequence keys and ``started_at``, the start of the merged interval.
    """
    is_within_gap = F.unix_micros(start) - F.unix_micros("_covered_until") <= to_micros(
        max_gap
    )
    with_group_start = intervals.scan(_covered_until=RunningMax(end, before=True)).scan(
        _chain_start=LastNonNull(F.when(is_within_gap, None).otherwise(F.col(start)))
    )
    return with_group_start.rows.groupBy(
        *intervals.keys, F.col("_chain_start").alias("started_at")
    )
