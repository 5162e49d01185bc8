"""Streaks of consecutive rows that match a condition (gaps and islands)."""

from pyspark.sql import Column, GroupedData
from pyspark.sql import functions as F

from linemetrics.operators.scans import Lag, RunningSum
from linemetrics.operators.sequences import Sequences


def group_streaks(sequences: Sequences, condition: Column) -> GroupedData:
    """Group each streak of rows matching ``condition`` with the row that ends it, if any.

    The rows of a streak and the row that ends it have the same number of preceding breaks, so that
    count serves as the streak id.
    """
    is_break = (~condition).cast("int")
    df = sequences.scan(
        _breaks=RunningSum(is_break), _follows_streak=Lag(condition)
    ).rows
    return df.where(condition | F.col("_follows_streak")).groupBy(
        *sequences.keys, (F.col("_breaks") - is_break).alias("streak_no")
    )
