"""Exact medians computed from value counts, so no task has to hold a group's values in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemetrics.operators.scans import RunningSum
from linemetrics.operators.sequences import Sequences


def _is_middle(cum_count: Column, reverse_cum_count: Column, count: Column) -> Column:
    """Check whether a value occurring ``count`` times is the lower or upper median."""
    return F.abs(cum_count - reverse_cum_count) <= count


def medians(
    df: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Return one row per key with the median of its non-null values. Safe for high cardinality."""
    value_counts = df.dropna(subset=[value_column]).groupBy(*keys, value_column).count()
    cumulative = (
        Sequences.of(value_counts, keys, [value_column])
        .scan(up_to=RunningSum("count"))
        .reversed()
        .scan(from_here=RunningSum("count"))
    )
    middle_rows = cumulative.rows.where(
        _is_middle(F.col("up_to"), F.col("from_here"), F.col("count"))
    )
    return middle_rows.groupBy(*keys).agg(F.avg(value_column).alias(output_column))


def with_median(
    value_counts: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Add the per-key median to each row of a frequency table of values and their ``count``.

    All rows for a key are shuffled to one partition, so use this only for narrow types such as
    ``decimal(6,2)``, whose cardinality is bounded.
    """
    window = Window.partitionBy(*keys).orderBy(value_column)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cum_count = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    reverse_cum_count = F.sum("count").over(full_frame) - cum_count + F.col("count")
    middle_value = F.when(
        _is_middle(cum_count, reverse_cum_count, F.col("count")), F.col(value_column)
    )
    return value_counts.withColumn(output_column, F.avg(middle_value).over(full_frame))
