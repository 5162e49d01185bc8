"""Cycle time queries: baselines, outliers and tool wear."""

from pyspark.sql import DataFrame, SparkSession

from linemetrics.operators import cycle_times, sketches, wear
from linemetrics.plans.inputs import read_events, read_valid


def cycle_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cycles that pass the quality gate but are far from their machine's median time."""
    return cycle_times.cycle_time_outliers(read_events(spark, data_dir))


def cycle_time_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's baseline cycle time and spread, trimming outliers until none remain."""
    return cycle_times.cycle_time_baseline(read_events(spark, data_dir))


def approx_cycle_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail durations of each machine's cycles and stoppages."""
    return sketches.duration_quantiles(read_valid(spark, data_dir))


def tool_wear_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cycle time and defect rate by cycles since maintenance, per machine type."""
    return wear.wear_curve(wear.cycles_with_wear(read_valid(spark, data_dir)))


def cycle_wear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each machine's increase in cycle time per cycle since maintenance."""
    return wear.wear_regression(wear.cycles_with_wear(read_valid(spark, data_dir)))
