"""Downtime, reliability and machine state queries."""

from pyspark.sql import DataFrame, SparkSession

from linemetrics.operators import common_cause, downtime, sketches, states
from linemetrics.plans.inputs import read_enriched, read_valid


def downtime_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each line's stoppage reasons by lost time to show what to fix first."""
    return downtime.downtime_pareto(read_valid(spark, data_dir))


def downtime_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive stoppage events into episodes so that one long stop counts once."""
    return downtime.downtime_episodes(read_valid(spark, data_dir))


def machine_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's mean time between failures (MTBF) and mean time to repair (MTTR)."""
    return downtime.machine_reliability(read_valid(spark, data_dir))


def line_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a line had a machine down, with overlaps merged."""
    return downtime.line_outages(read_valid(spark, data_dir))


def breakdown_knock_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breakdowns after which another machine on the line is idle within two minutes."""
    return downtime.breakdown_knock_on(read_valid(spark, data_dir))


def common_cause_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of machines, across lines, that repeatedly break down at the same time."""
    return common_cause.common_cause_groups(read_enriched(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status transition counts and probabilities per machine type."""
    return states.status_transitions(read_enriched(spark, data_dir))


def fleet_state_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly snapshots of machine counts per line and status category."""
    return states.fleet_state_by_hour(read_enriched(spark, data_dir))


def approx_active_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct machine count for each status, per day and overall."""
    return sketches.active_machines(read_enriched(spark, data_dir))


def approx_frequent_stoppages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (machine, status) pairs with at least 0.1% of the fleet's stoppage events."""
    return sketches.frequent_stoppages(read_enriched(spark, data_dir))
