"""KPI reports and load job monitoring reports."""

from pyspark.sql import DataFrame, SparkSession

from linemetrics.operators import reports, run_log
from linemetrics.operators.oee import hourly_oee
from linemetrics.operators.summary import overlay
from linemetrics.plans.inputs import read_enriched, read_events, read_summary
from linemetrics.sources.dataset import Dataset


def _refreshed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlay(
        read_summary(spark, data_dir), hourly_oee(read_enriched(spark, data_dir))
    )


def line_defect_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute output and defect rate per line."""
    return reports.line_defect_rate(read_events(spark, data_dir))


def machine_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event counts and unit totals per machine."""
    return reports.machine_totals(read_events(spark, data_dir))


def downtime_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum lost time per machine and downtime reason, largest loss first."""
    return reports.downtime_loss(read_enriched(spark, data_dir))


def line_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average hourly OEE and its components per line, highest OEE first."""
    return reports.line_benchmark(read_summary(spark, data_dir))


def hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly production report from stored history and current events, latest first."""
    return reports.hourly_report(_refreshed_summary(spark, data_dir))


def mart_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the production report's hourly rows using the summary table's column names."""
    return reports.summary_listing(_refreshed_summary(spark, data_dir))


def oee_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each machine's OEE time series from stored history and current events, for charts."""
    return reports.oee_trend(_refreshed_summary(spark, data_dir))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent run log entries."""
    return run_log.recent_runs(Dataset(spark, data_dir).runs())


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise failures, rows processed and run duration per load job and day."""
    return run_log.daily_run_health(Dataset(spark, data_dir).runs())


def run_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failures per load job, with their recovery times."""
    return run_log.failure_streaks(Dataset(spark, data_dir).runs())
