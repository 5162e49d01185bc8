"""Queries that apply the monitor's alert rules to the full event history."""

from pyspark.sql import DataFrame, SparkSession

from linemetrics.operators import alerts
from linemetrics.plans.inputs import read_enriched
from linemetrics.schemas import MACHINE_KEYS


def _read_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.classify(alerts.with_streaks(read_enriched(spark, data_dir)))


def classified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's alert type, severity, defect streak and message."""
    return _read_classified(spark, data_dir).select(*alerts.ALERT_VIEW_COLUMNS)


def defect_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machine's count of consecutive defect events as of each event."""
    streaks = alerts.with_streaks(read_enriched(spark, data_dir))
    return streaks.select("event_id", *MACHINE_KEYS, "streak")


def breakdown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all breakdown events with their lost time."""
    return alerts.breakdown_alerts(read_enriched(spark, data_dir))


def quality_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the defect events at which a machine's defect streak is at least two."""
    return alerts.quality_spikes(read_enriched(spark, data_dir))


def defect_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group quality spikes into incidents, each with its defect units and reset event."""
    return alerts.defect_runs(read_enriched(spark, data_dir))


def alert_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate classified events by day, line and alert type."""
    return alerts.daily_alert_summary(_read_classified(spark, data_dir))
