"""Data quality checks for events, bulk exports and the summary table."""

from pyspark.sql import DataFrame, SparkSession

from linemetrics.jobs.gate import publish_valid_events
from linemetrics.operators import constraints, data_quality, summary
from linemetrics.operators.events import enrich
from linemetrics.operators.oee import hourly_oee, hourly_totals
from linemetrics.plans.inputs import read_enriched, read_events, read_summary
from linemetrics.sources.dataset import Dataset
from linemetrics.sources.store import Store


def quality_gate(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish valid events, quarantine invalid ones and return the rejected events."""
    store = store or Store.scratch(Dataset(spark, data_dir))
    return publish_valid_events(store, read_enriched(spark, data_dir)).rejected


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of the event table's constraints in the bulk export."""
    data = Dataset(spark, data_dir)
    return constraints.constraint_violations(
        data.staging(), data.events(), data.statuses()
    )


def telemetry_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events that the reports drop, reject or only partially count, per day and line."""
    data = Dataset(spark, data_dir)
    return data_quality.quality_profile(data.events(), data.statuses())


def resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings stored under a new event id, which inflate the reports."""
    return data_quality.resent_events(read_events(spark, data_dir))


def late_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and lateness of out-of-order events per machine."""
    return data_quality.late_event_profile(read_events(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure telemetry gaps in working time per machine and day; OEE excludes these gaps."""
    return data_quality.reporting_gaps(read_events(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the summary against events, marking hours current, stale, missing or orphaned."""
    totals = hourly_totals(read_enriched(spark, data_dir))
    return summary.reconcile(read_summary(spark, data_dir), totals)


def mart_load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bulk export's machine-hours that would fail a summary load, with the reasons."""
    data = Dataset(spark, data_dir)
    events = enrich(summary.filter_summarisable(data.staging()), data.statuses())
    return summary.load_violations(hourly_oee(events))
