"""Queries for dashboards and polling clients."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemetrics.jobs.publish import refresh_dashboard
from linemetrics.operators import live
from linemetrics.operators.events import EVENT_VIEW_COLUMNS
from linemetrics.plans.inputs import read_enriched, read_events
from linemetrics.sources.dataset import (
    EVENT_TABLE,
    STATUS_TABLE,
    SUMMARY_TABLE,
    Dataset,
)
from linemetrics.sources.store import Store

LAST_POLL = datetime(2025, 10, 23, tzinfo=UTC)


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a known status code, enriched with the status name and category."""
    return read_enriched(spark, data_dir).select(*EVENT_VIEW_COLUMNS, "status_code")


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest stored event id, the starting point for incremental readers."""
    return live.high_water_mark(read_events(spark, data_dir))


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest events across the fleet."""
    return live.recent_events(read_enriched(spark, data_dir))


def event_page(
    spark: SparkSession, data_dir: str, seen_before: datetime = LAST_POLL
) -> DataFrame:
    """Return the next 50 events for a client that has read all events before ``seen_before``."""
    seen_events = read_events(spark, data_dir).where(F.col("event_time") < seen_before)
    (cursor,) = live.high_water_mark(seen_events).first()
    return live.event_page(read_enriched(spark, data_dir), cursor)


def latest_per_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's current state: its latest event with a known status code."""
    dataset = Dataset(spark, data_dir)
    return live.latest_per_machine(dataset.events(), dataset.statuses())


def machine_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's health card on demand, without storing it."""
    return live.health_cards(latest_per_machine(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the health cards, recent events and OEE trend, and return the health cards."""
    store = Store.scratch(
        Dataset(spark, data_dir), EVENT_TABLE, STATUS_TABLE, SUMMARY_TABLE
    )
    return refresh_dashboard(store)["machine_cards"]
