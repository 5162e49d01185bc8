"""OEE by hour, day and shift."""

from pyspark.sql import DataFrame, SparkSession

from linemetrics.jobs.gate import quarantine_invalid_events
from linemetrics.operators import oee, rollups
from linemetrics.operators.data_quality import deduplicate_readings
from linemetrics.operators.events import enrich
from linemetrics.plans.inputs import read_enriched, read_summary
from linemetrics.sources.dataset import Dataset
from linemetrics.sources.store import Store


def hourly_oee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly availability, performance, quality and OEE per machine from raw events."""
    return oee.hourly_oee(read_enriched(spark, data_dir))


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the OEE inputs per machine-hour: event counts, units and seconds by state."""
    return oee.hourly_totals(read_enriched(spark, data_dir))


def gated_hourly_oee(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Compute hourly OEE after quarantining events with invalid cycle times."""
    store = store or Store.scratch(Dataset(spark, data_dir))
    return oee.hourly_oee(
        quarantine_invalid_events(store, read_enriched(spark, data_dir)).valid
    )


def deduplicated_hourly_oee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly OEE after deduplicating resent readings."""
    data = Dataset(spark, data_dir)
    return oee.hourly_oee(enrich(deduplicate_readings(data.events()), data.statuses()))


def oee_with_standards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute hourly OEE using the ideal cycle time effective at each event's timestamp."""
    standards = Dataset(spark, data_dir).standards()
    return oee.hourly_oee_by_standards(read_enriched(spark, data_dir), standards)


def daily_oee_local_time(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Compute OEE per machine and calendar day in the plant's local time zone."""
    return oee.daily_oee(read_enriched(spark, data_dir), zone)


def oee_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily OEE to machine, line and fleet level, weighted by time and units."""
    return rollups.daily_rollup(read_summary(spark, data_dir))


def shift_oee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OEE per line, day and shift (early, late or night)."""
    return rollups.shift_oee(read_summary(spark, data_dir))


def oee_loss_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split planned time per machine into productive time and availability/speed/quality losses."""
    return rollups.loss_breakdown(read_summary(spark, data_dir))
