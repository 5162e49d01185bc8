"""Input readers shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from linemetrics.operators.events import enrich, apply_quality_gate
from linemetrics.sources.dataset import Dataset


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored events."""
    return Dataset(spark, data_dir).events()


def read_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events with a known status code, enriched with the status name and category."""
    dataset = Dataset(spark, data_dir)
    return enrich(dataset.events(), dataset.statuses())


def read_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the enriched events that pass the quality gate."""
    return apply_quality_gate(read_enriched(spark, data_dir)).valid


def read_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored hourly summary."""
    return Dataset(spark, data_dir).summary()
