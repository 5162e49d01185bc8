"""Read-only input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linemetrics import schemas
from linemetrics.sources.lookups import broadcast_if_small

EVENT_TABLE = "machine_telemetry"
STATUS_TABLE = "downtime_reasons"
SUMMARY_TABLE = "hourly_production_summary"
RUN_LOG_TABLE = "job_execution_logs"


@dataclass(frozen=True)
class Dataset:
    """Typed readers for the tables in ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path to a table."""
        return f"{self.folder}/{table}.parquet"

    def events(self) -> DataFrame:
        """Read the stored events, one row per machine cycle or stoppage."""
        return self._read(EVENT_TABLE, schemas.EVENT_SCHEMA)

    def statuses(self) -> DataFrame:
        """Read the lookup table of status code names and categories."""
        return broadcast_if_small(self._read(STATUS_TABLE, schemas.STATUS_SCHEMA))

    def summary(self) -> DataFrame:
        """Read the hourly OEE summary written by previous loads."""
        return self._read(SUMMARY_TABLE, schemas.SUMMARY_SCHEMA)

    def runs(self) -> DataFrame:
        """Read the audit log of previous loads."""
        return self._read(RUN_LOG_TABLE, schemas.RUN_LOG_SCHEMA)

    def inbox(self) -> DataFrame:
        """Read the raw JSON messages from line gateways."""
        return self._read("telemetry_inbox", schemas.INBOX_SCHEMA)

    def feed(self) -> DataFrame:
        """Read the at-least-once event feed, delivered in numbered batches."""
        return self._read("telemetry_feed", schemas.FEED_SCHEMA)

    def staging(self) -> DataFrame:
        """Read the unvalidated bulk export of events."""
        return self._read("telemetry_staging", schemas.STAGING_SCHEMA)

    def standards(self) -> DataFrame:
        """Read the ideal cycle times by machine name, including revisions."""
        return broadcast_if_small(
            self._read("cycle_standards", schemas.CYCLE_STANDARD_SCHEMA)
        )

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
