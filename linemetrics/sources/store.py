"""Storage for the tables shared between jobs, under a single root directory."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linemetrics import schemas
from linemetrics.sources.dataset import (
    EVENT_TABLE,
    RUN_LOG_TABLE,
    STATUS_TABLE,
    SUMMARY_TABLE,
    Dataset,
)
from linemetrics.sources.files import Location, create_scratch_dir
from linemetrics.sources.lookups import broadcast_if_small
from linemetrics.sources.tables import (
    AppendTable,
    SequencedAppendTable,
    ParquetTable,
    VersionedTable,
)

# Number of line_id hash buckets per day in new tables. Defaults to one per four cores.
LINE_BUCKETS_KEY = "spark.linemetrics.lineBuckets"

_MAX_DEFAULT_BUCKETS = 256


class Store:
    """Provides access to the four core tables, derived tables and job checkpoints."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        if not self.root.renames_atomically():
            warnings.warn(
                f"folders in {root} are not renamed atomically; a crash can tear a write"
            )
        default_buckets = min(
            max(spark.sparkContext.defaultParallelism // 4, 2), _MAX_DEFAULT_BUCKETS
        )
        self.line_buckets = int(spark.conf.get(LINE_BUCKETS_KEY, str(default_buckets)))
        self.events = SequencedAppendTable(
            self.root / EVENT_TABLE, schemas.STORED_EVENT_SCHEMA, "event_time"
        )
        self.statuses = VersionedTable(self.root / STATUS_TABLE, schemas.STATUS_SCHEMA)
        self.summary = VersionedTable(
            self.root / SUMMARY_TABLE,
            schemas.SUMMARY_SCHEMA,
            "hour_bucket",
            self.line_buckets,
        )
        self.runs = AppendTable(self.root / RUN_LOG_TABLE, schemas.RUN_LOG_SCHEMA)
        self._derived: dict[str, ParquetTable] = {}

    @classmethod
    def scratch(cls, dataset: Dataset, *table_names: str) -> "Store":
        """Create a scratch store with shallow clones of the named tables from ``dataset``."""
        store = cls(dataset.spark, create_scratch_dir(dataset.spark, "store").path)
        for name in table_names:
            store.core_tables()[name].create(origin=dataset.path(name))
        return store

    def core_tables(self) -> dict[str, ParquetTable]:
        """Return the four core tables, keyed by name."""
        return {
            EVENT_TABLE: self.events,
            STATUS_TABLE: self.statuses,
            SUMMARY_TABLE: self.summary,
            RUN_LOG_TABLE: self.runs,
        }

    def create_tables(self) -> None:
        """Create any missing core tables as empty tables with their declared schemas."""
        for table in self.core_tables().values():
            table.create()

    def status_lookup(self) -> DataFrame:
        """Read the current status lookup table, with a broadcast hint if it is small."""
        return broadcast_if_small(self.statuses.read())

    def append_table(
        self, name: str, schema: StructType, dated_by: str | None = None
    ) -> AppendTable:
        """Get or create a derived append-only table."""
        return self._opened(name, AppendTable(self.root / name, schema, dated_by))

    def numbered_table(self, name: str, schema: StructType) -> SequencedAppendTable:
        """Get or create a derived table for frequent, sequentially numbered appends."""
        return self._opened(name, SequencedAppendTable(self.root / name, schema))

    def versioned_table(
        self,
        name: str,
        schema: StructType,
        dated_by: str | None = None,
        buckets: int | None = None,
    ) -> VersionedTable:
        """Get or create a derived versioned table that supports overwrites."""
        return self._opened(
            name, VersionedTable(self.root / name, schema, dated_by, buckets)
        )

    def publish(self, name: str, report_df: DataFrame) -> DataFrame:
        """Write ``report_df`` as the current version of table ``name``, and read it back."""
        table = self.versioned_table(name, report_df.schema)
        table.replace(report_df)
        return table.read()

    def job_folder(self, job_name: str) -> Location:
        """Return the directory holding the state a long-running job needs to resume."""
        return self.root / "jobs" / job_name

    def _opened(self, name: str, table: ParquetTable) -> ParquetTable:
        """Get or create a table, reusing one instance per name to retain its cached metadata."""
        if name not in self._derived:
            table.create()
        return self._derived.setdefault(name, table)
