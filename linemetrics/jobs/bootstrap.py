"""Store initialization and seed data."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from linemetrics.schemas import STATUS_SCHEMA
from linemetrics.sources.store import Store
from linemetrics.sources.tables import VersionedTable

# Default statuses for every plant, as (code, name, category).
STANDARD_STATUSES = [
    (1, "Running Normal", "Production"),
    (2, "Tool Change", "Planned Maintenance"),
    (3, "Mechanical Jam", "Unplanned Downtime"),
    (4, "Sensor Fault", "Unplanned Downtime"),
    (5, "No Material", "Idle"),
]


def insert_missing(table: VersionedTable, df: DataFrame, keys: Sequence[str]) -> None:
    """Insert rows whose key is not already in the table. Skip the write if there are none."""
    existing = table.read()
    missing = df.join(existing, list(keys), "left_anti")
    if not missing.isEmpty():
        table.replace(existing.unionByName(missing))


def bootstrap(store: Store) -> None:
    """Create missing tables and seed the standard statuses, leaving existing rows unchanged."""
    store.create_tables()
    seed_data = pa.table(dict(zip(STATUS_SCHEMA.names, zip(*STANDARD_STATUSES))))
    insert_missing(
        store.statuses,
        store.spark.createDataFrame(seed_data, STATUS_SCHEMA),
        ["status_code"],
    )
