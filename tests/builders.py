"""Helpers for building small test tables."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linemetrics import schemas
from linemetrics.jobs.bootstrap import STANDARD_STATUSES
from linemetrics.operators.events import enrich

START_TIME = datetime(2024, 1, 1, 8, tzinfo=UTC)
RUNNING = 1
TOOL_CHANGE = 2
JAM = 3
SENSOR_FAULT = 4
NO_MATERIAL = 5
STATUS_ROWS = [
    dict(zip(schemas.STATUS_SCHEMA.names, status)) for status in STANDARD_STATUSES
]

TABLE_SCHEMAS = {
    "machine_telemetry": schemas.EVENT_SCHEMA,
    "downtime_reasons": schemas.STATUS_SCHEMA,
    "hourly_production_summary": schemas.SUMMARY_SCHEMA,
    "job_execution_logs": schemas.RUN_LOG_SCHEMA,
    "telemetry_inbox": schemas.INBOX_SCHEMA,
    "telemetry_feed": schemas.FEED_SCHEMA,
    "telemetry_staging": schemas.STAGING_SCHEMA,
    "cycle_standards": schemas.CYCLE_STANDARD_SCHEMA,
}


def timestamp_at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after ``START_TIME``."""
    return START_TIME + timedelta(minutes=minutes)


def event(
    event_id,
    minute=0,
    cycle="10",
    good=1,
    defect=0,
    status=RUNNING,
    machine=("LINE_01", "CNC_A"),
    **further,
) -> dict:
    """Build an event row, by default a production cycle with no defects."""
    return {
        "event_id": event_id,
        "line_id": machine[0],
        "machine_id": machine[1],
        "event_time": timestamp_at(minute),
        "cycle_time_sec": None if cycle is None else Decimal(cycle),
        "good_units": good,
        "defect_units": defect,
        "status_code": status,
        **further,
    }


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    rows: Iterable[dict], schema: StructType = schemas.EVENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, filling missing columns with null."""
    return SparkSession.active().createDataFrame(_to_arrow_table(rows, schema), schema)


def make_enriched_df(rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of events joined to the standard statuses."""
    return enrich(make_df(rows), make_df(STATUS_ROWS, schemas.STATUS_SCHEMA))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, preserving row order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Like :func:`collect_tuples`, but sorted, with nulls first."""
    return sorted(
        collect_tuples(df, *columns), key=lambda row: [(v is not None, v) for v in row]
    )


def parse_decimals(text: str) -> tuple[Decimal, ...]:
    """Parse whitespace-separated numbers as decimals."""
    return tuple(map(Decimal, text.split()))


def make_daily_fleet_events(**fields) -> list[dict]:
    """Build one event per line per day, for eight lines over four days."""
    return [
        event(n, n // 8 * 24 * 60, machine=(f"LINE_{n % 8}", "M"), **fields)
        for n in range(32)
    ]


def make_example_events() -> list[dict]:
    """Build eighteen events that cover most edge cases and can be verified by hand."""
    arm, press, line_2_cnc = (
        ("LINE_02", name) for name in ("ROBOT_ARM", "PRESS_X", "CNC_A")
    )
    return [
        event(1, 0, "30", 2, 0),
        event(2, 5, "40", 1, 1),
        event(3, 10, "20", 0, 0, JAM),
        event(4, 15, "35", 2, 1),
        event(5, 20, "0", 1, 0),
        event(6, 25, "25", 0, 2),
        event(7, 30, "15", 0, 0, TOOL_CHANGE),
        event(
            8, 0, "20", 1, 1, event_time=timestamp_at(60) - timedelta(microseconds=1)
        ),
        event(9, 60, "10", 2, 1),
        event(10, 10, "45", 0, 0, SENSOR_FAULT, ("LINE_01", "CNC_B")),
        event(11, 10, "18", 0, 0, NO_MATERIAL, arm),
        event(12, 20, "2000", 23, 137, RUNNING, press),
        event(13, 35, "24", 1, 0, RUNNING, line_2_cnc),
        event(14, 40, "12", 3, None, RUNNING, line_2_cnc),
        event(15, 45, "16", 0, 1, JAM, line_2_cnc),
        event(16, 30, "-5", 0, 0, RUNNING, line_2_cnc),
        event(17, 50, "12", 1, 1, None, line_2_cnc),
        event(18, 0, "30", 0, 0, TOOL_CHANGE, ("LINE_03", "CNC_B")),
    ]
