"""Explicit schemas, keys and limits for the core tables. Schemas are never inferred."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
TEXT = StringType()
INSTANT = TimestampType()
UTC_TIME = TimestampNTZType()
CYCLE_SECONDS = DecimalType(6, 2)
TOTAL_SECONDS = DecimalType(16, 2)
STORED_PERCENT = DecimalType(5, 2)
COMPUTED_PERCENT_TYPE = DecimalType(18, 2)

# Maximum length of line and machine names in the event table and the hourly summary.
MAX_EVENT_NAME_LENGTH = 20
MAX_SUMMARY_NAME_LENGTH = 50

# Machine names are not unique across lines, so a physical machine needs a composite key.
MACHINE_KEYS = ["line_id", "machine_id"]
MACHINE_HOUR_KEYS = ["hour_bucket", *MACHINE_KEYS]

UNIT_TOTAL_COLUMNS = ["total_good_units", "total_defect_units", "total_produced_units"]
TIME_TOTAL_COLUMNS = [
    "operating_time_sec",
    "unplanned_downtime_sec",
    "planned_downtime_sec",
    "idle_time_sec",
]
TOTAL_COLUMNS = ["total_cycles", *UNIT_TOTAL_COLUMNS, *TIME_TOTAL_COLUMNS]
PERCENT_COLUMNS = ["availability_pct", "performance_pct", "quality_pct", "oee_pct"]


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Extend ``base`` with ``columns``; a redefined column takes the new type in its position."""
    column_types = {field.name: field.dataType for field in base or []} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select only the columns in ``schema``, in schema order, and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


EVENT_SCHEMA = build_schema(
    event_id=LONG,
    line_id=TEXT,
    machine_id=TEXT,
    event_time=INSTANT,
    cycle_time_sec=CYCLE_SECONDS,
    good_units=INT,
    defect_units=INT,
    status_code=LONG,
)

# Gateway events retain their message id, which makes ingestion idempotent.
STORED_EVENT_SCHEMA = build_schema(EVENT_SCHEMA, message_id=LONG)

FEED_SCHEMA = build_schema(EVENT_SCHEMA, batch_no=INT)

INBOX_SCHEMA = build_schema(message_id=LONG, received_at=INSTANT, payload=TEXT)

STAGING_SCHEMA = build_schema(
    EVENT_SCHEMA,
    cycle_time_sec=DecimalType(10, 2),
    good_units=LONG,
    defect_units=LONG,
    row_id=LONG,
)

STATUS_SCHEMA = build_schema(status_code=LONG, status_name=TEXT, category=TEXT)

CYCLE_STANDARD_SCHEMA = build_schema(
    standard_id=LONG,
    machine_id=TEXT,
    valid_from=UTC_TIME,
    ideal_cycle_sec=CYCLE_SECONDS,
)

HOURLY_OEE_SCHEMA = build_schema(
    hour_bucket=UTC_TIME,
    line_id=TEXT,
    machine_id=TEXT,
    total_cycles=LONG,
    **dict.fromkeys(UNIT_TOTAL_COLUMNS, LONG),
    **dict.fromkeys(TIME_TOTAL_COLUMNS, TOTAL_SECONDS),
    **dict.fromkeys(PERCENT_COLUMNS, COMPUTED_PERCENT_TYPE),
)

SUMMARY_SCHEMA = build_schema(
    HOURLY_OEE_SCHEMA,
    **dict.fromkeys(PERCENT_COLUMNS, STORED_PERCENT),
    summary_id=LONG,
    created_at=UTC_TIME,
)

RUN_LOG_SCHEMA = build_schema(
    log_id=LONG,
    job_name=TEXT,
    start_time=UTC_TIME,
    end_time=UTC_TIME,
    status=TEXT,
    rows_processed=LONG,
    error_message=TEXT,
    created_at=UTC_TIME,
)
