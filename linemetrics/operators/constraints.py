"""Validate the rows of a bulk export against the event table's constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemetrics.operators.keys import (
    StoredSource,
    duplicate_keys,
    materialize_join_side,
    stored_ids,
)
from linemetrics.schemas import EVENT_SCHEMA, MACHINE_KEYS, MAX_EVENT_NAME_LENGTH

_REQUIRED_COLUMNS = ["event_id", *MACHINE_KEYS, "event_time", "cycle_time_sec"]
_BOUNDED_COLUMNS = ["cycle_time_sec", "good_units", "defect_units"]


def _violation(column: str, kind: str) -> Column:
    return F.struct(F.lit(column).alias("column_name"), F.lit(kind).alias("violation"))


def with_orphan_flag(df: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add ``is_orphan``, true when a non-null status code is missing from the status table."""
    known_statuses = statuses.select("status_code", F.lit(True).alias("_is_listed"))
    is_orphan = F.col("status_code").isNotNull() & F.col("_is_listed").isNull()
    return df.join(known_statuses, "status_code", "left").select(
        *df.columns, is_orphan.alias("is_orphan")
    )


def _with_row_violations(staging: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add a ``violations`` array of the row-level checks that each row fails."""
    checks = {(name, "missing"): F.col(name).isNull() for name in _REQUIRED_COLUMNS}
    for name in MACHINE_KEYS:
        checks[name, "too_long"] = F.length(name) > MAX_EVENT_NAME_LENGTH
    for name in _BOUNDED_COLUMNS:
        cast_value = F.col(name).try_cast(EVENT_SCHEMA[name].dataType)
        checks[name, "out_of_range"] = F.col(name).isNotNull() & cast_value.isNull()
    checks["status_code", "unknown_status"] = F.col("is_orphan")
    violations = (
        F.when(is_violated, _violation(*label)) for label, is_violated in checks.items()
    )
    return with_orphan_flag(staging, statuses).select(
        *staging.columns, F.array_compact(F.array(*violations)).alias("violations")
    )


def constraint_violations(
    staging: DataFrame, events: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return one row per staging row, column and violation that blocks an insert into ``events``."""

    def id_violations(ids: DataFrame, kind: str) -> DataFrame:
        conflicts = staging.join(ids, "event_id", "left_semi")
        return conflicts.withColumn("violations", F.array(_violation("event_id", kind)))

    duplicate_ids = materialize_join_side(duplicate_keys(staging, ["event_id"]))
    return (
        _with_row_violations(staging, statuses)
        .unionByName(id_violations(duplicate_ids, "repeated_id"))
        .unionByName(
            id_violations(stored_ids(staging, events, "event_id"), "stored_id")
        )
        .select("row_id", F.inline("violations"), "event_id")
    )


def validate_backfill(
    staging: DataFrame, events: StoredSource, statuses: DataFrame
) -> DataFrame:
    """Add a rejection ``reason`` to each staging row, or null if the row can be inserted.

    Among valid rows with the same id, only the earliest is accepted, and none if the id is stored.
    """
    checked = _with_row_violations(staging, statuses)
    is_valid = F.size("violations") == 0
    messages = F.transform(
        "violations", lambda v: F.concat_ws(": ", v["column_name"], v["violation"])
    )
    invalid = checked.where(~is_valid).withColumn(
        "reason", F.array_join(messages, ", ")
    )

    valid = checked.where(is_valid)
    existing_ids = stored_ids(staging, events, "event_id").withColumn(
        "is_stored", F.lit(True)
    )
    duplicate_ids = (
        valid.groupBy("event_id")
        .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("claims"))
        .where(F.col("claims") > 1)
    )
    conflict_reason = F.when(F.col("is_stored"), "event_id: stored_id").when(
        F.col("row_id") != F.col("first_row_id"), "event_id: repeated_id"
    )
    id_checked = (
        valid.join(materialize_join_side(duplicate_ids), "event_id", "left")
        .join(existing_ids, "event_id", "left")
        .withColumn("reason", conflict_reason)
    )
    columns = [*staging.columns, "reason"]
    return id_checked.select(*columns).union(invalid.select(*columns))
