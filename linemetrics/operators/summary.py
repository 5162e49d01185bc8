"""Validation, upserts and reconciliation for the hourly summary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemetrics.functions.clock import event_hour
from linemetrics.functions.reuse import reused
from linemetrics.functions.text import matching_labels
from linemetrics.operators.keys import prepare_semi_join_keys
from linemetrics.schemas import (
    MACHINE_KEYS,
    MACHINE_HOUR_KEYS,
    MAX_SUMMARY_NAME_LENGTH,
    PERCENT_COLUMNS,
    STORED_PERCENT,
    TOTAL_COLUMNS,
    UNIT_TOTAL_COLUMNS,
)

MEASURES = [*TOTAL_COLUMNS, *PERCENT_COLUMNS]


def filter_summarisable(staging: DataFrame) -> DataFrame:
    """Drop staging rows with a null machine key, event time or duration.

    Unit counts are unvalidated and can be as large as their type allows, so they are widened to
    avoid overflow when summed.
    """
    complete_rows = staging.dropna(
        subset=[*MACHINE_KEYS, "event_time", "cycle_time_sec"]
    )
    return complete_rows.withColumns(
        {
            name: F.col(name).cast("decimal(19,0)")
            for name in ("good_units", "defect_units")
        }
    )


@reused
def storage_faults() -> Column:
    """Return an array of the summary table constraints that a computed row violates."""
    has_null = F.greatest(*(F.col(name).isNull() for name in UNIT_TOTAL_COLUMNS))
    overflows = F.greatest(
        *(F.col(name).try_cast(STORED_PERCENT).isNull() for name in PERCENT_COLUMNS)
    )
    max_name_length = F.greatest(*map(F.length, MACHINE_KEYS))
    return matching_labels(
        {
            "null_total": has_null,
            "percentage_out_of_range": overflows,
            "name_too_long": max_name_length > MAX_SUMMARY_NAME_LENGTH,
        }
    )


def load_violations(hourly_oee: DataFrame) -> DataFrame:
    """Return one row per machine-hour and constraint violation that would fail a load."""
    return hourly_oee.select(
        *MACHINE_HOUR_KEYS, F.explode(storage_faults()).alias("violation")
    )


def filter_to_affected_hours(
    enriched: DataFrame, new_events: DataFrame, new_count: int
) -> DataFrame:
    """Keep events with the same machine and hour as any of the ``new_count`` new events."""
    hour = event_hour()
    join_keys = prepare_semi_join_keys(
        new_events.select(hour.alias("_hour"), *MACHINE_KEYS), new_count
    )
    affected = enriched.withColumn("_hour", hour).join(
        join_keys, ["_hour", *MACHINE_KEYS], "left_semi"
    )
    return affected.drop("_hour")


def _join_stored_and_computed(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Full outer join on machine and hour, prefixing the computed non-key columns with ``new_``."""
    renames = {
        name: f"new_{name}"
        for name in computed.columns
        if name not in MACHINE_HOUR_KEYS
    }
    return stored.join(computed.withColumnsRenamed(renames), MACHINE_HOUR_KEYS, "full")


@reused
def _is_computed() -> Column:
    return F.col("new_total_cycles").isNotNull()


@reused
def _merged_measures() -> tuple[Column, ...]:
    return tuple(
        F.when(_is_computed(), F.col(f"new_{name}")).otherwise(F.col(name)).alias(name)
        for name in MEASURES
    )


def overlay(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Merge by machine and hour. A computed row overwrites all stored measures, even with nulls."""
    return _join_stored_and_computed(stored, computed).select(
        *MACHINE_HOUR_KEYS, *_merged_measures()
    )


def upsert(stored: DataFrame, computed: DataFrame, now: Column) -> DataFrame:
    """Merge like :func:`overlay`, including the metadata columns needed for storage.

    Existing rows keep their ``summary_id``, and computed rows have ``created_at`` set to ``now``.
    """
    return _join_stored_and_computed(stored, computed).select(
        *MACHINE_HOUR_KEYS,
        *_merged_measures(),
        F.coalesce("summary_id", "new_summary_id").alias("summary_id"),
        F.when(_is_computed(), now).otherwise(F.col("created_at")).alias("created_at"),
    )


def reconcile(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """Report whether the stored row for each machine-hour matches its event totals."""
    totals_match = F.least(
        *(F.col(name).eqNullSafe(F.col(f"new_{name}")) for name in TOTAL_COLUMNS)
    )
    finding = (
        F.when(F.col("total_cycles").isNull(), "missing")
        .when(~_is_computed(), "no_events")
        .when(totals_match, "current")
        .otherwise("stale")
    )
    return _join_stored_and_computed(stored, totals).select(
        *MACHINE_HOUR_KEYS,
        finding.alias("finding"),
        F.col("total_cycles").alias("stored_cycles"),
        F.col("new_total_cycles").alias("event_cycles"),
    )
