"""Ingestion of gateway messages, typed readings, feeds and bulk exports into the event table.

All ingestion paths are append-only and never write a duplicate id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemetrics.operators.constraints import validate_backfill
from linemetrics.operators.events import deduplicate_feed
from linemetrics.operators.keys import exclude_stored, stored_ids, with_increasing_ids
from linemetrics.operators.messages import parse_messages
from linemetrics.schemas import (
    EVENT_SCHEMA,
    INBOX_SCHEMA,
    STAGING_SCHEMA,
    TEXT,
    build_schema,
)
from linemetrics.session import cached, checkpoint_dataframe
from linemetrics.sources.store import Store
from linemetrics.sources.tables import AppendTable


class ConstraintError(ValueError):
    """Raised when a whole batch is rejected because some rows violate event table constraints."""


def get_message_quarantine(store: Store) -> AppendTable:
    """Return the quarantine table for gateway messages, with payload and rejection reason."""
    return store.numbered_table(
        "refused_messages", build_schema(INBOX_SCHEMA, reason=TEXT)
    )


def get_export_quarantine(store: Store) -> AppendTable:
    """Return the quarantine table for bulk export rows, with export name and rejection reason."""
    return store.append_table(
        "refused_export_rows", build_schema(STAGING_SCHEMA, export=TEXT, reason=TEXT)
    )


def _append(store: Store, events: DataFrame) -> DataFrame:
    return store.events.append(events.withColumn("message_id", F.lit(None))).select(
        *EVENT_SCHEMA.names
    )


def ingest_messages(store: Store, messages: DataFrame) -> DataFrame:
    """Append valid messages as events, quarantine invalid ones, and return the new events.

    Both tables record the message id, and messages already in either are skipped. This makes
    ingestion idempotent across redeliveries, reruns and failures between the two writes.
    """
    quarantine = get_message_quarantine(store)

    def read_processed_ids(
        column: str, min_id: int | None, max_id: int | None
    ) -> DataFrame:
        ingested_ids = store.events.read_between(column, min_id, max_id).select(column)
        return ingested_ids.union(
            quarantine.read_between(column, min_id, max_id).select(column)
        )

    processed_ids = stored_ids(messages, read_processed_ids, "message_id")
    # Parsing costs far more than reading, so repartition small inputs to use all cores.
    parallelism = store.spark.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() < parallelism:
        messages = messages.repartition(parallelism)
    is_rejected = F.col("reason").isNotNull()
    parsed = (
        parse_messages(messages, store.status_lookup())
        .withColumn("payload", F.when(is_rejected, F.col("payload")))
        .dropDuplicates(["message_id"])
        .join(processed_ids, "message_id", "left_anti")
    )
    with cached(parsed):
        quarantine.append(parsed.where(is_rejected))
        last_id = store.events.highest_id("event_id")
        accepted = with_increasing_ids(
            parsed.where(~is_rejected), "event_id", "message_id", last_id
        )
        return store.events.append(accepted)


def append_readings(store: Store, readings: DataFrame) -> DataFrame:
    """Assign new ids to typed readings, append them atomically, and return them.

    Columns missing from ``readings`` default to the current time, 0 units, or a null status.
    """
    defaults = {
        "event_time": F.current_timestamp(),
        "good_units": F.lit(0),
        "defect_units": F.lit(0),
        "status_code": F.lit(None).cast("long"),
    }
    missing_columns = {
        name: value for name, value in defaults.items() if name not in readings.columns
    }
    df = checkpoint_dataframe(
        readings.withColumns(
            missing_columns | {"row_id": F.monotonically_increasing_id()}
        )
    )
    events = with_increasing_ids(
        df, "event_id", "row_id", store.events.highest_id("event_id")
    )
    validated = validate_backfill(
        events, store.events.read_between, store.status_lookup()
    )
    if invalid_row := validated.dropna(subset=["reason"]).first():
        raise ConstraintError(
            f"no reading was stored, because of {invalid_row['reason']}"
        )
    return _append(store, events)


def append_events(store: Store, events: DataFrame) -> DataFrame:
    """Append and return the events not already stored. Ids in ``events`` must be unique."""
    return _append(store, exclude_stored(events, store.events.read_between, "event_id"))


def get_new_feed_events(store: Store, feed: DataFrame) -> DataFrame:
    """Deduplicate an at-least-once feed and return the events not already stored."""
    existing_ids = stored_ids(feed, store.events.read_between, "event_id")
    return deduplicate_feed(feed).join(existing_ids, "event_id", "left_anti")


def append_feed(store: Store, feed: DataFrame) -> DataFrame:
    """Append and return the new events from an at-least-once feed, including all late arrivals."""
    return _append(store, get_new_feed_events(store, feed))


def backfill(store: Store, staging: DataFrame, export_name: str) -> DataFrame:
    """Insert and return an export's valid rows with their original ids, and quarantine the rest.

    The quarantine is written first, and only once per ``export_name``, so a rerun cannot
    quarantine rows inserted by the first run as id conflicts.
    """
    is_rejected = F.col("reason").isNotNull()
    validated = validate_backfill(
        staging, store.events.read_between, store.status_lookup()
    )
    with cached(validated):
        rejected = validated.where(is_rejected).withColumn("export", F.lit(export_name))
        get_export_quarantine(store).append(rejected, name=export_name)
        return _append(store, validated.where(~is_rejected))
