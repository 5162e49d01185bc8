"""Streaming views of a feed: status-enriched events and the latest event per machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linemetrics.operators.events import enrich
from linemetrics.schemas import FEED_SCHEMA, MACHINE_KEYS, TEXT, build_schema
from linemetrics.session import cached
from linemetrics.sources.store import Store
from linemetrics.sources.tables import AppendTable, VersionedTable
from linemetrics.streaming.runner import (
    POLL_INTERVAL,
    TriggerInterval,
    start_foreach_batch,
)

ENRICHED_FEED_SCHEMA = build_schema(FEED_SCHEMA, status_name=TEXT, category=TEXT)


def get_enriched_feed_table(store: Store) -> AppendTable:
    """Return the enriched feed: one row per delivery and event, with its status at processing time."""
    return store.append_table("enriched_feed", ENRICHED_FEED_SCHEMA)


def start_enrichment(
    store: Store, feed: DataFrame, every: TriggerInterval = POLL_INTERVAL
) -> StreamingQuery:
    """Start enriching a feed. Each batch reloads the status table, so edits need no restart."""
    table = get_enriched_feed_table(store)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        deduplicated_df = batch_df.dropDuplicates(["batch_no", "event_id"])
        table.append(enrich(deduplicated_df, store.status_lookup()), name=batch_name)

    return start_foreach_batch(feed, process_batch, store, "enrichment", every)


def machine_state_table(store: Store) -> VersionedTable:
    """Return the state table, which holds the event with the highest id for each machine."""
    return store.versioned_table(
        "machine_state", ENRICHED_FEED_SCHEMA, buckets=store.line_buckets
    )


def start_machine_state(
    store: Store, feed: DataFrame, every: TriggerInterval = POLL_INTERVAL
) -> StreamingQuery:
    """Start upserting machine state. Replayed events and late events with lower ids are ignored.

    Each batch is reduced to one row per machine before the shuffle, and only the affected buckets
    are rewritten.
    """
    table = machine_state_table(store)
    value_struct = F.struct(
        *(name for name in ENRICHED_FEED_SCHEMA.names if name not in MACHINE_KEYS)
    )
    latest_values = F.max_by(
        value_struct, F.struct("event_id", -F.col("batch_no").cast("long"))
    )

    def get_latest_per_machine(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*MACHINE_KEYS)
            .agg(latest_values.alias("latest"))
            .select(*MACHINE_KEYS, "latest.*")
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(
            get_latest_per_machine(enrich(batch_df, store.status_lookup()))
        ) as updates_df:
            row_count, partitions = table.extent_of(updates_df)
            if row_count:
                table.replace(
                    get_latest_per_machine(
                        table.read(partitions).unionByName(updates_df)
                    ),
                    partitions,
                )

    return start_foreach_batch(feed, process_batch, store, "machine_state", every)
