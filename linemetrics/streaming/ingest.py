"""Streaming ingestion. Both jobs skip existing records, so micro-batch replays are idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linemetrics.jobs.ingest import append_feed, ingest_messages
from linemetrics.sources.store import Store
from linemetrics.streaming.runner import (
    POLL_INTERVAL,
    TriggerInterval,
    start_foreach_batch,
)


def start_message_ingest(
    store: Store, messages: DataFrame, every: TriggerInterval = POLL_INTERVAL
) -> StreamingQuery:
    """Ingest valid gateway messages as events and quarantine invalid ones, each exactly once."""
    return start_foreach_batch(
        messages,
        lambda df, _: ingest_messages(store, df),
        store,
        "message_ingest",
        every,
    )


def start_feed_append(
    store: Store, feed: DataFrame, every: TriggerInterval = POLL_INTERVAL
) -> StreamingQuery:
    """Append events from an at-least-once feed, deduplicating by event ID."""
    return start_foreach_batch(
        feed, lambda df, _: append_feed(store, df), store, "feed_append", every
    )
