"""Windowed aggregations that accept arbitrarily late events.

A watermark would drop late events, and streaming state without one is unbounded. The result table
therefore holds the state: each batch merges its totals into the affected partitions.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linemetrics.functions.clock import to_micros, add_micros
from linemetrics.functions.exact import percentage
from linemetrics.jobs.audit import audited
from linemetrics.operators.activity import sliding_line_totals
from linemetrics.operators.events import enrich
from linemetrics.operators.oee import merge_totals, hourly_totals, with_oee
from linemetrics.schemas import (
    COMPUTED_PERCENT_TYPE,
    HOURLY_OEE_SCHEMA,
    INSTANT,
    LONG,
    MACHINE_HOUR_KEYS,
    TEXT,
    build_schema,
)
from linemetrics.session import cached
from linemetrics.sources.store import Store
from linemetrics.sources.tables import VersionedTable
from linemetrics.streaming.runner import (
    POLL_INTERVAL,
    TriggerInterval,
    start_foreach_batch,
)

OEE_JOB = "hourly_oee_stream"

DEFECT_WINDOW_SCHEMA = build_schema(
    line_id=TEXT,
    window_start=INSTANT,
    window_end=INSTANT,
    event_count=LONG,
    defect_units=LONG,
    produced_units=LONG,
    defect_rate_pct=COMPUTED_PERCENT_TYPE,
)


def _merge_batch_totals(
    table: VersionedTable,
    totals_df: DataFrame,
    keys: Sequence[str],
    add_derived_columns: Callable[[DataFrame], DataFrame],
    batch_name: str,
) -> int:
    """Idempotently merge a batch's totals into the table and return the affected row count."""
    metadata = table.notes()
    if metadata.get("last_batch") == batch_name:
        return metadata["touched"]
    with cached(totals_df):
        row_count, partitions = table.extent_of(totals_df)
        merged_df = add_derived_columns(
            merge_totals(table.read(partitions), totals_df, keys)
        )
        table.replace(merged_df, partitions, last_batch=batch_name, touched=row_count)
    return row_count


def live_oee_table(store: Store) -> VersionedTable:
    """Return the live hourly OEE table. Unlike the summary, it includes incomplete hours."""
    return store.versioned_table(
        "live_hourly_oee", HOURLY_OEE_SCHEMA, "hour_bucket", store.line_buckets
    )


def start_hourly_oee(
    store: Store, events: DataFrame, every: TriggerInterval = timedelta(minutes=1)
) -> StreamingQuery:
    """Start updating the live OEE table, recording each refresh in the run log."""
    table = live_oee_table(store)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        totals_df = hourly_totals(enrich(batch_df, store.status_lookup()))
        audited(
            store.runs,
            OEE_JOB,
            lambda: _merge_batch_totals(
                table, totals_df, MACHINE_HOUR_KEYS, with_oee, batch_name
            ),
            run_name=batch_name,
        )

    return start_foreach_batch(events, process_batch, store, OEE_JOB, every)


def defect_window_table(store: Store) -> VersionedTable:
    """Return the table of defect rates per line and non-empty sliding window."""
    return store.versioned_table(
        "sliding_defect_rate", DEFECT_WINDOW_SCHEMA, "window_start", store.line_buckets
    )


def start_sliding_defect_rate(
    store: Store,
    events: DataFrame,
    every: TriggerInterval = POLL_INTERVAL,
    length: timedelta = timedelta(minutes=15),
    slide: timedelta = timedelta(minutes=5),
) -> StreamingQuery:
    """Start updating the sliding-window defect rate table."""
    table = defect_window_table(store)
    derived_columns = {
        "window_end": add_micros("window_start", to_micros(length)),
        "defect_rate_pct": percentage(F.col("defect_units"), F.col("produced_units")),
    }

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        totals_df = sliding_line_totals(batch_df, length, slide)
        keys = ["line_id", "window_start"]
        _merge_batch_totals(
            table,
            totals_df,
            keys,
            lambda df: df.withColumns(derived_columns),
            batch_name,
        )

    input_df = events.select("line_id", "event_time", "good_units", "defect_units")
    return start_foreach_batch(
        input_df, process_batch, store, "sliding_defect_rate", every
    )
