"""Streaming drift alerts for machines that persistently exceed their standard cycle time."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from linemetrics.operators import drift
from linemetrics.schemas import INSTANT, LONG, TEXT, build_schema
from linemetrics.session import cached
from linemetrics.sources.store import Store
from linemetrics.sources.tables import AppendTable
from linemetrics.streaming.runner import (
    POLL_INTERVAL,
    TriggerInterval,
    start_foreach_batch,
)

DRIFT_STATE_SCHEMA = build_schema(line_id=TEXT, machine_id=TEXT, sum_micros=LONG)
DRIFT_ALERT_SCHEMA = build_schema(
    event_id=LONG,
    line_id=TEXT,
    machine_id=TEXT,
    event_time=INSTANT,
    excess_sec=DecimalType(10, 2),
)


def get_drift_alert_table(store: Store) -> AppendTable:
    """Return the table of events at which a machine's cumulative drift crossed the threshold."""
    return store.append_table("drift_alerts", DRIFT_ALERT_SCHEMA)


def start_drift_alerts(
    store: Store,
    events: DataFrame,
    every: TriggerInterval = POLL_INTERVAL,
    tolerance: Decimal = drift.TOLERANCE,
    alert_after: Decimal = drift.ALERT_THRESHOLD,
) -> StreamingQuery:
    """Start the cycle time drift alert query. Events must arrive in ID order."""
    alert_table = get_drift_alert_table(store)
    state_table = store.versioned_table("drift_sums", DRIFT_STATE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if state_table.notes().get("last_batch") == batch_id:
            return
        with cached(
            drift.track_drift(batch_df, state_table.read(), tolerance, alert_after)
        ) as drift_df:
            alert_table.append(drift.drift_alerts(drift_df), name=batch_id)
            state_table.replace(
                drift.drift_sums(drift_df).where(F.col("sum_micros") > 0),
                last_batch=batch_id,
            )

    return start_foreach_batch(events, process_batch, store, "cycle_drift", every)
