"""Data quality job that quarantines physically impossible readings for inspection."""

from pyspark.sql import DataFrame

from linemetrics.operators.events import (
    EVENT_VIEW_COLUMNS,
    QualityGateResult,
    apply_quality_gate,
)
from linemetrics.sources.store import Store


def quarantine_invalid_events(store: Store, enriched: DataFrame) -> QualityGateResult:
    """Publish invalid events as ``rejected_events``, and return the valid and rejected events."""
    valid, rejected = apply_quality_gate(enriched)
    return QualityGateResult(
        valid, store.publish("rejected_events", rejected.select(*EVENT_VIEW_COLUMNS))
    )


def publish_valid_events(store: Store, enriched: DataFrame) -> QualityGateResult:
    """Quarantine invalid events and publish the rest as ``valid_events``."""
    valid, rejected = quarantine_invalid_events(store, enriched)
    return QualityGateResult(store.publish("valid_events", valid), rejected)
