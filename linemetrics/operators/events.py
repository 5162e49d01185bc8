"""Event enrichment, filtering and deduplication shared by most other operators.

Throughout the library, ``events`` are rows of the event table, ``enriched`` are events joined to
their status by :func:`enrich`, and ``valid`` are the enriched events that pass the quality gate.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from linemetrics.functions.events import has_valid_cycle, is_running
from linemetrics.operators.keys import first_per_key
from linemetrics.operators.sequences import Sequences
from linemetrics.schemas import MACHINE_KEYS

# Display columns for an enriched event.
EVENT_VIEW_COLUMNS = [
    "event_id",
    "event_time",
    *MACHINE_KEYS,
    "status_name",
    "category",
    "good_units",
    "defect_units",
    "cycle_time_sec",
]

# Ids reflect arrival order, so chronological order must sort by event time first.
TIME_ORDER = ["event_time", "event_id"]


class QualityGateResult(NamedTuple):
    """The events that passed and failed the quality gate."""

    valid: DataFrame
    rejected: DataFrame


def enrich(events: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add ``status_name`` and ``category``, and drop events whose status is null or unknown."""
    return events.join(statuses, "status_code")


def apply_quality_gate(events: DataFrame) -> QualityGateResult:
    """Split events into valid and rejected, rejecting null, zero or negative durations."""
    return QualityGateResult(
        events.where(has_valid_cycle()), events.where(~has_valid_cycle())
    )


def filter_stoppages(enriched: DataFrame) -> DataFrame:
    """Return all non-running events, including planned stops and idle time."""
    return enriched.where(~is_running())


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate an at-least-once feed by event id, keeping the row from the earliest batch."""
    return first_per_key(feed, ["event_id"], "batch_no")


def list_batch_numbers(feed: DataFrame) -> list[int]:
    """Return the feed's distinct batch numbers in ascending order."""
    return sorted(
        batch_no for (batch_no,) in feed.select("batch_no").distinct().collect()
    )


def machine_timelines(events: DataFrame) -> Sequences:
    """Return each machine's events in event-time order."""
    return Sequences.of(events, MACHINE_KEYS, TIME_ORDER)
