"""Alert monitor that classifies each event once and persists its cursor and per-machine streaks."""

import logging
from dataclasses import asdict, dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemetrics.operators.alerts import SPIKE_THRESHOLD, classify, with_streaks
from linemetrics.operators.events import enrich
from linemetrics.operators.keys import broadcast_if_small
from linemetrics.operators.sequences import key_sizes
from linemetrics.schemas import INSTANT, INT, LONG, MACHINE_KEYS, TEXT, build_schema
from linemetrics.session import cached
from linemetrics.sources.store import Store

logger = logging.getLogger(__name__)

# Start from the first event, after the latest stored event, or after a given event id.
StartPosition = Literal["earliest", "latest"] | int

STREAKS_SCHEMA = build_schema(event_id=LONG, line_id=TEXT, machine_id=TEXT, streak=LONG)
ALERTS_SCHEMA = build_schema(
    STREAKS_SCHEMA,
    event_time=INSTANT,
    alert_type=TEXT,
    severity=TEXT,
    message=TEXT,
    batch_no=INT,
)

_EARLIEST_CURSOR = -(2**63)


@dataclass(frozen=True)
class MonitorProgress:
    """The monitor's cursor and counters. Only rows with a known status code are counted."""

    cursor: int
    steps: int = 0
    received: int = 0
    classified: int = 0
    last_batch: str | None = None
    last_append: int | None = None

    @property
    def skipped(self) -> int:
        """The number of rows that were duplicates or arrived behind the cursor."""
        return max(self.received - self.classified, 0)

    @property
    def next_step(self) -> str:
        """The name under which the next step appends its alerts."""
        return f"step-{self.steps + 1}"


def _resolve_start_cursor(start: StartPosition, store: Store) -> int:
    if start == "latest":
        return store.events.highest_id("event_id")
    return _EARLIEST_CURSOR if start == "earliest" else int(start)


def _get_batch_cursors(feed: DataFrame, cursor: int) -> DataFrame:
    """Return each ``batch_no`` with its ``cursor``, the event id high-water mark before that batch."""
    preceding_batches = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    batch_cursor = F.greatest(
        F.max("highest_id").over(preceding_batches), F.lit(cursor)
    )
    batch_max_ids = feed.groupBy("batch_no").agg(F.max("event_id").alias("highest_id"))
    return batch_max_ids.select("batch_no", batch_cursor.alias("cursor"))


class AlertMonitor:
    """Appends classified events to a store's ``<name>/alerts`` table.

    The name is derived from ``job`` and ``start``; monitors with different names share no state.
    ``start`` is resolved only on the first run, so a restart does not change the position.

    Streaks are kept in a table because streaming state would process all of a machine's events
    in one task. Each step writes its alerts under its step number, then commits the resulting
    streaks and progress, so an interrupted step is completed on resume rather than reprocessed.
    """

    def __init__(
        self,
        store: Store,
        start: StartPosition = "earliest",
        job: str = "monitor",
        threshold: int = SPIKE_THRESHOLD,
    ) -> None:
        self.name = job if start == "earliest" else f"{job}_from_{start}"
        self._store = store
        self._threshold = threshold
        self._streaks = store.versioned_table(
            f"{self.name}/defect_streaks", STREAKS_SCHEMA
        )
        self.alerts = store.append_table(f"{self.name}/alerts", ALERTS_SCHEMA)
        position_file = store.job_folder(self.name) / "start.json"
        self.start_position: int = position_file.remember(
            lambda: _resolve_start_cursor(start, store)
        )

    def progress(self) -> MonitorProgress:
        """Return the progress as of the last completed step."""
        return MonitorProgress(
            **{"cursor": self.start_position, **self._streaks.notes()}
        )

    def catch_up(self) -> None:
        """Process the events appended since the last call in one step."""
        progress = self._resume()
        events, last_append = self._store.events.read_since(progress.last_append)
        self._watch(replace(progress, last_append=last_append), events)

    def watch_events(self, events: DataFrame, batch_name: str | None = None) -> None:
        """Process events with unique ids in one step. Replaying the last named batch is a no-op."""
        progress = self._resume()
        if batch_name is None or batch_name != progress.last_batch:
            self._watch(replace(progress, last_batch=batch_name), events)

    def watch_feed(self, feed: DataFrame, batch_name: str | None = None) -> None:
        """Process complete feed batches in one step, as if they had arrived one at a time.

        Each feed batch is filtered by the cursor from the preceding batches, so processing a
        backlog after a restart produces the same alerts as an uninterrupted run.
        """
        progress = self._resume()
        if batch_name is not None and batch_name == progress.last_batch:
            return
        with cached(enrich(feed, self._store.status_lookup())) as enriched:
            received, batch_count = enriched.agg(
                F.count("*"), F.count_distinct("batch_no")
            ).first()
            cursors = broadcast_if_small(
                _get_batch_cursors(enriched, progress.cursor), batch_count
            )
            new_events = enriched.join(cursors, "batch_no").where("event_id > cursor")
            self._store_alerts(
                progress, new_events.dropDuplicates(["event_id"]), received
            )
        self._conclude(replace(progress, last_batch=batch_name), received)

    def _watch(self, progress: MonitorProgress, events: DataFrame) -> None:
        with cached(events.where(F.col("event_id") > self.start_position)) as batch:
            enriched = enrich(batch, self._store.status_lookup())
            received, max_key_rows = key_sizes(enriched, MACHINE_KEYS)
            new_events = enriched.where(F.col("event_id") > progress.cursor)
            self._store_alerts(
                progress, new_events.withColumn("batch_no", F.lit(None)), max_key_rows
            )
        self._conclude(progress, received)

    def _resume(self) -> MonitorProgress:
        """Complete any step interrupted after writing its alerts, and return the current progress."""
        progress = self.progress()
        has_pending_step = self.alerts.location_of(progress.next_step).exists()
        return self._conclude(progress, received=0) if has_pending_step else progress

    def _store_alerts(
        self, progress: MonitorProgress, new_events: DataFrame, max_key_rows: int
    ) -> None:
        streaks = with_streaks(new_events, self._streaks.read(), max_key_rows)
        self.alerts.claim(classify(streaks, self._threshold), progress.next_step)

    def _conclude(self, progress: MonitorProgress, received: int) -> MonitorProgress:
        append_stats = self.alerts.record(progress.next_step)
        new_progress = replace(
            progress,
            cursor=(
                append_stats["event_id"][1] if append_stats["rows"] else progress.cursor
            ),
            steps=progress.steps + 1,
            received=progress.received + received,
            classified=progress.classified + append_stats["rows"],
        )
        alerts = self.alerts.read_appends([progress.next_step])
        latest_exprs = (
            F.expr(f"max_by({name}, event_id) AS {name}")
            for name in ("event_id", "streak")
        )
        all_streaks = self._streaks.read().union(alerts.select(*STREAKS_SCHEMA.names))
        active_streaks = (
            all_streaks.groupBy(*MACHINE_KEYS).agg(*latest_exprs).where("streak > 0")
        )
        self._streaks.replace(active_streaks, **asdict(new_progress))
        logger.info(
            "%d events classified and %d skipped so far",
            new_progress.classified,
            new_progress.skipped,
        )
        return new_progress
