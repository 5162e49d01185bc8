"""Full, late-event and incremental loads of the hourly summary."""

from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemetrics.functions.clock import event_hour, hour_start, utc_ntz_literal
from linemetrics.functions.text import fill
from linemetrics.jobs.audit import audited
from linemetrics.operators.events import enrich
from linemetrics.operators.keys import (
    highest_id,
    prepare_semi_join_keys,
    with_unique_ids,
)
from linemetrics.operators.oee import merge_totals, hourly_oee, hourly_totals, with_oee
from linemetrics.operators.summary import (
    filter_to_affected_hours,
    storage_faults,
    upsert,
)
from linemetrics.schemas import EVENT_SCHEMA, MACHINE_KEYS, MACHINE_HOUR_KEYS
from linemetrics.session import cached, run_concurrently
from linemetrics.sources.store import Store
from linemetrics.sources.tables import VersionedTable

# Job name for summary loads in the run log.
LOAD_JOB = "hourly_oee_batch_aggregation"


class LoadRejectedError(ValueError):
    """At least one hourly row failed validation, so nothing was written."""


def store_hours(summary: VersionedTable, hours: DataFrame, now: datetime) -> int:
    """Atomically upsert hourly rows and return their count. Only affected partitions are rewritten."""
    version = summary.version()
    last_id_version, last_id = summary.notes().get("last_id", (None, None))
    if last_id_version != version:
        last_id = highest_id(summary.read(), "summary_id")
    with cached(
        with_unique_ids(hours, "summary_id", MACHINE_HOUR_KEYS, last_id)
    ) as hours_with_ids:
        is_invalid = F.size("faults") > 0
        count, last_id, partitions, invalid_count, example = (
            hours_with_ids.withColumn("faults", storage_faults())
            .agg(
                F.count("*"),
                F.max("summary_id"),
                F.collect_set(summary.part),
                F.count_if(is_invalid),
                F.min(
                    F.when(
                        is_invalid,
                        fill("{hour_bucket} {line_id}/{machine_id} {faults}"),
                    )
                ),
            )
            .first()
        )
        if invalid_count:
            raise LoadRejectedError(
                f"{invalid_count} of {count} hours cannot be stored, such as {example}"
            )
        if count:
            merged = upsert(
                summary.read(partitions), hours_with_ids, utc_ntz_literal(now)
            )
            summary.replace(merged, partitions, last_id=(version + 1, last_id))
    return count


def upsert_hourly_summary(store: Store, hours: DataFrame) -> int:
    """Upsert hourly rows into the summary as one audited run."""
    now = datetime.now(UTC)
    return audited(store.runs, LOAD_JOB, lambda: store_hours(store.summary, hours, now))


def load_summary(store: Store, events: DataFrame | None = None) -> int:
    """Recompute and upsert every hour in ``events`` (default: stored events) as one audited run."""

    def load() -> int:
        source = store.events.read() if events is None else events
        hours = hourly_oee(enrich(source, store.status_lookup()))
        return store_hours(store.summary, hours, datetime.now(UTC))

    return audited(store.runs, LOAD_JOB, load)


def compute_affected_hours(store: Store, new_events: DataFrame) -> DataFrame:
    """Recompute the hours affected by events not yet stored, using both stored and new events."""
    statuses = store.status_lookup()
    incoming = enrich(new_events.select(*EVENT_SCHEMA.names), statuses)
    count, days = store.events.extent_of(incoming)
    existing = enrich(store.events.read(days).select(*EVENT_SCHEMA.names), statuses)
    return hourly_oee(
        filter_to_affected_hours(existing, incoming, count).unionByName(incoming)
    )


@dataclass(frozen=True)
class _LoadCheckpoint:
    """The state of the summary load after a successful run."""

    last_append: int
    table_versions: list[int]
    first_stamp: str
    last_stamp: str
    hours: int


class IncrementalSummaryLoader:
    """Load the summary incrementally, processing only new events.

    Every run produces the same measures as a full load. The first run on a store is a full load,
    as is any run after another writer changes the status table or the summary. Other runs merge
    all appends since the last success into the hourly totals, so a failed run loses no data.
    The checkpoint is persisted in the store and survives restarts.
    """

    def __init__(self, store: Store) -> None:
        self._store = store
        self._folder = store.job_folder("summary_loads") / "coverage"
        self._folder.make_folder()

    def run(self) -> int:
        """Run one audited load and return the number of hours with events, changed or not."""
        return audited(self._store.runs, LOAD_JOB, self._load)

    def _load(self) -> int:
        store = self._store
        step = max(
            map(int, filter(str.isdecimal, self._folder.values_of("step"))), default=0
        )
        previous = (
            _LoadCheckpoint(**(self._folder / f"step={step}").read_json())
            if step
            else None
        )
        status_version = store.statuses.version()
        if previous is None or previous.table_versions != [
            status_version,
            store.summary.version(),
        ]:
            checkpoint = self._load_all()
        else:
            checkpoint = self._add_appends(previous)
        checkpoint = replace(
            checkpoint, table_versions=[status_version, store.summary.version()]
        )
        if checkpoint != previous:
            (self._folder / f"step={step + 1}").write_json(asdict(checkpoint))
        return checkpoint.hours

    def _load_all(self) -> _LoadCheckpoint:
        store, now = self._store, datetime.now(UTC)
        events, last_append = store.events.read_since(None)
        hour_count = store_hours(
            store.summary, hourly_oee(enrich(events, store.status_lookup())), now
        )
        return _LoadCheckpoint(
            last_append, [], now.isoformat(), now.isoformat(), hour_count
        )

    def _add_appends(self, checkpoint: _LoadCheckpoint) -> _LoadCheckpoint:
        store = self._store
        new_events, last_append = store.events.read_since(checkpoint.last_append)
        if last_append == checkpoint.last_append:
            return checkpoint
        first_ts, last_ts = map(
            datetime.fromisoformat, (checkpoint.first_stamp, checkpoint.last_stamp)
        )
        affected_keys = new_events.select(
            hour_start(event_hour()).alias("hour_bucket"), *MACHINE_KEYS
        )
        count, partitions = store.summary.extent_of(affected_keys)
        # Rows timestamped outside these runs are stale: their source events no longer exist.
        existing = (
            store.summary.read(partitions)
            .where(
                F.col("created_at").between(
                    utc_ntz_literal(first_ts), utc_ntz_literal(last_ts)
                )
            )
            .join(
                prepare_semi_join_keys(affected_keys, count),
                MACHINE_HOUR_KEYS,
                "left_semi",
            )
        )
        new_totals = hourly_totals(enrich(new_events, store.status_lookup()))
        hours = with_oee(merge_totals(existing, new_totals, MACHINE_HOUR_KEYS))
        now = max(datetime.now(UTC), last_ts)
        upsert_hours = partial(store_hours, store.summary, hours, now)
        upserted_count, replaced_count = run_concurrently(
            store.spark, upsert_hours, existing.count
        )
        hour_count = checkpoint.hours + upserted_count - replaced_count
        return replace(
            checkpoint,
            last_append=last_append,
            last_stamp=now.isoformat(),
            hours=hour_count,
        )
