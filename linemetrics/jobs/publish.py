"""Publish reports to the store for use by dashboards and email reports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from linemetrics.operators import live, reports
from linemetrics.operators.events import enrich
from linemetrics.schemas import MACHINE_KEYS, MACHINE_HOUR_KEYS
from linemetrics.session import run_concurrently
from linemetrics.sources.store import Store

# Storage does not preserve row order, so ranked reports are sorted again on read.
_SORT_COLUMNS = {
    "recent_events": ["event_id"],
    "oee_trend": MACHINE_HOUR_KEYS,
    "downtime_loss": ["total_lost_time_seconds", *MACHINE_KEYS],
    "hourly_report": ["hour", *MACHINE_KEYS],
    "line_benchmark": ["avg_oee", "line_id"],
}

# Writes one table and returns the stored rows, unordered.
WriteFn = Callable[[], DataFrame]


def _publish_all(store: Store, writers: dict[str, WriteFn]) -> dict[str, DataFrame]:
    published = zip(writers, run_concurrently(store.spark, *writers.values()))
    return {
        name: (
            reports.sort_by_measure_desc(df, *_SORT_COLUMNS[name])
            if name in _SORT_COLUMNS
            else df
        )
        for name, df in published
    }


def _build_overwrite_writers(
    store: Store, folder: str, **tables: DataFrame
) -> dict[str, WriteFn]:
    return {
        name: partial(store.publish, f"{folder}/{name}", df)
        for name, df in tables.items()
    }


def _build_event_panel_writers(
    store: Store, events: DataFrame, statuses: DataFrame
) -> dict[str, WriteFn]:
    return _build_overwrite_writers(
        store,
        "dashboard",
        machine_cards=live.health_cards(live.latest_per_machine(events, statuses)),
        recent_events=live.recent_events(enrich(events, statuses)),
    )


def _update_trend(store: Store) -> DataFrame:
    """Sync changed summary partitions to the trend table, which has the same partitioning."""
    summary = store.summary
    version = store.summary.version()
    schema = reports.trend_points(summary.read_origin()).schema
    trend = store.versioned_table(
        "dashboard/oee_trend", schema, summary.dated_by, summary.buckets
    )
    synced_version = trend.notes().get("summary_version")
    if synced_version != version:
        partitions = (
            None if synced_version is None else summary.changed_since(synced_version)
        )
        trend.replace(
            reports.trend_points(summary.read(partitions)),
            partitions,
            summary_version=version,
        )
    return trend.read()


def refresh_dashboard(store: Store) -> dict[str, DataFrame]:
    """Publish the dashboard's three panels under ``dashboard/`` and return them by name."""
    writers = _build_event_panel_writers(
        store, store.events.read(), store.status_lookup()
    )
    return _publish_all(store, writers | {"oee_trend": partial(_update_trend, store)})


class LiveDashboard:
    """A dashboard that refreshes incrementally.

    It persists the few events that its panels display. Any other event can only reappear after a
    change to the status table, so all other refreshes only need to read new appends.
    """

    def __init__(self, store: Store) -> None:
        self._store = store
        self._shown = store.versioned_table(
            "dashboard/shown_events", store.events.schema
        )
        self._last_append: int | None = None
        self._status_version: int | None = None
        self._summary_version: int | None = None

    def refresh(self) -> dict[str, DataFrame]:
        """Publish the panels whose input has changed and return them by name."""
        store, writers = self._store, {}
        status_version = store.statuses.version()
        summary_version = store.summary.version()
        watermark = (
            self._last_append if status_version == self._status_version else None
        )
        new_events, last_append = store.events.read_since(watermark)
        if watermark is None:
            writers |= self._show(new_events)
        elif last_append != watermark:
            # Deduplicate, as a partially failed refresh may have persisted some new events already.
            writers |= self._show(
                self._shown.read().union(new_events).dropDuplicates(["event_id"])
            )
        if summary_version != self._summary_version:
            writers["oee_trend"] = partial(_update_trend, store)
        published = _publish_all(store, writers) if writers else {}
        self._last_append = last_append
        self._status_version, self._summary_version = status_version, summary_version
        return published

    def _show(self, events: DataFrame) -> dict[str, DataFrame]:
        statuses = self._store.status_lookup()
        self._shown.replace(live.dashboard_events(enrich(events, statuses)))
        return _build_event_panel_writers(self._store, self._shown.read(), statuses)


def publish_reports(store: Store) -> dict[str, DataFrame]:
    """Publish the KPI reports under ``reports/`` and return them by name."""
    events = store.events.read()
    summary = store.summary.read()
    writers = _build_overwrite_writers(
        store,
        "reports",
        line_defect_rate=reports.line_defect_rate(events),
        downtime_loss=reports.stoppage_losses(enrich(events, store.status_lookup())),
        hourly_report=reports.format_report_rows(summary),
        line_benchmark=reports.line_benchmark(summary),
    )
    return _publish_all(store, writers)
