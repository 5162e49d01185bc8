"""End-to-end batch pipeline, from an input directory to the published reports."""

from contextlib import suppress

from pyspark.sql import DataFrame

from linemetrics.jobs.bootstrap import insert_missing
from linemetrics.jobs.ingest import append_events, append_feed
from linemetrics.jobs.monitor import AlertMonitor
from linemetrics.jobs.publish import publish_reports
from linemetrics.jobs.summary import LoadRejectedError, load_summary
from linemetrics.session import run_concurrently
from linemetrics.sources.dataset import Dataset
from linemetrics.sources.store import Store


def _load_and_report(store: Store) -> dict[str, DataFrame]:
    with suppress(LoadRejectedError):
        load_summary(store)
    return publish_reports(store)


def run_batch_pipeline(dataset: Dataset, store: Store) -> dict[str, DataFrame]:
    """Set up the store, ingest events and the feed, raise alerts, load the summary and publish reports.

    Reruns do not duplicate events, alerts or summary rows. A rejected load is recorded in the
    run log, and the reports then use the previous summary.
    """
    store.create_tables()
    insert_missing(store.statuses, dataset.statuses(), ["status_code"])
    append_events(store, dataset.events())
    append_feed(store, dataset.feed())
    _, reports = run_concurrently(
        store.spark, AlertMonitor(store).catch_up, lambda: _load_and_report(store)
    )
    return reports
