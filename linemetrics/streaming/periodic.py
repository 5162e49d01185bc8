"""Batch jobs scheduled by a Structured Streaming trigger: immediately, then at a fixed interval.

Micro-batches of one query never overlap, so a run that takes too long delays the next.
"""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linemetrics.jobs.publish import LiveDashboard
from linemetrics.jobs.summary import IncrementalSummaryLoader
from linemetrics.sources.store import Store
from linemetrics.streaming.runner import start_foreach_batch

logger = logging.getLogger(__name__)

LOAD_INTERVAL = timedelta(minutes=1)
DASHBOARD_INTERVAL = timedelta(seconds=3)


def _start_periodic_job(
    store: Store, job_name: str, run: Callable[[], object], every: timedelta
) -> StreamingQuery:
    def on_trigger(_: DataFrame, batch_name: str) -> None:
        try:
            run()
        except Exception:
            logger.exception("%s failed; the next run will try again", batch_name)

    rate_stream = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_foreach_batch(rate_stream, on_trigger, store, job_name, every)


def start_summary_loads(
    store: Store, every: timedelta = LOAD_INTERVAL
) -> StreamingQuery:
    """Periodically load the summary from stored events. Failures are logged; the next run catches up."""
    return _start_periodic_job(
        store, "summary_loads", IncrementalSummaryLoader(store).run, every
    )


def start_dashboard_refresh(
    store: Store, every: timedelta = DASHBOARD_INTERVAL
) -> StreamingQuery:
    """Periodically publish the dashboard panels."""
    return _start_periodic_job(
        store, "dashboard_refresh", LiveDashboard(store).refresh, every
    )
