"""Helpers for running streaming jobs that checkpoint to their output store."""

import logging
import time
import uuid
from collections.abc import Callable
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linemetrics.functions.clock import to_micros
from linemetrics.sources.store import Store

logger = logging.getLogger(__name__)

# How often a job polls for new rows. None processes all available data and then stops.
TriggerInterval = timedelta | None

POLL_INTERVAL = timedelta(seconds=2)
RESTART_DELAY = timedelta(seconds=3)
MAX_ATTEMPTS = 20


def start_foreach_batch(
    source: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    store: Store,
    job_name: str,
    every: TriggerInterval,
) -> StreamingQuery:
    """Start or resume a job that calls ``process_batch`` with each micro-batch and its unique name.

    After a failure Spark retries the last micro-batch with the same rows. The retry has the same
    name, so ``process_batch`` can use it as an idempotency key.
    """
    name_file = store.job_folder(job_name) / "checkpoint" / "stream_name.json"
    stream_name = name_file.remember(lambda: f"{job_name}-{uuid.uuid4().hex}")
    writer = source.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(df, f"{stream_name}-{batch_id}")
    )
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{to_micros(every)} microseconds")
    return writer.option(
        "checkpointLocation", (store.job_folder(job_name) / "checkpoint").path
    ).start()


def run_with_retries(
    start: Callable[[], StreamingQuery],
    max_attempts: int = MAX_ATTEMPTS,
    delay: timedelta = RESTART_DELAY,
) -> None:
    """Run a job until it terminates, restarting from its checkpoint whenever a micro-batch fails.

    The exception is re-raised once the same micro-batch has failed ``max_attempts`` times.
    """
    failures = 0
    while True:
        query = start()
        try:
            query.awaitTermination()
            return
        except StreamingQueryException:
            failures = 1 if query.lastProgress else failures + 1
            if failures >= max_attempts:
                raise
            logger.exception("a micro-batch failed; resuming in %s", delay)
            time.sleep(delay.total_seconds())
