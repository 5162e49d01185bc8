"""Audit logging: each load adds one row to the run log, whether it succeeds or fails."""

import logging
from collections.abc import Callable
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemetrics.functions.clock import utc_ntz_literal
from linemetrics.operators.run_log import FAILED, SUCCESS
from linemetrics.sources.tables import AppendTable

logger = logging.getLogger(__name__)


def audited(
    runs: AppendTable,
    job_name: str,
    load: Callable[[], int],
    run_name: str | None = None,
) -> int:
    """Run ``load`` and log the outcome, then return its row count or re-raise its error.

    A successful run is logged only once per ``run_name``, even if the run is repeated.
    """
    start_time = datetime.now(UTC)

    def log_run(
        status: str,
        rows_processed: int,
        error_message: str | None,
        idempotency_key: str | None,
    ) -> None:
        end_time = utc_ntz_literal(datetime.now(UTC))
        entry = {
            "job_name": F.lit(job_name),
            "start_time": utc_ntz_literal(start_time),
            "end_time": end_time,
            "status": F.lit(status),
            "rows_processed": F.lit(rows_processed),
            "error_message": F.lit(error_message),
            "created_at": end_time,
        }
        _append_audit_entry(
            runs,
            runs.folder.spark.range(1, numPartitions=1).withColumns(entry),
            idempotency_key,
        )
        logger.info("%s: %s, %d rows", job_name, status, rows_processed)

    try:
        rows_processed = load()
    except Exception as error:
        log_run(FAILED, 0, str(error) or type(error).__name__, None)
        raise
    log_run(SUCCESS, rows_processed, None, run_name)
    return rows_processed


def _append_audit_entry(
    runs: AppendTable, entry: DataFrame, run_name: str | None
) -> None:
    """Append an entry under a name based on its id, so concurrent jobs cannot claim the same id."""
    while run_name is None or all(
        runs.record(n).get("run") != run_name for n in runs.appends()
    ):
        log_id = runs.highest_id("log_id") + 1
        with suppress(FileExistsError):
            runs.claim(
                entry.withColumn("log_id", F.lit(log_id)), f"log-{log_id}", run=run_name
            )
            return
