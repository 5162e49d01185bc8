"""Reports over the audit log of load runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemetrics.functions.clock import seconds_between
from linemetrics.operators.medians import medians
from linemetrics.operators.sequences import Sequences
from linemetrics.operators.streaks import group_streaks

SUCCESS = "SUCCESS"
FAILED = "FAILED"


def recent_runs(runs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently logged runs, newest first."""
    return runs.drop("created_at").orderBy(F.desc("log_id")).limit(limit)


def daily_run_health(runs: DataFrame) -> DataFrame:
    """Aggregate failures, rows processed and run duration per job and day.

    Runs with a missing or negative duration are counted as untimed.
    """
    keys = ["job_name", "run_date"]
    elapsed = seconds_between(F.col("start_time"), F.col("end_time"))
    runs_with_duration = runs.withColumns(
        {"run_date": F.to_date("start_time"), "duration": F.when(elapsed >= 0, elapsed)}
    )
    daily_stats = runs_with_duration.groupBy(*keys).agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("status") == FAILED).alias("failed_runs"),
        F.count_if(F.col("duration").isNull()).alias("untimed_runs"),
        F.coalesce(F.sum("rows_processed"), F.lit(0)).alias("rows_processed"),
        F.max("duration").alias("longest"),
    )
    return (
        daily_stats.join(
            medians(runs_with_duration, keys, "duration", "median"), keys, "left"
        )
        .withColumn("median_duration_sec", F.col("median").cast("double"))
        .withColumn("max_duration_sec", F.col("longest").cast("double"))
        .drop("median", "longest")
    )


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive job failures, with any success that ended it."""
    is_failed = F.col("status") == FAILED
    completed_runs = runs.where(F.col("status").isin(SUCCESS, FAILED))
    streaks = group_streaks(
        Sequences.of(completed_runs, ["job_name"], ["log_id"]), is_failed
    )
    return streaks.agg(
        F.min("log_id").alias("first_log_id"),
        F.max(F.when(is_failed, F.col("log_id"))).alias("last_log_id"),
        F.count_if(is_failed).alias("failed_runs"),
        F.min_by("start_time", "log_id").alias("failing_since"),
        F.min_by("error_message", "log_id").alias("first_error"),
        F.max(F.when(~is_failed, F.col("log_id"))).alias("recovered_log_id"),
        F.max(F.when(~is_failed, F.col("end_time"))).alias("recovered_at"),
    ).drop("streak_no")
