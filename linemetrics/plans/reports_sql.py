"""DuckDB SQL for the reports."""

from linemetrics.plans.shared_sql import (
    ENRICHED,
    HOURLY_OEE,
    MACHINE,
    MACHINE_HOUR,
    PERCENTAGES,
    PRODUCED_UNITS,
    rounded_quotient,
)


def rounded_mean(column: str) -> str:
    """Build an expression for the mean of a stored percentage column, with exact rounding."""
    return rounded_quotient(f"sum({column})", "count(*)", "DECIMAL(5, 2)")


def line_benchmark_sql(hourly_table: str) -> str:
    """Build the line benchmark query over an hourly summary table."""
    return f"""
        SELECT line_id, sum(total_produced_units)::BIGINT AS total_units,
            {rounded_mean("availability_pct")} AS avg_availability,
            {rounded_mean("performance_pct")} AS avg_performance,
            {rounded_mean("quality_pct")} AS avg_quality,
            {rounded_mean("oee_pct")} AS avg_oee
        FROM {hourly_table} GROUP BY ALL
    """


LINE_DEFECT_RATE_SQL = f"""
    SELECT line_id, count(*) AS total_cycles,
        sum(good_units)::BIGINT AS total_good_units,
        sum(defect_units)::BIGINT AS total_defect_units,
        {rounded_quotient("100 * sum(defect_units)", f"sum({PRODUCED_UNITS})")} AS defect_rate_pct
    FROM machine_telemetry GROUP BY ALL
"""

MACHINE_TOTALS_SQL = f"""
    SELECT {MACHINE}, count(*) AS event_count,
        sum(good_units)::BIGINT AS good, sum(defect_units)::BIGINT AS defect
    FROM machine_telemetry GROUP BY ALL
"""

DOWNTIME_LOSS_SQL = f"""
    SELECT {MACHINE}, status_name, category, count(*) AS incident_count,
        sum(cycle_time_sec)::DECIMAL(16, 2) AS total_lost_time_seconds
    FROM {ENRICHED} WHERE status_code <> 1 GROUP BY ALL
"""

LINE_BENCHMARK_SQL = line_benchmark_sql("hourly_production_summary")

_REFRESHED_SUMMARY = f"""(
    WITH computed AS {HOURLY_OEE}
    SELECT * FROM computed
    UNION ALL BY NAME
    SELECT * FROM hourly_production_summary ANTI JOIN computed USING ({MACHINE_HOUR}))"""

HOURLY_REPORT_SQL = f"""
    SELECT strftime(hour_bucket, '%Y-%m-%d %H:%M') AS "hour", {MACHINE},
        total_produced_units AS produced, total_good_units AS good, total_defect_units AS defect,
        availability_pct AS avail_pct, performance_pct AS perf_pct, quality_pct AS qual_pct, oee_pct
    FROM {_REFRESHED_SUMMARY}
"""

MART_LISTING_SQL = f"SELECT {MACHINE_HOUR}, total_produced_units, {PERCENTAGES} FROM {_REFRESHED_SUMMARY}"

OEE_TREND_SQL = f"""
    SELECT {MACHINE_HOUR}, {PERCENTAGES},
        total_good_units, total_defect_units, unplanned_downtime_sec
    FROM {_REFRESHED_SUMMARY}
"""

RECENT_RUNS_SQL = """
    SELECT * EXCLUDE (created_at) FROM job_execution_logs ORDER BY log_id DESC LIMIT 10
"""

RUN_HEALTH_DAILY_SQL = """
    WITH timed AS (
        SELECT *, CASE WHEN end_time >= start_time
                       THEN (epoch_us(end_time) - epoch_us(start_time)) / 1e6 END AS duration
        FROM job_execution_logs)
    SELECT job_name, start_time::DATE AS run_date, count(*) AS runs,
        count(*) FILTER (status = 'FAILED') AS failed_runs,
        count(*) - count(duration) AS untimed_runs,
        coalesce(sum(rows_processed), 0)::BIGINT AS rows_processed,
        median(duration) AS median_duration_sec, max(duration) AS max_duration_sec
    FROM timed GROUP BY ALL
"""

RUN_FAILURE_STREAKS_SQL = """
    WITH outcomes AS (
        SELECT *, min(log_id) FILTER (status = 'SUCCESS')
            OVER (PARTITION BY job_name ORDER BY log_id DESC) AS recovered_log_id
        FROM job_execution_logs),
    streaks AS (
        SELECT job_name, recovered_log_id,
            min(log_id) AS first_log_id, max(log_id) AS last_log_id, count(*) AS failed_runs
        FROM outcomes WHERE status = 'FAILED' GROUP BY ALL)
    SELECT s.job_name, first_log_id, last_log_id, failed_runs,
        f.start_time AS failing_since, f.error_message AS first_error,
        recovered_log_id, r.end_time AS recovered_at
    FROM streaks s
    JOIN job_execution_logs f ON f.log_id = first_log_id
    LEFT JOIN job_execution_logs r ON r.log_id = recovered_log_id
"""
