"""DuckDB reference SQL for the batch job outputs, excluding ids generated by the jobs."""

from linemetrics.jobs.bootstrap import STANDARD_STATUSES
from linemetrics.plans.quality_sql import CONSTRAINT_VIOLATIONS_SQL, EXPORT_HOURS
from linemetrics.plans.reports_sql import line_benchmark_sql
from linemetrics.plans.shared_sql import (
    EVENT_COLUMNS,
    HOURLY_OEE,
    HAS_LOAD_VIOLATION,
    MACHINE,
    MACHINE_HOUR,
    NEW_EVENTS,
    PERCENTAGES,
    TOTALS,
    UTC_HOUR,
    enriched,
    totals,
    with_oee,
)

SEEDED_STATUSES_SQL = f"""
    SELECT status_code, status_name, category FROM downtime_reasons
    UNION ALL
    SELECT * FROM (VALUES {", ".join(map(repr, STANDARD_STATUSES))}) standard (status_code)
    ANTI JOIN downtime_reasons USING (status_code)
"""

STORED_EVENTS_SQL = f"SELECT {EVENT_COLUMNS} FROM machine_telemetry"

BACKFILLED_EVENTS_SQL = f"""
    SELECT event_id, {MACHINE}, event_time, cycle_time_sec::DECIMAL(6, 2) AS cycle_time_sec,
        good_units::INT AS good_units, defect_units::INT AS defect_units, status_code
    FROM (
        SELECT * FROM telemetry_staging
        WHERE row_id NOT IN (
            SELECT row_id FROM ({CONSTRAINT_VIOLATIONS_SQL}) WHERE violation <> 'repeated_id')
        QUALIFY row_id = min(row_id) OVER (PARTITION BY event_id))
"""

LOADED_SUMMARY_SQL = f"""
    WITH computed AS {HOURLY_OEE},
    accepted AS (SELECT * FROM computed WHERE NOT EXISTS (FROM computed WHERE {HAS_LOAD_VIOLATION}))
    SELECT {MACHINE_HOUR}, {TOTALS}, COLUMNS('_pct$')::DECIMAL(5, 2) FROM accepted
    UNION ALL
    SELECT {MACHINE_HOUR}, {TOTALS}, {PERCENTAGES}
    FROM hourly_production_summary ANTI JOIN accepted USING ({MACHINE_HOUR})
"""

AUDITED_LOAD_RUNS_SQL = f"""
    WITH hours AS (
        SELECT unnest([1, 3]) AS run_no, * FROM {HOURLY_OEE} UNION ALL SELECT 2, * FROM {EXPORT_HOURS}),
    failures AS (SELECT run_no FROM hours WHERE {HAS_LOAD_VIOLATION}),
    written AS (
        SELECT run_no, {MACHINE_HOUR} FROM hours ANTI JOIN failures USING (run_no)),
    inserted AS (
        SELECT min(run_no) AS run_no
        FROM written ANTI JOIN hourly_production_summary USING ({MACHINE_HOUR})
        GROUP BY {MACHINE_HOUR})
    SELECT run_no, 'hourly_oee_batch_aggregation' AS job_name,
        CASE WHEN run_no IN (FROM failures) THEN 'FAILED' ELSE 'SUCCESS' END AS status,
        (SELECT count(*) FROM written WHERE written.run_no = runs.run_no) AS rows_processed,
        (SELECT count(*) FROM inserted WHERE inserted.run_no <= runs.run_no)
            + (SELECT count(*) FROM hourly_production_summary) AS summary_rows
    FROM (VALUES (1), (2), (3)) runs (run_no)
"""

_ALL_EVENTS = enriched(f"(FROM machine_telemetry UNION ALL BY NAME FROM {NEW_EVENTS})")

LATE_REFRESHED_HOURS_SQL = f"""
    SELECT * EXCLUDE (new_events)
    FROM {with_oee(totals(_ALL_EVENTS, further="count(batch_no) AS new_events"))}
    WHERE new_events > 0
"""

SCHEDULED_RUNS_SQL = f"""
    WITH runs AS (
        SELECT (row_number() OVER (ORDER BY last_batch NULLS FIRST) - 1)::INT AS run_no, last_batch
        FROM (SELECT batch_no AS last_batch FROM telemetry_feed UNION SELECT NULL)),
    seen AS (
        SELECT * FROM runs JOIN {_ALL_EVENTS} ON batch_no IS NULL OR batch_no <= last_batch),
    outcomes AS (
        SELECT run_no, count(line_id) FILTER ({HAS_LOAD_VIOLATION}) = 0 AS succeeded,
            count(line_id) AS covered, coalesce(sum(total_cycles), 0)::BIGINT AS cycles
        FROM runs
        LEFT JOIN {with_oee(totals("seen", f"run_no, {UTC_HOUR} AS hour_bucket"))} USING (run_no)
        GROUP BY run_no)
    SELECT run_no, CASE WHEN succeeded THEN 'SUCCESS' ELSE 'FAILED' END AS status,
        CASE WHEN succeeded THEN covered ELSE 0 END AS rows_processed,
        coalesce(max(covered) FILTER (succeeded) OVER (ORDER BY run_no), 0) AS summary_rows,
        coalesce(max(cycles) FILTER (succeeded) OVER (ORDER BY run_no), 0) AS summary_cycles
    FROM outcomes
"""

FULL_RUN_BENCHMARK_SQL = f"""
    WITH computed AS {with_oee(totals(_ALL_EVENTS))},
    accepted AS (SELECT * FROM computed WHERE NOT EXISTS (FROM computed WHERE {HAS_LOAD_VIOLATION}))
    {line_benchmark_sql("accepted")}
"""
