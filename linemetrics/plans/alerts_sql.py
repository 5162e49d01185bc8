"""DuckDB reference SQL for the historical alert queries."""

from linemetrics.plans.shared_sql import (
    ENRICHED,
    IS_BREAKDOWN,
    MACHINE,
    UTC_TIME,
    VALID,
    classified,
)

_CLASSIFIED = classified(ENRICHED)

CLASSIFIED_EVENTS_SQL = f"""
    SELECT event_id, {MACHINE}, alert_type, severity, streak, message FROM {_CLASSIFIED}
"""

DEFECT_STREAKS_SQL = f"SELECT event_id, {MACHINE}, streak FROM {_CLASSIFIED}"

BREAKDOWN_ALERTS_SQL = f"""
    SELECT event_id, {MACHINE}, status_code, status_name, cycle_time_sec AS loss_time_sec
    FROM {VALID} WHERE {IS_BREAKDOWN}
"""

QUALITY_SPIKES_SQL = f"""
    SELECT event_id, {MACHINE}, event_time, streak, defect_units
    FROM {_CLASSIFIED} WHERE alert_type = 'QUALITY_SPIKE'
"""

DEFECT_RUNS_SQL = f"""
    WITH events AS {_CLASSIFIED},
    incidents AS (
        SELECT {MACHINE}, run, min(event_id) AS first_event_id, max(event_id) AS last_event_id,
            count(*) AS streak_length, sum(defect_units)::BIGINT AS defect_units,
            min(event_time) AS started_at
        FROM events WHERE kind = 'defect' GROUP BY ALL HAVING count(*) >= 2),
    resets AS (
        SELECT {MACHINE}, run - 1 AS run, event_id AS reset_event_id
        FROM events WHERE kind = 'healthy')
    SELECT * EXCLUDE (run) FROM incidents LEFT JOIN resets USING ({MACHINE}, run)
"""

ALERT_DAILY_SUMMARY_SQL = f"""
    SELECT {UTC_TIME}::DATE AS event_date, line_id, alert_type, severity, count(*) AS event_count,
        count(DISTINCT machine_id) AS machine_count, max(streak) AS max_streak
    FROM {_CLASSIFIED} GROUP BY ALL
"""
