"""DuckDB SQL for the final output of streaming jobs that have no batch equivalent."""

from linemetrics.plans.live_sql import HIGH_WATER_MARK_SQL
from linemetrics.plans.shared_sql import (
    BY_TIME,
    EVENT_COLUMNS,
    EVENT_VIEW_COLUMNS,
    DEDUPLICATED_FEED,
    IS_BREAKDOWN,
    MACHINE,
    NEW_EVENTS,
    PRODUCED_UNITS,
    VALID,
    classified,
    enriched,
    rounded_quotient,
)

APPENDED_FEED_SQL = f"SELECT {EVENT_COLUMNS} FROM {NEW_EVENTS}"

ALERTS_FROM_LATEST_SQL = f"""
    WITH fresh AS (
        SELECT * FROM {enriched(DEDUPLICATED_FEED)} WHERE event_id > ({HIGH_WATER_MARK_SQL}))
    SELECT event_id, {MACHINE}, alert_type, severity, streak FROM {classified("fresh")}
"""

FEED_ALERTS_SQL = f"""
    WITH fresh AS (
        SELECT DISTINCT * FROM {enriched("telemetry_feed")}
        QUALIFY event_id > greatest(0, max(event_id)
            OVER (ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))
    SELECT event_id, {MACHINE}, alert_type, severity, streak, batch_no FROM {classified("fresh")}
"""

MACHINE_STATE_SQL = f"""
    SELECT {EVENT_VIEW_COLUMNS} FROM {enriched("telemetry_feed")}
    QUALIFY row_number() OVER (PARTITION BY {MACHINE} ORDER BY event_id DESC, batch_no) = 1
"""

SLIDING_DEFECT_RATE_SQL = f"""
    WITH placed AS (
        SELECT *, time_bucket(INTERVAL 5 MINUTES, event_time) - to_minutes(unnest([0, 5, 10]))
            AS window_start
        FROM machine_telemetry)
    SELECT line_id, window_start, window_start + INTERVAL 15 MINUTES AS window_end,
        count(*) AS event_count, sum(defect_units)::BIGINT AS defect_units,
        sum({PRODUCED_UNITS})::BIGINT AS produced_units,
        {rounded_quotient("100 * sum(defect_units)", f"sum({PRODUCED_UNITS})")} AS defect_rate_pct
    FROM placed GROUP BY line_id, window_start
"""

PRODUCTION_SESSIONS_SQL = f"""
    WITH pauses AS (
        SELECT *, event_time - INTERVAL 10 MINUTES > lag(event_time) OVER ({BY_TIME}) AS resumes
        FROM machine_telemetry),
    sessions AS (SELECT *, count(*) FILTER (resumes) OVER ({BY_TIME}) AS session_no FROM pauses)
    SELECT {MACHINE}, min(event_time) AS started_at, max(event_time) AS last_event_at,
        count(*) AS event_count, sum(good_units)::BIGINT AS good_units,
        sum(defect_units)::BIGINT AS defect_units
    FROM sessions GROUP BY {MACHINE}, session_no
"""

SILENCE_ALERTS_SQL = f"""
    WITH after_delivery AS (
        SELECT done.batch_no, {MACHINE}, max(event_time) AS last_seen_at,
            max(max(event_time)) OVER (PARTITION BY done.batch_no) AS clock_time
        FROM (SELECT DISTINCT batch_no FROM telemetry_feed) done
        JOIN telemetry_feed feed ON feed.batch_no <= done.batch_no
        GROUP BY done.batch_no, {MACHINE})
    SELECT {MACHINE}, last_seen_at, min(batch_no) AS batch_no, min(clock_time) AS clock_time
    FROM after_delivery WHERE clock_time > last_seen_at + INTERVAL 2 HOURS GROUP BY ALL
"""

BREAKDOWN_RECOVERIES_SQL = f"""
    WITH restarts AS (
        SELECT {MACHINE}, event_time AS restart_time, min(event_id) AS restart_id
        FROM machine_telemetry WHERE status_code = 1 AND cycle_time_sec > 0 GROUP BY ALL),
    matched AS (
        SELECT b.*, restart_id, restart_time,
            restart_time <= event_time + INTERVAL 15 MINUTES AS in_time
        FROM (SELECT * FROM {VALID} WHERE {IS_BREAKDOWN}) b
        ASOF LEFT JOIN restarts r
            ON b.line_id = r.line_id AND b.machine_id = r.machine_id AND event_time < restart_time)
    SELECT event_id, {MACHINE}, event_time,
        CASE WHEN in_time THEN restart_id END AS recovery_event_id,
        CASE WHEN in_time THEN restart_time END AS recovered_at
    FROM matched
"""
