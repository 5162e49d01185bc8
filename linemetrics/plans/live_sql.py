"""DuckDB reference SQL for the live views."""

from linemetrics.plans.shared_sql import (
    ENRICHED,
    EVENT_VIEW_COLUMNS,
    IS_BREAKDOWN,
    MACHINE,
    UTC_TIME,
)

ENRICHED_EVENTS_SQL = f"SELECT {EVENT_VIEW_COLUMNS}, status_code FROM {ENRICHED}"

HIGH_WATER_MARK_SQL = (
    "SELECT coalesce(max(event_id), 0) AS last_event_id FROM machine_telemetry"
)

RECENT_EVENTS_SQL = (
    f"SELECT {EVENT_VIEW_COLUMNS} FROM {ENRICHED} ORDER BY event_id DESC LIMIT 10"
)

EVENT_PAGE_SQL = f"""
    {ENRICHED_EVENTS_SQL}
    WHERE event_id > ({HIGH_WATER_MARK_SQL} WHERE {UTC_TIME} < TIMESTAMP '2025-10-23')
    ORDER BY event_id LIMIT 50
"""

LATEST_PER_MACHINE_SQL = f"""
    SELECT {EVENT_VIEW_COLUMNS} FROM {ENRICHED}
    QUALIFY event_id = max(event_id) OVER (PARTITION BY {MACHINE})
"""

MACHINE_HEALTH_SQL = f"""
    SELECT {MACHINE}, event_id, line_id || ' | ' || machine_id AS label, status_name, category,
        CASE WHEN {IS_BREAKDOWN} THEN 'red' WHEN defect_units > 0 THEN 'orange'
             ELSE 'green' END AS status_color,
        CASE WHEN defect_units > 0 THEN concat('-', defect_units, ' Defect')
             ELSE concat('+', coalesce(good_units::TEXT, 'None'), ' Good') END AS delta,
        concat(round(cycle_time_sec, 1), 's') AS cycle_text
    FROM ({LATEST_PER_MACHINE_SQL})
"""
