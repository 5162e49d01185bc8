"""DuckDB SQL for the data quality checks."""

from linemetrics.plans.shared_sql import (
    BY_ARRIVAL,
    BY_TIME,
    ENRICHED,
    EVENT_VIEW_COLUMNS,
    MACHINE,
    MACHINE_HOUR,
    LOAD_VIOLATION_CONDITIONS,
    TOTALS,
    UTC_HOUR,
    UTC_TIME,
    enriched,
    rounded_quotient,
    totals,
    with_oee,
)

REJECTED_EVENTS_SQL = f"""
    SELECT {EVENT_VIEW_COLUMNS} FROM {ENRICHED} WHERE cycle_time_sec IS NULL OR cycle_time_sec <= 0
"""

_CHECKS = [
    *(
        (name, "missing", f"{name} IS NULL")
        for name in (
            "event_id",
            "line_id",
            "machine_id",
            "event_time",
            "cycle_time_sec",
        )
    ),
    *((name, "too_long", f"length({name}) > 20") for name in ("line_id", "machine_id")),
    ("cycle_time_sec", "out_of_range", "abs(cycle_time_sec) >= 10000"),
    *(
        (name, "out_of_range", f"{name} NOT BETWEEN -2147483648 AND 2147483647")
        for name in ("good_units", "defect_units")
    ),
    (
        "status_code",
        "unknown_status",
        "status_code IS NOT NULL AND status_code NOT IN (SELECT status_code FROM downtime_reasons)",
    ),
    (
        "event_id",
        "repeated_id",
        "event_id IN (SELECT event_id FROM telemetry_staging GROUP BY ALL HAVING count(*) > 1)",
    ),
    ("event_id", "stored_id", "event_id IN (SELECT event_id FROM machine_telemetry)"),
]

CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT row_id, '{column}' AS column_name, '{violation}' AS violation, event_id
        FROM telemetry_staging WHERE {condition}"""
    for column, violation, condition in _CHECKS
)

_CLEAN_PCT = rounded_quotient(
    "100 * count(*) FILTER (NOT (unlisted OR bad OR lacking OR negative))",
    "count(*)",
    "DECIMAL(5, 2)",
)

TELEMETRY_QUALITY_PROFILE_SQL = f"""
    WITH faults AS (
        SELECT {UTC_TIME}::DATE AS event_date, line_id,
            category IS NULL AS unlisted, cycle_time_sec <= 0 AS bad,
            good_units IS NULL OR defect_units IS NULL AS lacking,
            coalesce(good_units < 0 OR defect_units < 0, false) AS negative
        FROM machine_telemetry LEFT JOIN downtime_reasons USING (status_code))
    SELECT event_date, line_id, count(*) AS event_count,
        count(*) FILTER (unlisted) AS unknown_status, count(*) FILTER (bad) AS bad_cycle,
        count(*) FILTER (lacking) AS missing_count, count(*) FILTER (negative) AS negative_count,
        {_CLEAN_PCT} AS clean_pct
    FROM faults GROUP BY ALL
"""

RESENT_EVENTS_SQL = f"""
    SELECT event_id, min(event_id) OVER reading AS original_event_id, {MACHINE},
        row_number() OVER reading AS copy_no
    FROM machine_telemetry
    WINDOW reading AS (
        PARTITION BY {MACHINE}, event_time, cycle_time_sec, good_units, defect_units, status_code
        ORDER BY event_id)
    QUALIFY copy_no > 1
"""

LATE_EVENT_PROFILE_SQL = f"""
    WITH fronts AS (
        SELECT *, max({UTC_TIME})
            OVER ({BY_ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
        FROM machine_telemetry)
    SELECT {MACHINE}, count(*) AS event_count,
        count(*) FILTER ({UTC_TIME} < front) AS late_events,
        count(*) FILTER ({UTC_HOUR} < date_trunc('hour', front)) AS earlier_hour_events,
        (greatest(max(epoch_us(front) - epoch_us(event_time)), 0) * 0.000001)::DECIMAL(20, 6)
            AS max_lateness_sec
    FROM fronts GROUP BY ALL
"""

REPORTING_GAPS_SQL = f"""
    WITH spaced AS (
        SELECT *, epoch_us(event_time) * 0.000001 AS begins,
            begins - max(begins + cycle_time_sec)
                OVER ({BY_TIME} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap
        FROM machine_telemetry WHERE cycle_time_sec > 0)
    SELECT {UTC_TIME}::DATE AS event_date, {MACHINE},
        sum(cycle_time_sec)::DECIMAL(16, 2) AS reported_sec,
        count(*) FILTER (gap > 1 AND gap <= 600) AS gaps,
        coalesce(sum(gap) FILTER (gap > 1 AND gap <= 600), 0)::DECIMAL(20, 6) AS unreported_sec
    FROM spaced GROUP BY ALL
"""

MART_RECONCILIATION_SQL = f"""
    WITH kept AS (
        SELECT {MACHINE_HOUR}, total_cycles AS stored_cycles, row({TOTALS}) AS stored_totals
        FROM hourly_production_summary),
    summed AS (
        SELECT {MACHINE_HOUR}, total_cycles AS event_cycles, row({TOTALS}) AS event_totals
        FROM {totals(ENRICHED)})
    SELECT {MACHINE_HOUR},
        CASE WHEN stored_cycles IS NULL THEN 'missing'
             WHEN event_cycles IS NULL THEN 'no_events'
             WHEN stored_totals IS DISTINCT FROM event_totals THEN 'stale'
             ELSE 'current' END AS finding,
        stored_cycles, event_cycles
    FROM kept FULL JOIN summed USING ({MACHINE_HOUR})
"""

_SUMMARISABLE_EXPORT = """(
    SELECT * FROM telemetry_staging
    WHERE line_id IS NOT NULL AND machine_id IS NOT NULL
        AND event_time IS NOT NULL AND cycle_time_sec IS NOT NULL)"""
EXPORT_HOURS = with_oee(totals(enriched(_SUMMARISABLE_EXPORT)))

MART_LOAD_VIOLATIONS_SQL = f"WITH hours AS {EXPORT_HOURS}\n" + "\nUNION ALL\n".join(
    f"SELECT {MACHINE_HOUR}, '{violation}' AS violation FROM hours WHERE {condition}"
    for violation, condition in LOAD_VIOLATION_CONDITIONS.items()
)
