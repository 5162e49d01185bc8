"""Shared DuckDB SQL fragments and query builders.

DuckDB divides decimals as doubles, so exact rounding uses 128-bit integer arithmetic.
"""

MACHINE = "line_id, machine_id"
MACHINE_HOUR = f"hour_bucket, {MACHINE}"
UTC_TIME = "(event_time AT TIME ZONE 'UTC')"
UTC_HOUR = f"date_trunc('hour', {UTC_TIME})"
BY_ARRIVAL = f"PARTITION BY {MACHINE} ORDER BY event_id"
BY_TIME = f"PARTITION BY {MACHINE} ORDER BY event_time, event_id"
IS_BREAKDOWN = "(category = 'Unplanned Downtime')"
PRODUCED_UNITS = "(good_units::HUGEINT + defect_units)"
IDEAL_CYCLE_SEC = "CASE machine_id WHEN 'CNC_A' THEN 12 WHEN 'CNC_B' THEN 15 WHEN 'ROBOT_ARM' THEN 8 ELSE 10 END"

EVENT_COLUMNS = f"event_id, {MACHINE}, event_time, cycle_time_sec, good_units, defect_units, status_code"
EVENT_VIEW_COLUMNS = (
    f"event_id, event_time, {MACHINE}, status_name, category, good_units, defect_units, "
    "cycle_time_sec"
)
TOTALS = (
    "total_cycles, total_good_units, total_defect_units, total_produced_units, "
    "operating_time_sec, unplanned_downtime_sec, planned_downtime_sec, idle_time_sec"
)
PERCENTAGES = "availability_pct, performance_pct, quality_pct, oee_pct"


def enriched(events: str) -> str:
    """Build a subquery that joins ``events`` to the status lookup, dropping unmatched events."""
    return f"(SELECT * FROM {events} JOIN downtime_reasons USING (status_code))"


def rounded_quotient(
    numerator: str, denominator: str, result_type: str = "DECIMAL(18, 2)"
) -> str:
    """Build a division rounded half away from zero to 2 decimals; null for a zero denominator."""
    scaled_num, scaled_denom = (
        f"(({term}) * 1000000)::HUGEINT" for term in (numerator, denominator)
    )
    hundredths = f"(200 * abs({scaled_num}) + abs({scaled_denom})) // nullif(2 * abs({scaled_denom}), 0)"
    return f"((sign({scaled_num}) * sign({scaled_denom}) * ({hundredths}))::DECIMAL(36, 0) * 0.01)::{result_type}"


def sum_seconds_where(condition: str) -> str:
    """Build an expression that sums the duration of events matching ``condition``."""
    return f"coalesce(sum(cycle_time_sec) FILTER ({condition}), 0)::DECIMAL(16, 2)"


def totals(
    events: str, period: str = f"{UTC_HOUR} AS hour_bucket", further: str = ""
) -> str:
    """Build a subquery that aggregates enriched ``events`` by period and machine."""
    return f"""(
        SELECT {period}, {MACHINE},
            count(*) AS total_cycles,
            sum(good_units)::BIGINT AS total_good_units,
            sum(defect_units)::BIGINT AS total_defect_units,
            sum({PRODUCED_UNITS})::BIGINT AS total_produced_units,
            {sum_seconds_where("status_code = 1")} AS operating_time_sec,
            {sum_seconds_where(IS_BREAKDOWN)} AS unplanned_downtime_sec,
            {sum_seconds_where("category = 'Planned Maintenance'")} AS planned_downtime_sec,
            {sum_seconds_where("category = 'Idle'")} AS idle_time_sec,
            {further}
        FROM {events} GROUP BY ALL)"""


def with_oee(
    aggregates: str,
    ideal_time: str = f"{IDEAL_CYCLE_SEC} * total_produced_units::HUGEINT",
) -> str:
    """Build a subquery that adds availability, performance, quality and OEE to ``aggregates``."""
    planned_time = "operating_time_sec + unplanned_downtime_sec"
    availability = rounded_quotient(
        "100 * operating_time_sec::DECIMAL(30, 2)", planned_time
    )
    performance = rounded_quotient(f"100 * {ideal_time}", "operating_time_sec")
    quality = rounded_quotient(
        "100 * total_good_units::HUGEINT", "total_produced_units::HUGEINT"
    )
    product = "availability_pct::DECIMAL(30, 2) * performance_pct * quality_pct"
    return f"""(
        SELECT *, {rounded_quotient(product, "10000::HUGEINT")} AS oee_pct
        FROM (
            SELECT *,
                coalesce({availability}, 0) AS availability_pct,
                least({performance}, 100) AS performance_pct,
                coalesce({quality}, 0) AS quality_pct
            FROM {aggregates}))"""


def classified(events: str) -> str:
    """Build a subquery adding streak, alert type, severity and message to enriched ``events``."""
    return f"""(
        WITH kinds AS (
            SELECT *,
                CASE WHEN cycle_time_sec <= 0 THEN 'bad cycle'
                     WHEN {IS_BREAKDOWN} THEN 'breakdown'
                     WHEN defect_units IS NULL THEN 'no count'
                     WHEN defect_units > 0 THEN 'defect'
                     ELSE 'healthy' END AS kind,
                coalesce(good_units::TEXT, 'None') AS good
            FROM {events}),
        runs AS (
            SELECT *, count(*) FILTER (kind = 'healthy') OVER ({BY_ARRIVAL}) AS run FROM kinds),
        streaks AS (
            SELECT *, count(*) FILTER (kind = 'defect')
                OVER (PARTITION BY {MACHINE}, run ORDER BY event_id) AS streak
            FROM runs)
        SELECT *,
            CASE WHEN kind IN ('bad cycle', 'no count') THEN 'DATA_QUALITY_ERROR'
                 WHEN kind = 'breakdown' THEN 'CRITICAL_BREAKDOWN'
                 WHEN kind = 'healthy' THEN 'HEALTHY'
                 WHEN streak = 1 THEN 'DEFECT_DETECTED'
                 ELSE 'QUALITY_SPIKE' END AS alert_type,
            CASE WHEN alert_type = 'HEALTHY' THEN 'INFO'
                 WHEN alert_type IN ('CRITICAL_BREAKDOWN', 'DEFECT_DETECTED') THEN 'WARNING'
                 ELSE 'ERROR' END AS severity,
            CASE WHEN kind = 'bad cycle'
                    THEN concat('Invalid cycle time (', cycle_time_sec, 's) at Event ID: ',
                                event_id)
                 WHEN kind = 'breakdown'
                    THEN concat(status_name, ' (Status: ', status_code, ') | Loss Time: ',
                                cycle_time_sec, 's')
                 WHEN kind = 'no count' THEN concat('Missing defect count at Event ID: ', event_id)
                 WHEN kind = 'healthy'
                    THEN concat('Output: ', good, ' units (', cycle_time_sec, 's)')
                 WHEN streak = 1
                    THEN concat('Defect Units: ', defect_units, ' | Good Units: ', good)
                 ELSE concat(streak, ' CONSECUTIVE DEFECT EVENTS! (Latest: ', defect_units,
                             ' defect units)') END AS message
        FROM streaks)"""


ENRICHED = enriched("machine_telemetry")
VALID = f"(SELECT * FROM {ENRICHED} WHERE cycle_time_sec > 0)"
HOURLY_OEE = with_oee(totals(ENRICHED))

DEDUPLICATED_FEED = """(
    SELECT * FROM telemetry_feed
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_no) = 1)"""
NEW_EVENTS = (
    f"(SELECT * FROM {DEDUPLICATED_FEED} ANTI JOIN machine_telemetry USING (event_id))"
)

# Conditions under which a computed hourly row violates the summary table's constraints.
LOAD_VIOLATION_CONDITIONS = {
    "null_total": "total_good_units + total_defect_units + total_produced_units IS NULL",
    "percentage_out_of_range": f"greatest(greatest({PERCENTAGES}), -least({PERCENTAGES})) >= 1000",
    "name_too_long": "greatest(length(line_id), length(machine_id)) > 50",
}
HAS_LOAD_VIOLATION = f"({' OR '.join(LOAD_VIOLATION_CONDITIONS.values())})"
