"""DuckDB SQL for the OEE queries."""

from linemetrics.plans.shared_sql import (
    ENRICHED,
    HOURLY_OEE,
    IDEAL_CYCLE_SEC,
    MACHINE,
    MACHINE_HOUR,
    PERCENTAGES,
    PRODUCED_UNITS,
    UTC_TIME,
    VALID,
    enriched,
    rounded_quotient,
    totals,
    with_oee,
)

HOURLY_OEE_SQL = f"SELECT * FROM {HOURLY_OEE}"

HOURLY_ROLLUP_SQL = f"SELECT * FROM {totals(ENRICHED)}"

GATED_HOURLY_OEE_SQL = f"SELECT * FROM {with_oee(totals(VALID))}"

_DISTINCT_READINGS = enriched(
    "(SELECT DISTINCT * EXCLUDE (event_id) FROM machine_telemetry)"
)

DEDUPLICATED_HOURLY_OEE_SQL = f"SELECT * FROM {with_oee(totals(_DISTINCT_READINGS))}"

_IDEAL_TIME = f"sum(coalesce(ideal_cycle_sec, 10) * {PRODUCED_UNITS})::DECIMAL(24, 2) AS ideal_time_sec"

OEE_WITH_STANDARDS_SQL = f"""
    WITH corrected AS (
        SELECT machine_id, valid_from, arg_max(ideal_cycle_sec, standard_id) AS ideal_cycle_sec
        FROM cycle_standards GROUP BY ALL),
    rated AS (
        SELECT e.*, ideal_cycle_sec FROM {ENRICHED} e
        ASOF LEFT JOIN corrected c ON e.machine_id = c.machine_id AND {UTC_TIME} >= valid_from)
    SELECT {MACHINE_HOUR}, ideal_time_sec, operating_time_sec, {PERCENTAGES}
    FROM {with_oee(totals("rated", further=_IDEAL_TIME), "ideal_time_sec")}
"""

_LOCAL_DATE = "(event_time AT TIME ZONE 'Europe/Berlin')::DATE AS local_date"

DAILY_OEE_LOCAL_TIME_SQL = f"SELECT * FROM {with_oee(totals(ENRICHED, _LOCAL_DATE))}"

_WEIGHT_AGGREGATES = f"""
    count(*) AS machine_hours,
    sum(total_good_units) AS total_good_units,
    sum(total_produced_units)::BIGINT AS total_produced_units,
    sum(operating_time_sec) AS operating_time_sec,
    sum(unplanned_downtime_sec) AS unplanned_downtime_sec,
    sum({IDEAL_CYCLE_SEC} * total_produced_units) AS ideal_time
"""
_WEIGHTED_OEE = f"""
    machine_hours, total_produced_units AS produced_units, {PERCENTAGES}
    FROM {with_oee("sums", "ideal_time")}
"""

OEE_ROLLUP_SQL = f"""
    WITH sums AS (
        SELECT hour_bucket::DATE AS production_date, {MACHINE}, {_WEIGHT_AGGREGATES}
        FROM hourly_production_summary GROUP BY production_date, ROLLUP ({MACHINE}))
    SELECT production_date,
        CASE WHEN line_id IS NULL THEN 'fleet' WHEN machine_id IS NULL THEN 'line'
             ELSE 'machine' END AS grain,
        {MACHINE}, {_WEIGHTED_OEE}
"""

SHIFT_OEE_SQL = f"""
    WITH sums AS (
        SELECT line_id, hour_bucket::DATE - (hour(hour_bucket) < 6)::INT AS shift_date,
            CASE WHEN hour(hour_bucket) BETWEEN 6 AND 13 THEN 'early'
                 WHEN hour(hour_bucket) BETWEEN 14 AND 21 THEN 'late'
                 ELSE 'night' END AS shift_name,
            {_WEIGHT_AGGREGATES}
        FROM hourly_production_summary GROUP BY ALL)
    SELECT line_id, shift_date, shift_name, {_WEIGHTED_OEE}
"""

_SCRAP_TIME = rounded_quotient(
    "net * (total_produced_units - total_good_units)", "total_produced_units"
)

OEE_LOSS_BREAKDOWN_SQL = f"""
    WITH nets AS (
        SELECT *, least(operating_time_sec, {IDEAL_CYCLE_SEC} * total_produced_units) AS net
        FROM hourly_production_summary),
    scraps AS (SELECT *, coalesce({_SCRAP_TIME}, 0) AS scrap FROM nets)
    SELECT {MACHINE},
        sum(operating_time_sec + unplanned_downtime_sec)::DECIMAL(24, 2) AS planned_production_sec,
        sum(unplanned_downtime_sec)::DECIMAL(24, 2) AS availability_loss_sec,
        sum(operating_time_sec - net)::DECIMAL(24, 2) AS speed_loss_sec,
        sum(scrap)::DECIMAL(24, 2) AS quality_loss_sec,
        sum(net - scrap)::DECIMAL(24, 2) AS productive_sec
    FROM scraps GROUP BY ALL
"""
