"""DuckDB reference SQL for the cycle time queries."""

from linemetrics.plans.shared_sql import (
    BY_TIME,
    MACHINE,
    PRODUCED_UNITS,
    VALID,
    rounded_quotient,
)

CYCLE_TIME_OUTLIERS_SQL = f"""
    WITH centred AS (
        SELECT event_id, {MACHINE}, cycle_time_sec,
            median(cycle_time_sec::DECIMAL(8, 4)) OVER (PARTITION BY {MACHINE}) AS median_sec
        FROM machine_telemetry WHERE status_code = 1 AND cycle_time_sec > 0)
    SELECT *, median(abs(cycle_time_sec - median_sec)::DECIMAL(8, 4))
        OVER (PARTITION BY {MACHINE}) AS mad_sec
    FROM centred
    QUALIFY mad_sec > 0 AND 0.6745 * abs(cycle_time_sec - median_sec) > 3.5 * mad_sec
"""

CYCLES_WITH_WEAR_SQL = f"""
    WITH serviced AS (
        SELECT *, count(*) FILTER (category = 'Planned Maintenance') OVER ({BY_TIME}) AS services
        FROM {VALID})
    SELECT *,
        row_number() OVER (PARTITION BY {MACHINE}, services ORDER BY event_time, event_id) - 1
            AS wear,
        coalesce(lag(defect_units) OVER ({BY_TIME}) > 0, false) AS follows_defect
    FROM serviced WHERE status_code = 1 QUALIFY services > 0
"""

_DEFECT_RATE = rounded_quotient(
    "100 * sum(defect_units) FILTER (good_units IS NOT NULL)", f"sum({PRODUCED_UNITS})"
)

TOOL_WEAR_CURVE_SQL = f"""
    SELECT machine_id, wear // 10 * 10 AS wear_from, count(*) AS cycles,
        {rounded_quotient("sum(cycle_time_sec)", "count(*)", "DECIMAL(6, 2)")} AS avg_cycle_sec,
        {_DEFECT_RATE} AS defect_rate_pct
    FROM ({CYCLES_WITH_WEAR_SQL}) GROUP BY ALL
"""

CYCLE_WEAR_REGRESSION_SQL = f"""
    SELECT {MACHINE}, count(*) AS cycles,
        regr_intercept(cycle_time_sec, wear) AS fresh_cycle_sec,
        regr_slope(cycle_time_sec, wear) AS slope_sec,
        CASE WHEN count(DISTINCT cycle_time_sec) > 1
             THEN regr_r2(cycle_time_sec, wear) END AS r_squared
    FROM ({CYCLES_WITH_WEAR_SQL}) GROUP BY ALL HAVING count(DISTINCT wear) > 1
"""
