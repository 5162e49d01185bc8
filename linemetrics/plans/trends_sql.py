"""DuckDB SQL for the trend and comparison queries."""

from linemetrics.plans.reports_sql import rounded_mean
from linemetrics.plans.shared_sql import MACHINE, MACHINE_HOUR, rounded_quotient

ROLLING_OEE_SQL = f"""
    SELECT own.hour_bucket, {MACHINE}, count(*) AS hours_in_window,
        sum(past.total_produced_units)::BIGINT AS produced_24h,
        {rounded_mean("past.oee_pct")} AS avg_oee_24h
    FROM hourly_production_summary own JOIN hourly_production_summary past USING ({MACHINE})
    WHERE past.hour_bucket <= own.hour_bucket
        AND past.hour_bucket > own.hour_bucket - INTERVAL 24 HOURS
    GROUP BY own.summary_id, own.hour_bucket, {MACHINE}
"""

OEE_WEEKLY_CHANGE_SQL = f"""
    WITH weeks AS (
        SELECT {MACHINE}, date_trunc('week', hour_bucket)::DATE AS week_start,
            count(*) AS machine_hours, {rounded_mean("oee_pct")} AS avg_oee
        FROM hourly_production_summary GROUP BY ALL),
    earlier AS (
        SELECT {MACHINE}, week_start + 7 AS week_start, avg_oee AS previous_avg_oee FROM weeks)
    SELECT *, (avg_oee - previous_avg_oee)::DECIMAL(6, 2) AS change_points
    FROM weeks LEFT JOIN earlier USING ({MACHINE}, week_start)
"""

LINE_BOTTLENECKS_SQL = f"""
    WITH shared AS (
        SELECT {MACHINE}, oee_pct = min(oee_pct) OVER line_hour AS is_weakest
        FROM hourly_production_summary
        WINDOW line_hour AS (PARTITION BY line_id, hour_bucket)
        QUALIFY count(DISTINCT machine_id) OVER line_hour >= 2),
    machines AS (
        SELECT {MACHINE}, count(*) AS shared_hours, count(*) FILTER (is_weakest) AS weakest_hours
        FROM shared GROUP BY ALL)
    SELECT *, {rounded_quotient("100 * weakest_hours", "shared_hours", "DECIMAL(5, 2)")} AS weakest_pct,
        weakest_hours = max(weakest_hours) OVER (PARTITION BY line_id) AS is_bottleneck
    FROM machines
"""

MACHINE_PEER_RANK_SQL = f"""
    SELECT *, count(*) OVER peers AS peer_count,
        rank() OVER (peers ORDER BY avg_oee DESC) AS peer_rank,
        median(avg_oee::DECIMAL(6, 3)) OVER peers AS peer_median_oee
    FROM (
        SELECT {MACHINE}, {rounded_mean("oee_pct")} AS avg_oee
        FROM hourly_production_summary GROUP BY ALL)
    WINDOW peers AS (PARTITION BY machine_id)
"""

DEFECT_CONTROL_CHART_SQL = f"""
    SELECT {MACHINE_HOUR}, total_defect_units / total_produced_units AS defect_share, center_line,
        center_line + 3 * sqrt(greatest(center_line * (1 - center_line), 0) / total_produced_units)
            AS upper_limit
    FROM (
        SELECT *, sum(total_defect_units) OVER machine / sum(total_produced_units) OVER machine
            AS center_line
        FROM hourly_production_summary WHERE total_produced_units > 0
        WINDOW machine AS (PARTITION BY {MACHINE}))
    WHERE center_line > 0 AND center_line < 1 AND defect_share - upper_limit > 1e-9
"""
