"""DuckDB reference SQL for the downtime and state queries, with exact values in place of estimates."""

from linemetrics.plans.shared_sql import (
    BY_TIME,
    ENRICHED,
    IS_BREAKDOWN,
    MACHINE,
    UTC_HOUR,
    UTC_TIME,
    VALID,
    rounded_quotient,
    sum_seconds_where,
)

DOWNTIME_PARETO_SQL = f"""
    WITH reasons AS (
        SELECT line_id, status_code, status_name, sum(cycle_time_sec) AS lost
        FROM {VALID} WHERE status_code <> 1 GROUP BY ALL),
    ranked AS (
        SELECT *, (row_number() OVER worst_first)::INT AS loss_rank,
            sum(lost) OVER worst_first AS so_far, sum(lost) OVER (PARTITION BY line_id) AS whole
        FROM reasons WINDOW worst_first AS (PARTITION BY line_id ORDER BY lost DESC, status_code))
    SELECT line_id, status_code, status_name, lost::DECIMAL(16, 2) AS lost_sec, loss_rank,
        {rounded_quotient("100 * lost", "whole", "DECIMAL(5, 2)")} AS share_pct,
        {rounded_quotient("100 * so_far", "whole", "DECIMAL(5, 2)")} AS cumulative_pct
    FROM ranked
"""

DOWNTIME_EPISODES_SQL = f"""
    WITH placed AS (
        SELECT *, row_number() OVER ({BY_TIME}) AS place,
            row_number() OVER (PARTITION BY {MACHINE}, status_code ORDER BY event_time, event_id)
                AS place_in_status
        FROM {VALID})
    SELECT {MACHINE}, arg_min(event_id, place) AS first_event_id,
        arg_max(event_id, place) AS last_event_id, status_code, category,
        min(event_time) AS started_at, count(*) AS event_count,
        sum(cycle_time_sec)::DECIMAL(16, 2) AS lost_sec
    FROM placed WHERE status_code <> 1
    GROUP BY {MACHINE}, status_code, category, place - place_in_status
"""

MACHINE_RELIABILITY_SQL = f"""
    WITH events AS (
        SELECT *, lead({IS_BREAKDOWN}, 1, false) OVER ({BY_TIME}) AS stays_down FROM {VALID}),
    machines AS (
        SELECT {MACHINE}, count(*) FILTER ({IS_BREAKDOWN} AND NOT stays_down) AS failures,
            {sum_seconds_where("status_code = 1")} AS operating_sec,
            {sum_seconds_where(IS_BREAKDOWN)} AS repair_sec
        FROM events GROUP BY ALL)
    SELECT *, {rounded_quotient("operating_sec", "failures", "DECIMAL(16, 2)")} AS mtbf_sec,
        {rounded_quotient("repair_sec", "failures", "DECIMAL(16, 2)")} AS mttr_sec
    FROM machines
"""

LINE_OUTAGES_SQL = f"""
    WITH breakdowns AS (
        SELECT *, event_time + to_microseconds((cycle_time_sec * 1000000)::BIGINT) AS end_time
        FROM {VALID} WHERE {IS_BREAKDOWN}),
    gaps AS (
        SELECT *, event_time - INTERVAL 1 SECOND > max(end_time) OVER (
            PARTITION BY line_id ORDER BY event_time, event_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS follows_gap
        FROM breakdowns),
    outages AS (
        SELECT *, count(*) FILTER (follows_gap)
            OVER (PARTITION BY line_id ORDER BY event_time, event_id) AS outage
        FROM gaps)
    SELECT line_id, min(event_time) AS started_at, max(end_time) AS ended_at,
        count(*) AS event_count, count(DISTINCT machine_id) AS machine_count
    FROM outages GROUP BY line_id, outage
"""

BREAKDOWN_KNOCK_ON_SQL = f"""
    WITH pairs AS (
        SELECT line_id, broken.machine_id AS broken_machine_id, idle.machine_id AS idle_machine_id,
            broken.event_id AS breakdown_id, idle.event_id AS idle_id, idle.cycle_time_sec,
            row_number() OVER (PARTITION BY broken.machine_id, idle.event_id) = 1 AS is_first
        FROM {VALID} broken JOIN {VALID} idle USING (line_id)
        WHERE broken.category = 'Unplanned Downtime' AND idle.category = 'Idle'
            AND broken.machine_id <> idle.machine_id
            AND epoch_us(idle.event_time) - epoch_us(broken.event_time) BETWEEN 1 AND 120000000)
    SELECT line_id, broken_machine_id, idle_machine_id,
        count(DISTINCT breakdown_id) AS breakdown_events, count(DISTINCT idle_id) AS idle_events,
        {sum_seconds_where("is_first")} AS idle_sec
    FROM pairs GROUP BY ALL
"""

COMMON_CAUSE_GROUPS_SQL = f"""
    WITH RECURSIVE marks AS (
        SELECT *, count(*) OVER (PARTITION BY machine) AS own
        FROM (
            SELECT DISTINCT struct_pack({MACHINE}) AS machine,
                date_trunc('second', {UTC_TIME}) AS moment
            FROM {ENRICHED} WHERE {IS_BREAKDOWN})),
    links AS (
        SELECT a.machine, b.machine AS partner FROM marks a JOIN marks b USING (moment)
        WHERE a.machine <> b.machine GROUP BY a.machine, b.machine, a.own, b.own
        HAVING count(*) >= 5 AND 100 * count(*) >= greatest(a.own, b.own)),
    reach (machine, reached) AS (
        SELECT machine, machine FROM links
        UNION
        SELECT reach.machine, partner FROM reach JOIN links ON reached = links.machine),
    members AS (
        SELECT machine, min(reached) AS smallest, count(*) AS group_size FROM reach GROUP BY ALL)
    SELECT machine.line_id AS line_id, machine.machine_id AS machine_id,
        smallest.line_id AS group_line_id, smallest.machine_id AS group_machine_id, group_size,
        count(*) AS links
    FROM members JOIN links USING (machine) GROUP BY ALL
"""

STATUS_TRANSITIONS_SQL = f"""
    WITH steps AS (
        SELECT machine_id, status_code AS from_status,
            lead(status_code) OVER ({BY_TIME}) AS to_status
        FROM {ENRICHED})
    SELECT machine_id, from_status, to_status, count(*) AS transitions,
        count(*) / sum(count(*)) OVER (PARTITION BY machine_id, from_status) AS probability
    FROM steps WHERE to_status IS NOT NULL GROUP BY machine_id, from_status, to_status
"""

FLEET_STATE_BY_HOUR_SQL = f"""
    WITH spans AS (
        SELECT line_id, category, {UTC_TIME} AS since, {UTC_HOUR} AS own_hour,
            least(lead({UTC_TIME}) OVER ({BY_TIME}), {UTC_TIME} + INTERVAL 24 HOURS) AS until
        FROM {ENRICHED}),
    snapshots AS (
        SELECT *, unnest(range(own_hour, until, INTERVAL 1 HOUR)) AS snapshot_time FROM spans)
    SELECT snapshot_time, line_id, category, count(*) AS machine_count
    FROM snapshots WHERE snapshot_time >= since GROUP BY ALL
"""

EXACT_ACTIVE_MACHINES_SQL = f"""
    SELECT status_code, {UTC_TIME}::DATE AS event_date, count(*) AS event_count,
        count(DISTINCT ({MACHINE})) AS machines
    FROM {ENRICHED} GROUP BY status_code, ROLLUP (event_date)
"""

FREQUENT_STOPPAGES_SQL = f"""
    SELECT {MACHINE}, status_code, count(*) AS approx_count
    FROM {ENRICHED} WHERE status_code <> 1 GROUP BY {MACHINE}, status_code
    QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
"""
