"""Compare every named query that is expressible in SQL with its reference SQL run in DuckDB."""

import pytest

from linemetrics.plans import (
    alerts,
    alerts_sql,
    cycles,
    cycles_sql,
    downtime,
    downtime_sql,
    live,
    live_sql,
    oee,
    oee_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    oee.hourly_oee: oee_sql.HOURLY_OEE_SQL,
    oee.hourly_rollup: oee_sql.HOURLY_ROLLUP_SQL,
    oee.gated_hourly_oee: oee_sql.GATED_HOURLY_OEE_SQL,
    oee.deduplicated_hourly_oee: oee_sql.DEDUPLICATED_HOURLY_OEE_SQL,
    oee.oee_with_standards: oee_sql.OEE_WITH_STANDARDS_SQL,
    oee.daily_oee_local_time: oee_sql.DAILY_OEE_LOCAL_TIME_SQL,
    oee.oee_rollup: oee_sql.OEE_ROLLUP_SQL,
    oee.shift_oee: oee_sql.SHIFT_OEE_SQL,
    oee.oee_loss_breakdown: oee_sql.OEE_LOSS_BREAKDOWN_SQL,
    reports.line_defect_rate: reports_sql.LINE_DEFECT_RATE_SQL,
    reports.machine_totals: reports_sql.MACHINE_TOTALS_SQL,
    reports.downtime_loss: reports_sql.DOWNTIME_LOSS_SQL,
    reports.line_benchmark: reports_sql.LINE_BENCHMARK_SQL,
    reports.hourly_report: reports_sql.HOURLY_REPORT_SQL,
    reports.mart_listing: reports_sql.MART_LISTING_SQL,
    reports.oee_trend: reports_sql.OEE_TREND_SQL,
    reports.recent_runs: reports_sql.RECENT_RUNS_SQL,
    reports.run_health_daily: reports_sql.RUN_HEALTH_DAILY_SQL,
    reports.run_failure_streaks: reports_sql.RUN_FAILURE_STREAKS_SQL,
    live.enriched_events: live_sql.ENRICHED_EVENTS_SQL,
    live.high_water_mark: live_sql.HIGH_WATER_MARK_SQL,
    live.recent_events: live_sql.RECENT_EVENTS_SQL,
    live.event_page: live_sql.EVENT_PAGE_SQL,
    live.latest_per_machine: live_sql.LATEST_PER_MACHINE_SQL,
    live.machine_health: live_sql.MACHINE_HEALTH_SQL,
    live.dashboard_refresh: live_sql.MACHINE_HEALTH_SQL,
    alerts.classified_events: alerts_sql.CLASSIFIED_EVENTS_SQL,
    alerts.defect_streaks: alerts_sql.DEFECT_STREAKS_SQL,
    alerts.breakdown_alerts: alerts_sql.BREAKDOWN_ALERTS_SQL,
    alerts.quality_spikes: alerts_sql.QUALITY_SPIKES_SQL,
    alerts.defect_runs: alerts_sql.DEFECT_RUNS_SQL,
    alerts.alert_daily_summary: alerts_sql.ALERT_DAILY_SUMMARY_SQL,
    quality.quality_gate: quality_sql.REJECTED_EVENTS_SQL,
    quality.constraint_violations: quality_sql.CONSTRAINT_VIOLATIONS_SQL,
    quality.telemetry_quality_profile: quality_sql.TELEMETRY_QUALITY_PROFILE_SQL,
    quality.resent_events: quality_sql.RESENT_EVENTS_SQL,
    quality.late_event_profile: quality_sql.LATE_EVENT_PROFILE_SQL,
    quality.reporting_gaps: quality_sql.REPORTING_GAPS_SQL,
    quality.mart_reconciliation: quality_sql.MART_RECONCILIATION_SQL,
    quality.mart_load_violations: quality_sql.MART_LOAD_VIOLATIONS_SQL,
    downtime.downtime_pareto: downtime_sql.DOWNTIME_PARETO_SQL,
    downtime.downtime_episodes: downtime_sql.DOWNTIME_EPISODES_SQL,
    downtime.machine_reliability: downtime_sql.MACHINE_RELIABILITY_SQL,
    downtime.line_outages: downtime_sql.LINE_OUTAGES_SQL,
    downtime.breakdown_knock_on: downtime_sql.BREAKDOWN_KNOCK_ON_SQL,
    downtime.common_cause_groups: downtime_sql.COMMON_CAUSE_GROUPS_SQL,
    downtime.status_transitions: downtime_sql.STATUS_TRANSITIONS_SQL,
    downtime.fleet_state_by_hour: downtime_sql.FLEET_STATE_BY_HOUR_SQL,
    downtime.approx_frequent_stoppages: downtime_sql.FREQUENT_STOPPAGES_SQL,
    cycles.cycle_time_outliers: cycles_sql.CYCLE_TIME_OUTLIERS_SQL,
    cycles.tool_wear_curve: cycles_sql.TOOL_WEAR_CURVE_SQL,
    cycles.cycle_wear_regression: cycles_sql.CYCLE_WEAR_REGRESSION_SQL,
    streams.stream_feed_append: streams_sql.APPENDED_FEED_SQL,
    streams.stream_monitor: alerts_sql.CLASSIFIED_EVENTS_SQL,
    streams.stream_monitor_from_latest: streams_sql.ALERTS_FROM_LATEST_SQL,
    streams.stream_monitor_restart: streams_sql.FEED_ALERTS_SQL,
    streams.stream_breakdown_alerts: alerts_sql.BREAKDOWN_ALERTS_SQL,
    streams.stream_hourly_oee: oee_sql.HOURLY_OEE_SQL,
    streams.stream_sliding_defect_rate: streams_sql.SLIDING_DEFECT_RATE_SQL,
    streams.stream_machine_state: streams_sql.MACHINE_STATE_SQL,
    streams.stream_production_sessions: streams_sql.PRODUCTION_SESSIONS_SQL,
    streams.stream_silence_alerts: streams_sql.SILENCE_ALERTS_SQL,
    streams.stream_breakdown_recovery: streams_sql.BREAKDOWN_RECOVERIES_SQL,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL_BY_QUERY[query])
