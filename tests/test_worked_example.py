"""Tests against hand-calculated results for the 18 example events, including row order."""

from datetime import date, time
from decimal import Decimal

import pytest

from linemetrics.operators import alerts, live, reports, run_log
from linemetrics.operators.events import apply_quality_gate
from linemetrics.operators.oee import hourly_oee
from linemetrics.operators.rollups import shift_oee
from linemetrics.schemas import (
    MACHINE_KEYS,
    PERCENT_COLUMNS,
    RUN_LOG_SCHEMA,
    STATUS_SCHEMA,
    TOTAL_COLUMNS,
)
from tests.builders import (
    STATUS_ROWS,
    parse_decimals,
    make_enriched_df,
    event,
    make_example_events,
    make_df,
    collect_tuples,
    values,
)

pytestmark = pytest.mark.usefixtures("spark")


def ids(df):
    return [event_id for (event_id,) in collect_tuples(df, "event_id")]


def test_hourly_oee():
    hourly_df = hourly_oee(make_enriched_df(make_example_events())).orderBy(
        "hour_bucket", *MACHINE_KEYS
    )
    assert collect_tuples(hourly_df, *TOTAL_COLUMNS, *PERCENT_COLUMNS) == [
        parse_decimals("8  7   5  12  150 20 15  0   88.24  96     58.33  49.41"),
        parse_decimals("1  0   0   0    0 45  0  0    0    100      0      0"),
        parse_decimals("4  4   1   2   31 16  0  0   65.96  77.42 200    102.13"),
        parse_decimals("1 23 137 160 2000  0  0  0  100     80     14.38  11.50"),
        parse_decimals("1  0   0   0    0  0  0 18    0    100      0      0"),
        parse_decimals("1  0   0   0    0  0 30  0    0    100      0      0"),
        parse_decimals("1  2   1   3   10  0  0  0  100    100     66.67  66.67"),
    ]


def test_custom_ideal_cycle_times_change_performance():
    hourly_df = hourly_oee(
        make_enriched_df([event(1, cycle="30", good=2)]), {"CNC_A": Decimal("7.5")}
    )
    assert collect_tuples(hourly_df, *PERCENT_COLUMNS) == [
        parse_decimals("100 50 100 50")
    ]


def test_hourly_report_is_sorted_by_hour_descending():
    hourly_df = hourly_oee(make_enriched_df(make_example_events()))
    assert collect_tuples(reports.hourly_report(hourly_df), "hour", *MACHINE_KEYS)[
        :3
    ] == [
        ("2024-01-01 09:00", "LINE_01", "CNC_A"),
        ("2024-01-01 08:00", "LINE_01", "CNC_A"),
        ("2024-01-01 08:00", "LINE_01", "CNC_B"),
    ]
    for view in (reports.summary_listing, reports.oee_trend):
        assert [
            hour.hour for (hour,) in collect_tuples(view(hourly_df), "hour_bucket")
        ] == [9] + [8] * 6


def test_shift_oee_groups_hours_by_custom_shifts():
    hourly_df = hourly_oee(make_enriched_df(make_example_events()[:10]))
    shifts_df = shift_oee(hourly_df, {"night": time(20, 30), "day": time(8, 30)})
    assert values(shifts_df, "shift_date", "shift_name", "machine_hours") == [
        (date(2023, 12, 31), "night", 2),
        (date(2024, 1, 1), "day", 1),
    ]


def test_line_defect_rate_counts_events_without_a_status():
    assert values(reports.line_defect_rate(make_df(make_example_events()))) == [
        ("LINE_01", 10, 9, 6, Decimal("40.00")),
        ("LINE_02", 7, 28, 139, Decimal("84.76")),
        ("LINE_03", 1, 0, 0, None),
    ]


def test_downtime_loss_is_sorted_by_lost_time_descending():
    losses_df = reports.downtime_loss(make_enriched_df(make_example_events()))
    assert collect_tuples(losses_df, "status_name", "total_lost_time_seconds") == [
        ("Sensor Fault", 45),
        ("Tool Change", 30),
        ("Mechanical Jam", 20),
        ("No Material", 18),
        ("Mechanical Jam", 16),
        ("Tool Change", 15),
    ]


def test_line_benchmark_is_sorted_by_oee_descending():
    assert collect_tuples(
        reports.line_benchmark(hourly_oee(make_enriched_df(make_example_events())))
    ) == [
        ("LINE_01", *parse_decimals("15 62.75 98.67 41.67 38.69")),
        ("LINE_02", *parse_decimals("162 55.32 85.81 71.46 37.88")),
        ("LINE_03", *parse_decimals("0 0 100 0 0")),
    ]


def test_health_cards_show_latest_event_by_arrival_order():
    latest_df = live.latest_per_machine(
        make_df(make_example_events()), make_df(STATUS_ROWS, STATUS_SCHEMA)
    )
    assert values(
        live.health_cards(latest_df), "label", "status_color", "delta", "cycle_text"
    ) == [
        ("LINE_01 | CNC_A", "orange", "-1 Defect", "10.0s"),
        ("LINE_01 | CNC_B", "red", "+0 Good", "45.0s"),
        ("LINE_02 | CNC_A", "green", "+0 Good", "-5.0s"),
        ("LINE_02 | PRESS_X", "orange", "-137 Defect", "2000.0s"),
        ("LINE_02 | ROBOT_ARM", "green", "+0 Good", "18.0s"),
        ("LINE_03 | CNC_B", "green", "+0 Good", "30.0s"),
    ]


def test_recent_events_and_pages_exclude_events_without_a_status():
    events_df = make_enriched_df(make_example_events())
    assert ids(live.recent_events(events_df)) == [18, 16, 15, 14, 13, 12, 11, 10, 9, 8]
    assert ids(live.event_page(events_df, cursor=14, size=3)) == [15, 16, 18]


def test_high_water_mark_of_an_empty_table_is_zero():
    assert collect_tuples(live.high_water_mark(make_df(make_example_events()))) == [
        (18,)
    ]
    assert collect_tuples(live.high_water_mark(make_df([]))) == [(0,)]


def test_recent_runs_are_sorted_by_log_id_descending():
    runs_df = make_df(({"log_id": log_id} for log_id in (4, 9, 2, 7)), RUN_LOG_SCHEMA)
    assert collect_tuples(run_log.recent_runs(runs_df, 3), "log_id") == [
        (9,),
        (7,),
        (4,),
    ]


def test_quality_gate_splits_events_without_loss_or_overlap():
    valid_df, rejected_df = apply_quality_gate(
        make_df([*make_example_events(), event(19, cycle=None)])
    )
    assert sorted(ids(rejected_df)) == [5, 16, 19]
    assert sorted(ids(valid_df) + ids(rejected_df)) == list(range(1, 20))


def test_breakdowns_and_invalid_readings_do_not_reset_streaks():
    classified_df = alerts.classify(
        alerts.with_streaks(make_enriched_df(make_example_events()))
    )
    assert collect_tuples(
        classified_df.orderBy("event_id"), "alert_type", "streak", "message"
    )[:9] == [
        ("HEALTHY", 0, "Output: 2 units (30.00s)"),
        ("DEFECT_DETECTED", 1, "Defect Units: 1 | Good Units: 1"),
        ("CRITICAL_BREAKDOWN", 1, "Mechanical Jam (Status: 3) | Loss Time: 20.00s"),
        ("QUALITY_SPIKE", 2, "2 CONSECUTIVE DEFECT EVENTS! (Latest: 1 defect units)"),
        ("DATA_QUALITY_ERROR", 2, "Invalid cycle time (0.00s) at Event ID: 5"),
        ("QUALITY_SPIKE", 3, "3 CONSECUTIVE DEFECT EVENTS! (Latest: 2 defect units)"),
        ("HEALTHY", 0, "Output: 0 units (15.00s)"),
        ("DEFECT_DETECTED", 1, "Defect Units: 1 | Good Units: 1"),
        ("QUALITY_SPIKE", 2, "2 CONSECUTIVE DEFECT EVENTS! (Latest: 1 defect units)"),
    ]


def test_higher_threshold_yields_fewer_quality_spikes():
    events_df = make_enriched_df(make_example_events())
    assert ids(alerts.quality_spikes(events_df, threshold=3)) == [6]
    runs_df = alerts.defect_runs(events_df)
    assert values(
        runs_df, "first_event_id", "last_event_id", "defect_units", "reset_event_id"
    ) == [
        (2, 6, 4, 7),
        (8, 9, 2, None),
    ]
