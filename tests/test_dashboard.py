"""Test publishing and refreshing dashboard panels."""

from pyspark.sql import functions as F

from linemetrics.jobs.ingest import append_events
from linemetrics.jobs.publish import LiveDashboard, refresh_dashboard
from linemetrics.jobs.summary import load_summary
from linemetrics.operators.reports import oee_trend
from tests.builders import (
    RUNNING,
    event,
    make_example_events,
    make_daily_fleet_events,
    make_df,
    collect_tuples,
    values,
)
from tests.failures import crash_before_publishing


def assert_matches_full_refresh(store, panels, expected_names):
    assert set(panels) == expected_names
    expected_panels = refresh_dashboard(store)
    for name in expected_names:
        assert values(panels[name]) == values(expected_panels[name])


def test_panels_are_sorted_newest_first(store):
    append_events(store, make_df(make_example_events()))
    load_summary(store)
    panels = refresh_dashboard(store)
    assert collect_tuples(panels["recent_events"], "event_id")[:3] == [
        (18,),
        (16,),
        (15,),
    ]
    assert [
        hour.hour for (hour,) in collect_tuples(panels["oee_trend"], "hour_bucket")
    ] == [9] + [8] * 6


def test_incremental_refresh_updates_only_stale_panels_and_matches_full_refresh(store):
    events = make_example_events()
    event_panels = {"machine_cards", "recent_events"}
    dashboard = LiveDashboard(store)
    append_events(store, make_df(events[2:15]))
    assert len(dashboard.refresh()) == 3
    assert dashboard.refresh() == {}

    append_events(store, make_df(events[:2] + events[15:]))
    with crash_before_publishing("machine_cards"):
        dashboard.refresh()
    assert_matches_full_refresh(store, dashboard.refresh(), event_panels)

    load_summary(store)
    assert_matches_full_refresh(store, dashboard.refresh(), {"oee_trend"})

    store.statuses.replace(store.statuses.read().where(F.col("status_code") != RUNNING))
    assert_matches_full_refresh(store, dashboard.refresh(), event_panels)


def test_trend_refresh_rewrites_only_changed_partitions(store):
    load_summary(store, make_df(make_daily_fleet_events()))
    original_files = set(refresh_dashboard(store)["oee_trend"].inputFiles())
    load_summary(store, make_df([event(99, defect=3, machine=("LINE_0", "M"))]))
    trend_df = refresh_dashboard(store)["oee_trend"]
    assert len(original_files - set(trend_df.inputFiles())) == 1
    assert collect_tuples(trend_df) == collect_tuples(oee_trend(store.summary.read()))

    store.summary.replace(store.summary.read().where("total_defect_units > 0"))
    assert refresh_dashboard(store)["oee_trend"].count() == 1
