"""Check physical plans for performance problems that run times on small data would not reveal."""

import re
from datetime import date

import pytest

from linemetrics.jobs.ingest import append_events
from linemetrics.operators import keys
from linemetrics.plans import alerts, downtime, live, oee, quality, reports
from linemetrics.plans.catalog import named_queries
from linemetrics.session import setting
from linemetrics.sources.lookups import broadcast_if_small
from tests.builders import event, make_df, values

SQL_ONLY_MODULES = {
    module.__name__ for module in (oee, reports, alerts, quality, downtime)
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def no_automatic_broadcasts(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


def test_hourly_oee_shuffles_once_after_partial_aggregate(spark, sample_dir, plan_of):
    plan = plan_of(oee.hourly_oee(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan and "partial_sum" in plan and "Sort" not in plan


def test_latest_per_machine_avoids_sort(spark, sample_dir, plan_of):
    assert "Sort" not in plan_of(live.latest_per_machine(spark, sample_dir))


def test_chained_scans_and_aggregate_share_one_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(downtime.downtime_episodes(spark, sample_dir))
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 1)


def test_event_page_pushes_down_cursor_filter_and_uses_top_k_sort(
    spark, sample_dir, plan_of
):
    plan = plan_of(live.event_page(spark, sample_dir))
    assert "GreaterThan(event_id" in plan and "TakeOrderedAndProject" in plan


def test_file_scan_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(reports.line_defect_rate(spark, sample_dir))
    assert "ReadSchema: struct<line_id:string,good_units:int,defect_units:int>" in plan


def test_date_filter_prunes_partitions(store, plan_of):
    append_events(store, make_df([event(1), event(2, 5000)]))
    plan = plan_of(store.events.read([date(2024, 1, 1)]))
    assert re.search(r"PartitionFilters: \[.*2024-01-01", plan)


def test_analytic_queries_avoid_cross_joins_python_udfs_and_global_windows(
    spark, sample_dir, plan_of
):
    for name, query in named_queries().items():
        if query.__module__ in SQL_ONLY_MODULES:
            plan = plan_of(query(spark, sample_dir))
            assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan), name
            assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan), name


def test_lookup_is_broadcast_only_within_size_limit(
    store, no_automatic_broadcasts, plan_of
):
    events_df = make_df([event(1)])
    statuses_df = store.statuses.read()
    assert "Broadcast" in plan_of(
        events_df.join(broadcast_if_small(statuses_df), "status_code")
    )
    assert "Broadcast" not in plan_of(
        events_df.join(broadcast_if_small(statuses_df, max_bytes=9), "status_code")
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_batch_keys_are_broadcast_only_within_row_limit(
    no_automatic_broadcasts, plan_of, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_ROWS", limit)
    new_df = keys.exclude_stored(
        make_df(map(event, [2, 3, 4])), make_df(map(event, [1, 3, 5])), "event_id"
    )
    assert ("Broadcast" in plan_of(new_df)) == is_broadcast
    assert values(new_df, "event_id") == [(2,), (4,)]
