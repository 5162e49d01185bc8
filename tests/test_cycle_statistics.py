"""Test drift detection, baselines and sketches against brute-force references and exact counts."""

from decimal import Decimal
from random import Random

import pytest

from linemetrics.operators import drift
from linemetrics.operators.cycle_times import cycle_time_baseline
from linemetrics.plans import cycles, downtime, streams
from linemetrics.plans.downtime_sql import EXACT_ACTIVE_MACHINES_SQL
from linemetrics.plans.shared_sql import VALID
from linemetrics.schemas import MACHINE_KEYS
from linemetrics.session import setting
from tests import brute_force
from tests.builders import event, make_df, values
from tests.compare import collect_dicts, fetch_sql_rows


def test_drift_alerts_match_brute_force(spark, data_dir):
    expected = brute_force.compute_drift_alerts(
        fetch_sql_rows(data_dir, "FROM machine_telemetry")
    )
    assert (
        values(streams.stream_cycle_drift(spark, data_dir), "event_id", "excess_sec")
        == expected
    )
    assert expected


def test_drift_is_exact_when_cumulative_sum_always_depends_on_initial_state(
    small_slices,
):
    steady_events = [event(n, cycle="20.01") for n in range(40)]
    other_events = [event(100 + n, machine=(f"L{n}", "M")) for n in range(200)]
    drift_params = {"tolerance": Decimal("1.0001"), "alert_after": Decimal("10.5")}
    drift_df = drift.track_drift(make_df(steady_events + other_events), **drift_params)
    expected = brute_force.compute_drift_alerts(steady_events, **drift_params)
    assert values(drift.drift_alerts(drift_df), "event_id", "excess_sec") == expected
    assert [event_id for event_id, _ in expected] == [15, 31]


@pytest.mark.parametrize(
    "times", [["20.01"], ["1", "14", "15", "17.5", "19.99", "140"]]
)
def test_machine_with_64_slices_is_processed_in_two_passes(
    spark, small_slices, monkeypatch, times
):
    rng, drift_pass_flags = Random(1), []
    events = [event(n, cycle=rng.choice(times)) for n in range(1280)]
    events_df = make_df(events)
    map_in_arrow = type(events_df).mapInArrow

    def map_in_arrow_spy(df, *args):
        drift_pass_flags.append("step" in df.columns)
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(events_df), "mapInArrow", map_in_arrow_spy)
    with setting(spark, "spark.sql.shuffle.partitions", 16):
        drift_df = drift.track_drift(events_df)
    assert (drift_df.where("is_last").count(), sum(drift_pass_flags)) == (64, 2)
    actual = values(drift.drift_alerts(drift_df), "event_id", "excess_sec")
    assert actual == brute_force.compute_drift_alerts(events)


def test_baselines_match_brute_force(spark, data_dir):
    running_sql = "FROM machine_telemetry WHERE status_code = 1 AND cycle_time_sec > 0"
    events_by_machine = brute_force.group_rows(
        fetch_sql_rows(data_dir, running_sql), *MACHINE_KEYS
    )
    baselines = {
        row[:2]: row[2:] for row in values(cycles.cycle_time_baseline(spark, data_dir))
    }
    assert baselines.keys() == events_by_machine.keys()
    for machine, events in events_by_machine.items():
        trimmed_stats = brute_force.compute_trimmed_stats(
            [float(event["cycle_time_sec"]) for event in events]
        )
        assert baselines[machine] == pytest.approx(
            (len(events), *trimmed_stats), rel=1e-9
        )


def test_stddev_is_zero_when_trimming_leaves_identical_cycle_times(spark):
    times = ["0.07"] * 30 + ["0.09", "5000"]
    baseline_df = cycle_time_baseline(
        make_df(event(n, cycle=time) for n, time in enumerate(times))
    )
    assert values(baseline_df.drop(*MACHINE_KEYS)) == [(32, 30, 0.07, 0.0, 2)]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = brute_force.group_rows(
        fetch_sql_rows(data_dir, f"FROM {VALID}"), *MACHINE_KEYS, "category"
    )
    estimates = {
        row[:3]: row[3:]
        for row in values(cycles.approx_cycle_quantiles(spark, data_dir))
    }
    assert estimates.keys() == groups.keys()
    for key, (count, *quantiles) in estimates.items():
        times = [event["cycle_time_sec"] for event in groups[key]]
        assert count == len(times) and quantiles == sorted(quantiles)
        for probability, estimate in zip([0.5, 0.9, 0.99], quantiles):
            assert estimate in times
            assert (
                sum(time < estimate for time in times)
                <= (probability + 0.002) * count + 1
            )
            assert (
                sum(time <= estimate for time in times)
                >= (probability - 0.002) * count - 1
            )


def test_machine_counts_are_within_tolerance_and_event_counts_are_exact(
    spark, data_dir
):
    estimates, exact_counts = (
        {(row["status_code"], row["event_date"]): row for row in rows}
        for rows in (
            collect_dicts(downtime.approx_active_machines(spark, data_dir)),
            fetch_sql_rows(data_dir, EXACT_ACTIVE_MACHINES_SQL),
        )
    )
    assert estimates.keys() == exact_counts.keys()
    for key, expected in exact_counts.items():
        assert estimates[key]["event_count"] == expected["event_count"]
        assert estimates[key]["approx_machines"] == pytest.approx(
            expected["machines"], rel=0.03
        )
