"""Test common-cause groups against an all-pairs reference, with and without plant-wide outages."""

from decimal import Decimal
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from linemetrics.operators import common_cause
from linemetrics.operators.common_cause import common_cause_groups
from linemetrics.operators.components import connected_components
from linemetrics.sources import files
from tests.builders import JAM, make_enriched_df, event, values

pytestmark = pytest.mark.usefixtures("spark")


def make_breakdowns_df(seconds_by_machine):
    breakdowns = (
        (machine, second)
        for machine, seconds in seconds_by_machine.items()
        for second in seconds
    )
    return make_enriched_df(
        event(n, (second + 0.5) / 60, status=JAM, machine=machine)
        for n, (machine, second) in enumerate(breakdowns)
    )


def cluster_brute_force(seconds_by_machine, min_shared, min_share):
    adjacency = {machine: set() for machine in seconds_by_machine}
    for (a, seconds_a), (b, seconds_b) in permutations(seconds_by_machine.items(), 2):
        if len(seconds_a & seconds_b) >= max(
            min_shared, min_share * len(seconds_a), min_share * len(seconds_b)
        ):
            adjacency[a].add(b)
    rows = []
    for machine, neighbors in adjacency.items():
        component = set(neighbors)
        while (
            expanded := component.union(*(adjacency[member] for member in component))
        ) != component:
            component = expanded
        if neighbors:
            rows.append((*machine, *min(component), len(component), len(neighbors)))
    return sorted(rows)


def generate_breakdown_times():
    rng = Random(3)
    shared_outages = [set(rng.sample(range(200), 6)) for _ in range(9)]
    seconds_by_machine = {}
    for n in range(70):
        seconds = set(rng.sample(range(200), rng.choice([0, 0, 2, 25]))) | {900, 901}
        for outage_seconds in rng.sample(
            shared_outages, rng.choice([0, 1, 1, 1, 1, 2])
        ):
            seconds |= set(rng.sample(sorted(outage_seconds), rng.choice([2, 6, 6])))
        seconds_by_machine[f"L{n % 12}", rng.choice("aZ旋🔧") + str(n)] = seconds
    return seconds_by_machine


@pytest.mark.parametrize("max_quiet_crowd", [0, 7, 1000])
def test_groups_are_independent_of_hot_key_threshold(max_quiet_crowd):
    seconds_by_machine = generate_breakdown_times()
    limits = (5, Decimal("0.25"))
    expected = cluster_brute_force(seconds_by_machine, *limits)
    assert (
        values(
            common_cause_groups(
                make_breakdowns_df(seconds_by_machine), *limits, max_quiet_crowd
            )
        )
        == expected
    )
    assert len({row[2:4] for row in expected}) > 1


@pytest.mark.parametrize("limits", [(1, "0"), (2, "0.1"), (3, "0.15"), (5, "0.01")])
def test_finds_overlaps_at_threshold_when_every_second_is_a_hot_key(limits):
    rng = Random(11)
    limits = (limits[0], Decimal(limits[1]))
    seconds_by_machine = {
        ("L", str(n)): set(rng.sample(range(600), rng.choice([1, 5, 20, 60, 70])))
        for n in range(150)
    }
    expected = cluster_brute_force(seconds_by_machine, *limits)
    assert (
        values(common_cause_groups(make_breakdowns_df(seconds_by_machine), *limits, 0))
        == expected
    )
    assert expected


def test_plant_wide_outages_are_counted_without_pairwise_join():
    machines = [(f"L{n:05}", "M") for n in range(20_000)]
    seconds_by_machine = {
        machine: {1, 2, 3, 4, 5, 10 + n // 2} for n, machine in enumerate(machines)
    }
    groups_df = common_cause_groups(make_breakdowns_df(seconds_by_machine))
    assert values(groups_df) == [
        (*machine, "L00000", "M", 20_000, 19_999) for machine in machines
    ]


def make_outages_df(spark, seconds_by_line):
    """Build a breakdown event for every second in each line's range, with one machine per line."""
    ranges = [
        (line, seconds.start, seconds.stop - 1)
        for line, seconds in seconds_by_line.items()
    ]
    return spark.createDataFrame(
        ranges, "line_id string, first int, last int"
    ).selectExpr(
        "line_id",
        "'M' AS machine_id",
        "'Unplanned Downtime' AS category",
        "explode(transform(sequence(first, last), n -> timestamp_seconds(n))) AS event_time",
    )


@pytest.fixture
def signature_tasks(monkeypatch):
    """Record the number of signatures generated by each task."""
    partition_sizes = []

    def record_partition_sizes(df, purpose):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return files.written_out(df, purpose)

    monkeypatch.setattr(common_cause, "written_out", record_partition_sizes)
    return partition_sizes


def test_skips_signatures_for_machine_with_too_many_breakdowns_to_match(
    spark, signature_tasks
):
    seconds_by_line = {"hot": range(100_000), "a": range(10), "b": range(3, 12)}
    groups_df = common_cause_groups(
        make_outages_df(spark, seconds_by_line), max_quiet_crowd=0
    )
    assert values(groups_df, "line_id", "group_size") == [("a", 2), ("b", 2)]
    assert sum(signature_tasks) < 50


def test_signatures_of_skewed_machines_are_distributed_across_tasks(
    spark, small_slices, signature_tasks
):
    seconds_by_line = {"hot": range(10_000), "twin": range(12_000)}
    groups_df = common_cause_groups(
        make_outages_df(spark, seconds_by_line),
        min_share=Decimal("0.1"),
        max_quiet_crowd=0,
    )
    assert values(groups_df, "line_id", "links") == [("hot", 1), ("twin", 1)]
    assert max(signature_tasks) < sum(signature_tasks) / 3


def test_finds_shared_seconds_across_distant_blocks():
    shared_seconds = {0, 900}
    disjoint_seconds = {
        ("a", "M"): set(range(1, 600)),
        ("b", "M"): set(range(600, 900)),
    }
    seconds_by_machine = {
        machine: seconds | shared_seconds
        for machine, seconds in disjoint_seconds.items()
    }
    seconds_by_machine |= {
        ("c", line): seconds for (line, _), seconds in disjoint_seconds.items()
    }
    groups_df = common_cause_groups(
        make_breakdowns_df(seconds_by_machine), 2, Decimal(0), max_quiet_crowd=0
    )
    assert values(groups_df) == cluster_brute_force(seconds_by_machine, 2, 0)


def test_each_long_chain_forms_one_connected_component(spark):
    edges_df = (
        spark.range(60_000)
        .where("id != 299")
        .selectExpr("id AS node", "id + 1 AS other")
    )
    nodes_by_component = {}
    for node, component in values(connected_components(edges_df), "node", "component"):
        nodes_by_component.setdefault(component, []).append(node)
    assert list(nodes_by_component.values()) == [
        list(range(300)),
        list(range(300, 60_001)),
    ]
