"""Check that scans over keys split into slices match a sequential loop over each key."""

from random import Random

import pytest
from pyspark.sql import functions as F

from linemetrics.operators.keys import with_increasing_ids, with_unique_ids
from linemetrics.operators.scans import (
    RunningMax,
    LastNonNull,
    RunningMin,
    Lag,
    RunningSum,
    RunningSumWithReset,
)
from linemetrics.operators.sequences import KEY_NUMBER, SLICE_KEYS, Sequences
from linemetrics.schemas import LONG, TEXT, build_schema
from linemetrics.session import setting
from tests.brute_force import group_rows
from tests.builders import make_df, values

ROW_SCHEMA = build_schema(key=TEXT, time=LONG, id=LONG, amount=LONG, rare=LONG)


def generate_rows(count):
    rng = Random(count)
    return [
        {
            "key": rng.choice(["hot"] * 5 + [None] * 3 + [f"cold {rng.randrange(9)}"]),
            "time": rng.choice([5, 5, rng.randrange(10)]),
            "id": row_id,
            "amount": rng.randrange(-5, 50),
            "rare": rng.choice([None] * 15 + [rng.randrange(100)]),
        }
        for row_id in range(count)
    ]


def build_all_scans():
    return {
        "total": RunningSum("amount"),
        "since": RunningSumWithReset("amount", restart=F.col("rare") > 20),
        "highest": RunningMax("rare", before=True),
        "lowest": RunningMin("rare"),
        "latest": LastNonNull("rare"),
        "latest_before": LastNonNull("rare", before=True),
        "previous": Lag("rare"),
        "fifth_previous": Lag("amount", 5),
    }


def compute_reference_scans(sequence):
    sum_since_reset = 0
    for index, row in enumerate(sequence):
        sum_since_reset = row["amount"] + (
            0 if (row["rare"] or 0) > 20 else sum_since_reset
        )
        prior_values = [
            prior_row["rare"]
            for prior_row in sequence[:index]
            if prior_row["rare"] is not None
        ]
        inclusive_values = (
            prior_values if row["rare"] is None else [*prior_values, row["rare"]]
        )
        yield (
            row["id"],
            sum(prior_row["amount"] for prior_row in sequence[: index + 1]),
            sum_since_reset,
            max(prior_values, default=None),
            min(inclusive_values, default=None),
            inclusive_values[-1] if inclusive_values else None,
            prior_values[-1] if prior_values else None,
            sequence[index - 1]["rare"] if index >= 1 else None,
            sequence[index - 5]["amount"] if index >= 5 else None,
        )


@pytest.mark.parametrize("count", [0, 1, 40, 600])
@pytest.mark.parametrize("direction", [1, -1], ids=["forward", "backward"])
def test_scans_match_reference_regardless_of_slice_boundaries(
    small_slices, count, direction
):
    rows = generate_rows(count)
    scans = build_all_scans()
    groups = group_rows(rows, "key", order=("time", "id")).values()
    expected = sorted(
        result
        for sequence in groups
        for result in compute_reference_scans(sequence[::direction])
    )
    for build_sequences in (Sequences.of, Sequences.uncut):
        sequences = build_sequences(make_df(rows, ROW_SCHEMA), ["key"], ["time", "id"])
        ordered_sequences = sequences if direction == 1 else sequences.reversed()
        assert values(ordered_sequences.scan(**scans).rows, "id", *scans) == expected


def test_only_skewed_key_is_split_even_with_identical_timestamps(spark):
    df = spark.range(1_500_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 999) key", "0 time"
    )
    sequences = Sequences.of(df, ["key"], ["time", "id"])
    slice_counts = sequences.rows.groupBy("key", *SLICE_KEYS).count().collect()
    assert max(row["count"] for row in slice_counts) < 150_000
    assert {row["key"] for row in slice_counts if row[KEY_NUMBER] is not None} == {-1}


def test_evenly_distributed_keys_are_not_split(spark):
    df = spark.range(1_500_000).selectExpr("id", "id % 999 AS key")
    assert not Sequences.of(df, ["key"], ["id"]).is_cut


def test_chained_scans_scale_to_thousands_of_slices(spark, small_slices):
    with setting(spark, "spark.sql.shuffle.partitions", 1500):
        sequences = Sequences.of(
            spark.range(12_000).withColumn("key", F.lit(1)), ["key"], ["id"]
        )
    scanned_df = (
        sequences.scan(place=RunningSum(F.lit(1))).scan(before=Lag("place")).rows
    )
    assert scanned_df.select(*SLICE_KEYS).distinct().count() == 6000
    assert values(scanned_df, "id", "before") == [(n, n or None) for n in range(12_000)]


@pytest.mark.parametrize("last", [7, 3002, 2**62])
def test_increasing_ids_are_consecutive_despite_sort_key_gaps(spark, last):
    numbered_df = with_increasing_ids(
        make_df(({"id": n} for n in (last, -2, 3)), ROW_SCHEMA), "new", "id", 50
    )
    assert values(numbered_df, "new", "id") == [(51, -2), (52, 3), (53, last)]


def test_increasing_ids_are_consecutive_across_slices(small_slices):
    sort_keys = sorted(Random(1).sample(range(-(2**61), 2**61), 300))
    df = make_df(({"id": value} for value in reversed(sort_keys)), ROW_SCHEMA)
    numbered_df = with_increasing_ids(df, "new_id", "id", after=2**40)
    assert values(numbered_df, "new_id", "id") == list(
        enumerate(sort_keys, start=2**40 + 1)
    )


def test_unique_ids_exceed_existing_ids_with_few_gaps(spark):
    ids = [
        n
        for (n,) in values(
            with_unique_ids(spark.range(20_000), "n", ["id"], after=70), "n"
        )
    ]
    assert len(set(ids)) == 20_000
    assert 70 < min(ids) and max(ids) < 25_000
