"""Test the tables that the quality gate writes to the store."""

import pytest

from linemetrics.plans.oee import gated_hourly_oee
from linemetrics.plans.quality import quality_gate
from tests.builders import STATUS_ROWS, make_example_events, values, write_tables


@pytest.fixture
def inputs(tmp_path):
    tables = {
        "machine_telemetry": make_example_events(),
        "downtime_reasons": STATUS_ROWS,
    }
    return write_tables(tmp_path / "inputs", **tables)


def read_stored_ids(store, table_name):
    return [
        event_id
        for (event_id,) in values(
            store.spark.read.parquet((store.root / table_name).path), "event_id"
        )
    ]


def test_quality_gate_splits_events_with_known_status_into_valid_and_rejected(
    spark, inputs, store
):
    quality_gate(spark, inputs, store)
    assert read_stored_ids(store, "rejected_events") == [5, 16]
    assert read_stored_ids(store, "valid_events") == [1, 2, 3, 4, *range(6, 16), 18]


def test_gated_oee_excludes_and_quarantines_rejected_events(spark, inputs, store):
    hourly_oee_df = gated_hourly_oee(spark, inputs, store)
    assert read_stored_ids(store, "rejected_events") == [5, 16]
    assert sum(cycles for (cycles,) in values(hourly_oee_df, "total_cycles")) == 15
