"""End-to-end CLI tests, from bootstrapping an empty store to generating reports."""

import json

import pytest

from linemetrics.cli import main
from linemetrics.jobs.ingest import append_events
from linemetrics.jobs.monitor import AlertMonitor
from linemetrics.sources.jdbc import get_jdbc_url
from linemetrics.sources.store import Store
from linemetrics.sources.tables import VersionedTable
from tests.builders import (
    START_TIME,
    STATUS_ROWS,
    event,
    make_example_events,
    make_df,
    values,
    write_tables,
)
from tests.failures import crash_before_publishing

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def inputs(tmp_path):
    payload = json.dumps(
        {"line_id": "LINE_09", "machine_id": "SAW", "cycle_time_sec": 4}
    )
    return write_tables(
        tmp_path / "inputs",
        machine_telemetry=make_example_events(),
        downtime_reasons=STATUS_ROWS,
        telemetry_staging=[event(50, defect=None, row_id=1)],
        telemetry_inbox=[
            {"message_id": 1, "received_at": START_TIME, "payload": payload}
        ],
    )


def test_list_prints_each_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert lines[0].startswith("hourly_oee ")
    assert all(line.endswith(".") for line in lines)


def test_query_writes_full_result(spark, inputs, tmp_path):
    output_dir = str(tmp_path / "result")
    assert main(["query", "hourly_oee", "--data", inputs, "--output", output_dir]) == 0
    assert spark.read.parquet(output_dir).count() == 7


def test_jobs_share_store_and_rejected_load_exits_nonzero(spark, inputs, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    commands = [
        ["bootstrap"],
        ["backfill", f"{inputs}/telemetry_staging.parquet", "--name", "first"],
        ["ingest", f"{inputs}/telemetry_inbox.parquet"],
        ["stream", "monitor", "--once"],
        ["load"],
    ]
    assert [main([*command, "--store", store.root.path]) for command in commands] == [
        0,
        0,
        0,
        0,
        1,
    ]
    assert values(store.events.read(), "event_id", "machine_id") == [
        (50, "CNC_A"),
        (51, "SAW"),
    ]
    assert values(AlertMonitor(store).alerts.read(), "alert_type") == [
        ("DATA_QUALITY_ERROR",)
    ]


def test_run_all_populates_dashboard_and_events_round_trip_through_database(
    spark, inputs, tmp_path, capsys
):
    source_store, target_store = (
        Store(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    url = get_jdbc_url(spark)
    main(["run-all", "--data", inputs, "--store", source_store.root.path])
    main(["dashboard", "--store", source_store.root.path])
    stdout = capsys.readouterr().out
    assert "84.76" in stdout and "LINE_02 | PRESS_X" in stdout

    main(["to-database", "--url", url, "--store", source_store.root.path])
    main(["from-database", "--url", url, "--store", target_store.root.path])
    assert values(target_store.events.read()) == values(source_store.events.read())


def test_insert_applies_defaults_and_rejects_invalid_batch(store, tmp_path):
    def run_insert(name, reading):
        make_df([reading]).drop("event_id", "defect_units").write.parquet(
            str(tmp_path / name)
        )
        return main(["insert", str(tmp_path / name), "--store", store.root.path])

    assert (
        run_insert("good", event(None)),
        run_insert("bad", event(None, status=99)),
    ) == (0, 1)
    assert values(store.events.read(), "event_id", "defect_units") == [(1, 0)]


def test_stream_retries_failed_batch_without_duplicate_alerts(store, monkeypatch):
    def fail_once(*_, **__):
        monkeypatch.undo()
        raise OSError("simulated crash")

    append_events(store, make_df([event(1, defect=1), event(2, defect=1)]))
    command = ["stream", "monitor", "--once", "--store", store.root.path]
    with crash_before_publishing("alerts"):
        main([*command, "--attempts", "1"])
    monkeypatch.setattr(VersionedTable, "replace", fail_once)
    assert main(command) == 0
    assert values(AlertMonitor(store).alerts.read(), "event_id", "streak") == [
        (1, 1),
        (2, 2),
    ]


def test_feed_job_requires_source_option(tmp_path):
    with pytest.raises(SystemExit, match="--source"):
        main(["stream", "silences", "--store", str(tmp_path)])
