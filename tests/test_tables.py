"""Tests for store tables: atomic writes, snapshot reads and shallow clones."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from linemetrics.jobs.bootstrap import bootstrap
from linemetrics.schemas import EVENT_SCHEMA, FEED_SCHEMA, STATUS_SCHEMA
from linemetrics.sources.files import Location
from linemetrics.sources.store import Store
from linemetrics.sources.tables import AppendTable, SequencedAppendTable, VersionedTable
from tests.builders import event, make_df, values, write_tables
from tests.failures import crash_before_publishing

MINUTES_PER_DAY = 24 * 60
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


def ids(df):
    return [event_id for (event_id,) in values(df, "event_id")]


def snapshot_files(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@pytest.fixture
def new_table(spark, tmp_path):
    def create(table_cls, origin=None):
        table = table_cls(
            Location(spark, str(tmp_path / "odd name" / "table")),
            EVENT_SCHEMA,
            "event_time",
        )
        table.create(origin)
        return table

    return create


@pytest.fixture
def origin(tmp_path):
    events = [event(1), event(2, MINUTES_PER_DAY), event(3, 2 * MINUTES_PER_DAY)]
    return (
        write_tables(tmp_path / "input", machine_telemetry=events)
        + "/machine_telemetry.parquet"
    )


@pytest.mark.parametrize("kind", [AppendTable, SequencedAppendTable, VersionedTable])
def test_new_table_is_empty_and_enforces_schema(new_table, kind):
    table = new_table(kind)
    assert table.read().dtypes == make_df([]).dtypes
    assert ids(table.read()) == ids(table.read([MONDAY])) == []
    with pytest.raises(ValueError, match="holds"):
        kind(table.folder, FEED_SCHEMA).create()


def test_appends_are_readable_as_single_parquet_dataset(spark, new_table):
    table = new_table(AppendTable)
    table.append(make_df([event(1), event(2, MINUTES_PER_DAY)]))
    table.append(make_df([]))
    assert ids(table.append(make_df([event(3)]))) == [3]
    assert ids(table.read()) == ids(spark.read.parquet(table.folder.path)) == [1, 2, 3]
    assert ids(table.read([MONDAY])) == [1, 3]
    assert ids(table.read([])) == []


def test_named_append_is_idempotent_and_atomic(new_table):
    table = new_table(AppendTable)
    with crash_before_publishing("table"):
        table.append(make_df([event(1)]), name="batch")
    assert ids(table.read()) == []
    table.append(make_df([event(2)]), name="batch")
    assert (
        ids(table.append(make_df([event(3)]), name="batch")) == ids(table.read()) == [2]
    )


def test_append_names_and_table_uri_support_special_characters(spark, tmp_path):
    table = AppendTable(Location(spark, f"file://{tmp_path}/north,south"), EVENT_SCHEMA)
    table.create()
    names = {"plant 1/2024-03-01T06:00", "a=b,*"}
    for event_id, name in enumerate(sorted(names)):
        table.append(make_df([event(event_id)]), name)
    assert table.appends() == names
    assert ids(table.read()) == ids(table.read_appends(names)) == [0, 1]


def test_highest_id_reflects_appends_from_other_writers(new_table, origin):
    table = new_table(AppendTable, origin)
    assert table.highest_id("event_id") == table.highest_id("event_id") == 3
    for event_id in (9, 5):
        new_table(AppendTable).append(make_df([event(event_id)]))
        assert table.highest_id("event_id") == 9


def test_append_table_supports_incremental_and_id_range_reads(new_table, origin):
    table = new_table(AppendTable, origin)
    table.append(make_df([event(10), event(20)]))
    initial_df, position = table.read_since(None)
    table.append(make_df([]))
    for publish in table.prepare_appends(
        make_df([event(15, batch_no=1)], FEED_SCHEMA), "batch_no"
    ).values():
        publish()
    assert (ids(initial_df), ids(table.read_since(position)[0])) == (
        [1, 2, 3, 10, 20],
        [15],
    )
    assert ids(table.read_between("event_id", 3, 15)) == [3, 10, 15]
    assert ids(table.read_between("event_id", None, None)) == []


def test_sequenced_table_discovers_other_writers_appends_without_listing(
    new_table, monkeypatch
):
    new_table(SequencedAppendTable).append(make_df([event(1)]))
    writer_a = new_table(SequencedAppendTable)
    writer_b = new_table(SequencedAppendTable)
    assert writer_a.appends() == writer_b.appends() == {"1"}

    monkeypatch.delattr(Location, "values_of")
    for table, event_id in [(writer_b, 9), (writer_b, 5), (writer_a, 7)]:
        table.append(make_df([event(event_id)]))
    assert writer_a.highest_id("event_id") == 9
    assert (
        ids(writer_b.read_between("event_id", 5, 8))
        == ids(writer_b.read_since(2)[0])
        == [5, 7]
    )
    with pytest.raises(ValueError, match="take no name"):
        writer_a.append(make_df([event(10)]), name="batch")


def test_append_name_conflict_leaves_no_rows_from_failed_writer(new_table, monkeypatch):
    table = new_table(AppendTable)
    original_exists = Location.exists

    def simulate_concurrent_append(location):
        if location.path != table.location_of("contested").path:
            return original_exists(location)
        monkeypatch.undo()
        table.append(make_df([event(1)]), "contested")
        return False

    monkeypatch.setattr(Location, "exists", simulate_concurrent_append)
    with pytest.raises(FileExistsError):
        table.claim(make_df([event(2)]), "contested")
    assert ids(table.read()) == ids(table.read_appends(["contested"])) == [1]


def test_store_warns_when_renames_are_not_atomic(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Location, "renames_atomically", lambda _: False)
    with pytest.warns(UserWarning, match="not renamed atomically"):
        Store(spark, str(tmp_path))


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    new_table,
):
    table = new_table(VersionedTable)
    table.replace(
        make_df([event(1), event(2, MINUTES_PER_DAY), event(3, 2 * MINUTES_PER_DAY)]),
        cursor=3,
        owner="a",
    )
    snapshot_df = table.read()
    table.replace(make_df([event(4, MINUTES_PER_DAY)]), [TUESDAY, WEDNESDAY], cursor=4)
    assert ids(table.read()) == [1, 4]
    assert ids(snapshot_df) == [1, 2, 3]
    assert table.notes() == {"cursor": 4, "owner": "a"}


def test_failed_overwrite_leaves_rows_and_metadata_unchanged(new_table):
    table = new_table(VersionedTable)
    table.replace(make_df([event(1)]), cursor=1)
    with crash_before_publishing("table"):
        table.replace(make_df([event(2)]), [MONDAY], cursor=2)
    assert (ids(table.read()), table.notes()) == ([1], {"cursor": 1})


def test_version_is_unused_after_all_its_partitions_are_overwritten(new_table):
    table = new_table(VersionedTable)
    table.replace(make_df([event(1), event(2, MINUTES_PER_DAY)]))
    table.replace(make_df([event(3)]), [MONDAY])
    assert table.unused_versions() == []
    table.replace(make_df([event(4, MINUTES_PER_DAY)]), [TUESDAY])
    assert [Path(folder).name for folder in table.unused_versions()] == ["version=1"]


def test_writer_removes_only_its_own_expired_versions(new_table):
    previous_writer = new_table(VersionedTable)
    previous_writer.replace(make_df([event(1)]))
    table = VersionedTable(
        previous_writer.folder, EVENT_SCHEMA, "event_time", retention=timedelta(0)
    )
    table.replace(make_df([event(2, MINUTES_PER_DAY)]), [TUESDAY])
    for event_id in (3, 4, 5):
        table.replace(make_df([event(event_id)]), [MONDAY])
    assert table.folder.values_of("version") == ["1", "2", "4", "5"]
    assert ids(previous_writer.read()) == [2, 5]


def test_append_to_clone_does_not_modify_origin(new_table, origin):
    files_before = snapshot_files(Path(origin).parent)
    table = new_table(AppendTable, origin)
    table.append(make_df([event(4, MINUTES_PER_DAY)]))
    assert ids(table.read()) == [1, 2, 3, 4]
    assert ids(table.read([TUESDAY])) == [2, 4]
    assert snapshot_files(Path(origin).parent) == files_before


def test_overwritten_clone_partitions_shadow_origin_partitions(new_table, origin):
    table = new_table(VersionedTable, origin)
    table.replace(make_df([event(4, MINUTES_PER_DAY)]), [TUESDAY, WEDNESDAY])
    assert ids(table.read()) == [1, 4]
    assert ids(table.read([MONDAY, WEDNESDAY])) == [1]
    table.replace(make_df([event(5, MINUTES_PER_DAY)]))
    assert ids(table.read()) == [5]


def test_bootstrap_preserves_existing_statuses_and_is_idempotent(store):
    renamed_status = {
        "status_code": 3,
        "status_name": "Belt Jam",
        "category": "Unplanned Downtime",
    }
    store.statuses.replace(make_df([renamed_status], STATUS_SCHEMA))
    bootstrap(store)
    names = dict(values(store.statuses.read(), "status_code", "status_name"))
    assert (sorted(names), names[3], names[4]) == (
        [1, 2, 3, 4, 5],
        "Belt Jam",
        "Sensor Fault",
    )

    files_before = snapshot_files(store.root.path)
    bootstrap(store)
    assert snapshot_files(store.root.path) == files_before
    assert all(table.exists() for table in store.core_tables().values())
