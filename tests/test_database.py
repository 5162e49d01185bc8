"""Test JDBC tables against an embedded, in-process database."""

import pytest
from pyspark.errors import PySparkException

from linemetrics.schemas import EVENT_SCHEMA, RUN_LOG_SCHEMA
from linemetrics.session import setting
from linemetrics.sources.dataset import Dataset
from linemetrics.sources.jdbc import JDBC_URL_KEY, JdbcTable, get_jdbc_url
from tests.builders import event, make_example_events, make_df, values


@pytest.fixture
def database(spark):
    events_table = JdbcTable(spark, get_jdbc_url(spark), "events", EVENT_SCHEMA)
    events_table.create()
    return events_table


def test_repeated_append_preserves_existing_rows(database):
    assert database.read().isEmpty()
    database.append(make_df(make_example_events()))
    database.create()
    database.append(make_df([event(1, good=99), event(19)]))
    assert values(database.read()) == values(
        make_df([*make_example_events(), event(19)])
    )


def test_cursor_predicate_is_pushed_down_with_mapped_column_names(spark, capsys):
    column_mapping = {"event_id": "serial_no", "event_time": "taken_at"}
    url = get_jdbc_url(spark)
    table = JdbcTable(
        spark, url, "readings", EVENT_SCHEMA, column_names=column_mapping, connections=3
    )
    table.create()
    table.append(make_df(make_example_events()))
    incremental_df = table.read(after=12)
    assert values(incremental_df) == values(make_df(make_example_events()[12:]))
    assert incremental_df.rdd.getNumPartitions() == 3
    incremental_df.explain("formatted")
    assert "*GreaterThanOrEqual(SERIAL_NO,13)" in capsys.readouterr().out
    assert table.read(after=18).isEmpty()


def test_append_recovers_from_partial_commit(database, monkeypatch):
    original_insert = JdbcTable._insert_missing

    def fail_after_partial_insert(self, events_df):
        monkeypatch.undo()
        original_insert(self, events_df.where("event_id < 9"))
        raise PySparkException("simulated loss")

    monkeypatch.setattr(JdbcTable, "_insert_missing", fail_after_partial_insert)
    database.append(make_df(make_example_events()))
    assert values(database.read()) == values(make_df(make_example_events()))


def test_run_log_round_trip_preserves_naive_timestamps_and_null_strings(spark, odd_dir):
    runs_df = Dataset(spark, odd_dir).runs()
    column_types = {"error_message": "CLOB"}
    table = JdbcTable(
        spark, get_jdbc_url(spark), "runs", RUN_LOG_SCHEMA, column_types=column_types
    )
    table.create()
    table.append(runs_df)
    assert values(table.read()) == values(runs_df)


def test_jdbc_url_is_read_from_session_config(spark):
    # Placeholder URL; no connection is opened.
    url = "jdbc:postgresql://database.invalid/plant"
    with setting(spark, JDBC_URL_KEY, url):
        assert get_jdbc_url(spark) == url
