"""Tests for ingestion into the event table."""

import json
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from linemetrics.jobs import ingest
from linemetrics.operators.messages import parse_messages
from linemetrics.schemas import (
    EVENT_SCHEMA,
    FEED_SCHEMA,
    INBOX_SCHEMA,
    STAGING_SCHEMA,
    STATUS_SCHEMA,
)
from linemetrics.sources.store import Store
from linemetrics.streaming.ingest import start_message_ingest
from tests.builders import START_TIME, STATUS_ROWS, event, make_df, values
from tests.failures import crash_after_batch, crash_before_publishing, unreadable

pytestmark = pytest.mark.usefixtures("spark")

MACHINE_KEYS_JSON = '"line_id": "L", "machine_id": "M"'


def make_payload(**fields):
    return json.dumps(
        {"line_id": "L", "machine_id": "M", "cycle_time_sec": 5, **fields}
    )


def inbox(payloads, first_id=1):
    numbered = enumerate(payloads, first_id)
    messages = (
        {"message_id": n, "received_at": START_TIME, "payload": text}
        for n, text in numbered
    )
    return make_df(messages, INBOX_SCHEMA)


def parse_payloads(payloads, column):
    parsed_df = parse_messages(inbox(payloads), make_df(STATUS_ROWS, STATUS_SCHEMA))
    return dict(
        zip(payloads, (value for _, value in values(parsed_df, "message_id", column)))
    )


def test_payload_must_be_single_strict_json_object():
    # Synthetic payloads, deliberately malformed.
    valid = make_payload()
    malformed = [
        *(
            None,
            "",
            "null",
            "7",
            "PING",
            valid[:-1],
            f"[{valid}]",
            valid.replace('"', "'"),
        ),
        *(
            valid + suffix
            for suffix in (" x", "]", valid, f",{valid}", ',{"end_of_payload":1}]')
        ),
        make_payload(extra=float("nan")),
    ]
    assert set(parse_payloads(malformed, "reason").values()) == {
        "payload: not_a_json_object"
    }
    accepted = [
        f" {valid}\n",
        make_payload(extra={"deep": [1, {"line_id": None}]}, Line_Id=3),
    ]
    assert set(parse_payloads(accepted, "reason").values()) == {None}


def test_rejection_reason_lists_each_validation_error():
    expected = {
        make_payload(line_id=7): "line_id: not_text",
        make_payload(machine_id="m" * 21): "machine_id: too_long",
        make_payload(machine_id="🔧" * 20, line_id=""): None,
        make_payload(timestamp=None): "timestamp: not_a_time",
        make_payload(cycle_time_sec="5"): "cycle_time_sec: not_a_number_in_range",
        make_payload(good_units=2**31): "good_units: not_an_integer_in_range",
        make_payload(good_units=-(2**31), defect_units=None, status_code=None): None,
        make_payload(status_code=True): "status_code: not_an_integer_in_range",
        make_payload(defect_units=0.5, status_code=9): (
            "defect_units: not_an_integer_in_range, status_code: unknown_status"
        ),
    }
    assert parse_payloads(list(expected), "reason") == expected


def test_cycle_times_are_rounded_as_exact_decimals():
    cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "25e-1": "2.5",
        "9999.994": "9999.99",
        "0": "0",
    }
    expected = {
        f'{{{MACHINE_KEYS_JSON}, "cycle_time_sec": {n}}}': Decimal(rounded)
        for n, rounded in cases.items()
    }
    expected |= {
        f'{{{MACHINE_KEYS_JSON}, "cycle_time_sec": {n}}}': None
        for n in ("9999.995", "1e400")
    }
    assert parse_payloads(list(expected), "cycle_time_sec") == expected


def test_timestamps_default_to_utc_unless_offset_is_given():
    noon = datetime(2025, 3, 1, 12, tzinfo=UTC)
    cases = {
        "2025-03-01T12:00:00": noon,
        "2025-03-01T12:00Z": noon,
        "20250301T120000Z": noon,
        "2025-03-01T17:30:00+05:30": noon,
        "2025-03-01T06:00:00,25-06": noon.replace(microsecond=250_000),
        "2025-02-30T12:00:00Z": None,
        "2025-03-01T25:00:00Z": None,
        "2025-03-01": None,
        "now": None,
    }
    expected = {make_payload(timestamp=text): time for text, time in cases.items()} | {
        make_payload(): START_TIME
    }
    assert parse_payloads(list(expected), "event_time") == expected


def test_missing_count_defaults_to_zero_and_explicit_null_is_preserved():
    assert list(
        parse_payloads(
            [make_payload(), make_payload(good_units=None)], "good_units"
        ).values()
    ) == [0, None]


def test_message_ingest_is_idempotent_across_crash_and_reruns(store):
    messages_df = inbox([make_payload(), "PING", make_payload()])
    with crash_before_publishing("machine_telemetry"):
        ingest.ingest_messages(store, messages_df)
    assert ingest.ingest_messages(store, messages_df.union(messages_df)).count() == 2
    assert ingest.ingest_messages(store, messages_df).count() == 0
    ingest.ingest_messages(store, inbox([make_payload(), make_payload()], first_id=3))

    assert values(store.events.read(), "event_id", "message_id") == [
        (1, 1),
        (2, 3),
        (3, 4),
    ]
    assert values(ingest.get_message_quarantine(store).read()) == [
        (2, START_TIME, "PING", "payload: not_a_json_object")
    ]


def test_streaming_ingest_resumes_and_deduplicates_across_batches(store):
    landing_table = store.append_table("landing", INBOX_SCHEMA)

    def process_available_messages():
        start_message_ingest(
            store, landing_table.stream(), every=None
        ).awaitTermination()

    landing_table.append(inbox([make_payload(), "PING"]))
    process_available_messages()
    landing_table.append(inbox([make_payload(), "PING", make_payload(), "PONG"]))
    with crash_before_publishing("machine_telemetry"):
        process_available_messages()
    with crash_after_batch():
        process_available_messages()
    landing_table.append(inbox([make_payload(), "PONG", make_payload()], first_id=3))
    with unreadable(landing_table.location_of("1")):
        process_available_messages()
    assert values(store.events.read(), "event_id", "message_id") == [
        (1, 1),
        (2, 3),
        (3, 5),
    ]
    assert values(ingest.get_message_quarantine(store).read(), "message_id") == [
        (2,),
        (4,),
    ]


def test_appending_new_ids_does_not_read_existing_data_files(spark, store):
    ingest.ingest_messages(store, inbox([make_payload(), "PING"]))
    ingest.append_events(store, make_df([event(7)]))
    reopened_store = Store(spark, store.root.path)
    with unreadable(store.events.folder), unreadable(
        ingest.get_message_quarantine(store).folder
    ):
        ingest.ingest_messages(reopened_store, inbox([make_payload()], first_id=3))
        ingest.append_feed(reopened_store, make_df([event(9, batch_no=1)], FEED_SCHEMA))
    assert values(store.events.read(), "event_id") == [(1,), (7,), (8,), (9,)]


def test_backfill_loads_or_quarantines_each_row_exactly_once(store):
    ingest.append_events(store, make_df([event(1, good=7)]))
    rows = [
        event(1),
        event(2, cycle="10000", status=99),
        event(2, good=5),
        event(2, good=6),
        event(None),
        event(3, status=None),
    ]
    export_df = make_df(
        (row | {"row_id": n} for n, row in enumerate(rows)), STAGING_SCHEMA
    )
    with crash_before_publishing("machine_telemetry"):
        ingest.backfill(store, export_df, "march")
    assert ingest.backfill(store, export_df, "march").count() == 2
    assert ingest.backfill(store, export_df, "march").count() == 0

    assert values(store.events.read(), "event_id", "good_units") == [
        (1, 7),
        (2, 5),
        (3, 1),
    ]
    assert values(ingest.get_export_quarantine(store).read(), "row_id", "reason") == [
        (0, "event_id: stored_id"),
        (1, "cycle_time_sec: out_of_range, status_code: unknown_status"),
        (3, "event_id: repeated_id"),
        (4, "event_id: missing"),
    ]


def test_readings_get_ids_and_defaults_for_omitted_columns(store):
    ingest.append_events(store, make_df([event(40)]))
    readings_df = make_df([event(None, good=None)] * 2).drop(
        "event_id", "event_time", "defect_units"
    )
    started_at = datetime.now(UTC)
    stored_df = ingest.append_readings(store, readings_df)
    counts = values(stored_df, "event_id", "good_units", "defect_units")
    assert counts == [(41, None, 0), (42, None, 0)]
    assert all(
        started_at <= time <= datetime.now(UTC)
        for (time,) in values(stored_df, "event_time")
    )
    assert stored_df.columns == EVENT_SCHEMA.names


def test_invalid_reading_fails_entire_batch(store):
    readings_df = make_df([event(None), event(None, status=99)]).drop("event_id")
    with pytest.raises(ingest.ConstraintError, match="unknown_status"):
        ingest.append_readings(store, readings_df)
    assert store.events.read().isEmpty()
