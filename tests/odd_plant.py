"""Generate a small synthetic plant dataset with a high density of edge cases.

Timestamps use coarse intervals, so ties and gaps exactly at a threshold are common. The data is
skewed: one machine has over a third of the events, including hundreds of duplicates of one reading.
"""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from random import Random

from linemetrics import schemas
from tests.builders import STATUS_ROWS

HOT_KEY_MACHINE = ("L1", "CNC_A")
MACHINES = [
    HOT_KEY_MACHINE,
    ("L1", "CNC_B"),
    ("L1", "CNC_B "),
    ("L1", "cnc_a"),
    ("L2", "CNC_A"),
    ("L2", "ROBOT_ARM"),
    ("L2_ROBOT", "ARM"),
    ("", "FRÄSE_旋盤_🔧"),
]

# Bursts span midnight and the end of European DST, and extend past the models' training period.
_BURST_START_TIMES = [
    datetime(2025, 10, 22, 23, 30, tzinfo=UTC),
    datetime(2025, 10, 26, 0, 30, tzinfo=UTC),
    datetime(2025, 10, 26, 22, 30, tzinfo=UTC),
    datetime(2025, 10, 28, 5, 0, tzinfo=UTC),
]
_CYCLE_TIMES = [
    "0",
    "-3.5",
    "0.01",
    "9.95",
    "10",
    "10",
    "10.25",
    "10.5",
    "11",
    "29",
    "59",
    "9999.99",
]


def _generate_event(rng: Random, event_id: int) -> dict:
    line_id, machine_id = rng.choice([HOT_KEY_MACHINE] * 4 + MACHINES)
    offset = timedelta(
        seconds=30 * rng.randrange(241), microseconds=rng.choice([0, 0, 0, 1])
    )
    return {
        "event_id": event_id,
        "line_id": line_id,
        "machine_id": machine_id,
        "event_time": rng.choice(_BURST_START_TIMES) + offset,
        "cycle_time_sec": Decimal(rng.choice(_CYCLE_TIMES[:-1] * 9 + _CYCLE_TIMES)),
        "good_units": rng.choice([None, 0, 1, 1, 1, 2, 2, 3]),
        "defect_units": rng.choice([None, -1, 0, 0, 0, 0, 1, 1, 1, 1, 2, 2]),
        "status_code": rng.choice([1] * 12 + [2, 3, 3, 4, 5, 5, 6, 7, 8, 99, None]),
    }


def _generate_events(rng: Random) -> list[dict]:
    ids = rng.sample(range(2**33, 2**33 + 10_000), 2_000)
    events = [_generate_event(rng, event_id) for event_id in ids[:1500]]
    valid_fields = {
        "cycle_time_sec": Decimal(17),
        "good_units": 1,
        "defect_units": 0,
        "status_code": 1,
    }
    duplicate_event = (
        events[0] | valid_fields | dict(zip(schemas.MACHINE_KEYS, HOT_KEY_MACHINE))
    )
    events += [duplicate_event | {"event_id": event_id} for event_id in ids[1500:1900]]
    # Add one fully populated event per machine and hour so the summary load is not rejected.
    machine_hours = [
        {
            "line_id": line_id,
            "machine_id": machine_id,
            "event_time": burst_start + timedelta(hours=n),
        }
        for line_id, machine_id in MACHINES
        for burst_start in _BURST_START_TIMES
        for n in range(3)
    ]
    return events + [
        machine_hour | valid_fields | {"event_id": i}
        for machine_hour, i in zip(machine_hours, ids[1900:])
    ]


def _generate_feed_rows(rng: Random, events: list[dict]) -> list[dict]:
    """Generate overlapping feed batches in which an event ID can recur with different values."""
    max_event_id = max(event["event_id"] for event in events)
    rows = []
    for batch_index, batch_no in enumerate([2, 5, 7, 30]):
        ids = rng.sample(
            range(
                max_event_id + 40 * batch_index - 30,
                max_event_id + 40 * batch_index + 40,
            ),
            25,
        )
        batch = [
            _generate_event(rng, event_id) | {"batch_no": batch_no} for event_id in ids
        ]
        batch[0]["event_time"] = _BURST_START_TIMES[-1] + timedelta(
            hours=2 + batch_index
        )
        rows += batch + batch[:4]
    new_machine_fields = {
        "line_id": "L9",
        "machine_id": "NEW",
        "event_time": _BURST_START_TIMES[0],
        "status_code": 1,
    }
    return rows + [
        _generate_event(rng, 11)
        | new_machine_fields
        | {"batch_no": 5, "good_units": 1, "defect_units": None},
        _generate_event(rng, 12)
        | new_machine_fields
        | {"batch_no": 7, "good_units": 1, "defect_units": 0},
    ]


def _generate_staging_rows(rng: Random, events: list[dict]) -> list[dict]:
    edge_case_overrides = [
        *({name: None} for name in schemas.EVENT_SCHEMA.names),
        {"line_id": "x" * 21},
        {"machine_id": "🔧" * 20},
        {"machine_id": "y" * 51},
        {"cycle_time_sec": Decimal(-10_000)},
        {"good_units": 2**31},
        {"defect_units": -(2**31)},
        {"event_id": events[3]["event_id"]},
    ]
    rows = [
        _generate_event(rng, rng.randrange(150)) | {"row_id": n} for n in range(240)
    ]
    for row in rng.choices(rows, k=120):
        row |= rng.choice(edge_case_overrides)
    return rows


def _generate_summary_rows(rng: Random) -> list[dict]:
    # The first range includes a DST gap: an hour that does not exist in the test session's time zone.
    starts = [datetime(2025, 9, 21), datetime(2025, 10, 4), datetime(2025, 10, 12)]
    hours = [start + timedelta(hours=n) for start in starts for n in range(40)]
    rows = []
    for line_id, machine_id in MACHINES:
        for hour in [*rng.sample(hours, rng.choice([3, 70])), datetime(2025, 10, 23)]:
            good = rng.choice([0, 23, 80])
            defect = rng.choice([0, 0, 1, 3, 57])
            row = {
                "summary_id": 3 * len(rows) + 7,
                "hour_bucket": hour,
                "line_id": line_id,
                "machine_id": machine_id,
                "total_cycles": rng.randrange(1, 9),
                "total_good_units": good,
                "total_defect_units": defect,
                "total_produced_units": rng.choice(
                    [good + defect, good + defect, good // 2]
                ),
            }
            for name in schemas.TIME_TOTAL_COLUMNS:
                row[name] = Decimal(
                    rng.choice(["0", "-4", "700.05", "1200", "3599.99"])
                )
            for name in schemas.PERCENT_COLUMNS:
                row[name] = Decimal(
                    rng.choice(["0", "0.01", "50", "50", "99.99", "204.55"])
                )
            rows.append(row)
    return rows


def _generate_run_logs(rng: Random) -> list[dict]:
    rows = []
    for log_id in range(5, 900, 3):
        start = datetime(2025, 10, 5, 1, 59) + timedelta(days=rng.choice([0, 0, 0, 1]))
        duration_sec = rng.choice([None, -1, 0, 0.000001, rng.randrange(9000)])
        rows.append(
            {
                "log_id": log_id,
                "job_name": rng.choice(["north", "north", "north", "North", "süd"]),
                "start_time": start,
                "end_time": (
                    None
                    if duration_sec is None
                    else start + timedelta(seconds=duration_sec)
                ),
                "status": rng.choice(["SUCCESS", "FAILED", "FAILED", "failed"]),
                "rows_processed": rng.choice([None, 0, 12]),
                "error_message": rng.choice([None, "", "disk\nfull"]),
            }
        )
    return rows + [rows[0] | {"log_id": 1, "job_name": "untimed", "end_time": None}]


def _generate_inbox_rows(rng: Random) -> list[dict]:
    # Synthetic gateway messages, some deliberately malformed.
    edge_case_values = [
        None,
        "3",
        2.5,
        True,
        [],
        2**31,
        -(2**31),
        "z" * 21,
        9999.995,
        1.005,
        4,
    ]
    rows = []
    for message_id in rng.sample(range(-50, 10**6), 300):
        fields = _generate_event(rng, message_id)
        fields["timestamp"] = fields.pop("event_time").isoformat()
        fields["cycle_time_sec"] = float(fields["cycle_time_sec"])
        target_field = rng.choice(list(fields))
        if rng.random() < 0.3:
            fields[target_field] = rng.choice(edge_case_values)
        elif rng.random() < 0.3:
            del fields[target_field]
        text = json.dumps(fields)
        payload = rng.choice(
            [text] * 20 + [text[:-9], text + "}", f"[{text}]", "", None]
        )
        rows.append(
            {
                "message_id": message_id,
                "received_at": _BURST_START_TIMES[1],
                "payload": payload,
            }
        )
    return rows + rows[:40]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    rng = Random(7)
    events = _generate_events(rng)
    statuses = [
        (6, "Trial Run", "Production"),
        (7, "Mechanical Jam", "Unplanned Downtime"),
        (8, 'Door "B" {open}', "unplanned downtime"),
    ]
    standards = [
        (4, "CNC_A", datetime(2025, 10, 23, 0, 30), Decimal("11.5")),
        (2, "CNC_A", datetime(2025, 10, 23, 0, 30), Decimal("99")),
        (3, "CNC_A", datetime(2025, 10, 26, 1), Decimal("0.33")),
        (1, "CNC_B", datetime(2030, 1, 1), Decimal("7")),
    ]
    return {
        "machine_telemetry": events,
        "downtime_reasons": STATUS_ROWS
        + [dict(zip(schemas.STATUS_SCHEMA.names, s)) for s in statuses],
        "hourly_production_summary": _generate_summary_rows(rng),
        "job_execution_logs": _generate_run_logs(rng),
        "telemetry_inbox": _generate_inbox_rows(rng),
        "telemetry_feed": _generate_feed_rows(rng, events),
        "telemetry_staging": _generate_staging_rows(rng, events),
        "cycle_standards": [
            dict(zip(schemas.CYCLE_STANDARD_SCHEMA.names, row)) for row in standards
        ],
    }
