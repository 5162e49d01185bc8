"""Naive row-by-row reference implementations of computations that SQL cannot express."""

import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from statistics import fmean, pstdev

BREAKDOWN_CATEGORY = "Unplanned Downtime"


def group_rows(rows, *keys, order=("event_id",)) -> dict[tuple, list[dict]]:
    """Group rows by ``keys``, with each group sorted by ``order``."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: [row[name] for name in order]):
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def build_timelines(events) -> dict[tuple, list[dict]]:
    """Return each machine's events in chronological order."""
    return group_rows(events, "line_id", "machine_id", order=("event_time", "event_id"))


def round_half_away(value: Fraction) -> Decimal:
    """Round a fraction to two decimal places, with ties away from zero."""
    hundredths = math.floor(abs(value) * 100 + Fraction(1, 2))
    return Decimal(hundredths if value >= 0 else -hundredths).scaleb(-2)


def parse_message(message: dict, status_codes: set[int]) -> tuple | None:
    """Parse a message into a tuple of event values, or return None if it is invalid."""
    try:
        fields = json.loads(message["payload"], parse_float=Decimal)
        machine_key = [fields["line_id"], fields["machine_id"]]
        cycle_time, status = fields["cycle_time_sec"], fields.get("status_code")
        event_time = message["received_at"]
        if "timestamp" in fields:
            event_time = datetime.fromisoformat(
                re.fullmatch(r"[\d-]+T.+", fields["timestamp"])[0]
            )
    except (KeyError, TypeError, ValueError):
        return None
    counts = [fields.get("good_units", 0), fields.get("defect_units", 0)]
    is_valid = (
        all(type(value) is str and len(value) <= 20 for value in machine_key)
        and type(cycle_time) in (int, Decimal)
        and abs(cycle_time) < Decimal("9999.995")
        and all(n is None or (type(n) is int and -(2**31) <= n < 2**31) for n in counts)
        and (status is None or (type(status) is int and status in status_codes))
    )
    if not is_valid:
        return None
    cycle_time = Decimal(cycle_time).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return (
        *machine_key,
        event_time if event_time.tzinfo else event_time.replace(tzinfo=UTC),
        cycle_time,
        *counts,
        status,
    )


def compute_drift_alerts(
    events, tolerance=Decimal("1.25"), alert_after=10
) -> list[tuple[int, Decimal]]:
    """Return the id and cumulative excess cycle time of each event that raises a drift alert."""
    alerts = []
    for (_, machine_id), machine_events in group_rows(
        events, "line_id", "machine_id"
    ).items():
        ideal_cycle = {"CNC_A": 12, "CNC_B": 15, "ROBOT_ARM": 8}.get(machine_id, 10)
        cusum = 0
        for event in machine_events:
            counts = [event["good_units"], event["defect_units"]]
            if event["status_code"] != 1 or event["cycle_time_sec"] <= 0:
                continue
            if None not in counts and sum(counts) > 0:
                cusum = max(
                    0,
                    cusum
                    + event["cycle_time_sec"]
                    - tolerance * ideal_cycle * sum(counts),
                )
                if cusum > alert_after * ideal_cycle:
                    alerts.append((event["event_id"], round_half_away(Fraction(cusum))))
                    cusum = 0
    return sorted(alerts)


def compute_trimmed_stats(times: list[float]) -> tuple[int, float, float, int]:
    """Apply iterative 3-sigma clipping; return the count, mean, stddev and number of clipping passes."""
    passes = 0
    while True:
        mean, stddev = fmean(times), pstdev(times)
        inliers = [time for time in times if abs(time - mean) - 3 * stddev <= 1e-9]
        if len(inliers) == len(times):
            return len(inliers), mean, stddev, passes
        times, passes = inliers, passes + 1


def compute_lifetimes(timeline: list[dict]) -> list[tuple[float, bool]]:
    """Return one machine's uptime after each breakdown, and whether it ended in a failure."""
    lifetimes, uptime = [], None
    for event in timeline:
        if event["category"] == BREAKDOWN_CATEGORY:
            lifetimes.append((uptime, True))
            uptime = 0
        elif event["status_code"] == 1 and uptime is not None:
            uptime += event["cycle_time_sec"]
    return [
        (float(duration), failed)
        for duration, failed in [*lifetimes, (uptime, False)]
        if duration
    ]


def weibull(lifetimes: list[tuple[float, bool]]) -> tuple[float, float]:
    """Fit the Weibull shape and scale by bisection on the profile log-likelihood's derivative."""
    max_duration = max(duration for duration, _ in lifetimes)
    normalized = [duration / max_duration for duration, _ in lifetimes]
    log_failure_times = [
        math.log(duration / max_duration) for duration, failed in lifetimes if failed
    ]
    low, high = 1e-6, 1e9
    for _ in range(80):
        shape = math.sqrt(low * high)
        total_weight = math.fsum(x**shape for x in normalized)
        weighted_mean_log = (
            math.fsum(x**shape * math.log(x) for x in normalized) / total_weight
        )
        if 1 / shape + fmean(log_failure_times) > weighted_mean_log:
            low = shape
        else:
            high = shape
    return shape, max_duration * (total_weight / len(log_failure_times)) ** (1 / shape)


def compute_roc_auc(predictions: list[dict]) -> float:
    """Return the probability that a positive row has a higher risk than a negative; ties count half."""
    concordant_pairs = negatives_below = 0
    for tied_rows in group_rows(predictions, "risk", order=("risk",)).values():
        positives = sum(row["label"] for row in tied_rows)
        concordant_pairs += positives * (
            negatives_below + (len(tied_rows) - positives) / 2
        )
        negatives_below += len(tied_rows) - positives
    return concordant_pairs / (negatives_below * (len(predictions) - negatives_below))
