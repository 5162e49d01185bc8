"""Cycle drift detection: a per-machine cumulative sum (CUSUM) of lost time that resets on alert.

Each step depends on earlier alerts, so the sum cannot be expressed as a window function. Instead,
a loop scans the sorted rows in Arrow batches. A machine with many rows is split into slices and
scanned in two parallel passes. The first builds each slice's transfer function, which maps any
initial sum to the final sum. Chaining these gives each slice its actual initial sum, from which the
second pass raises the alerts.
"""

import math
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemetrics.functions.events import produced_units
from linemetrics.functions.oee import ideal_cycle_sec
from linemetrics.functions.shipping import shipped
from linemetrics.operators.cycle_times import production_cycles
from linemetrics.operators.sequences import (
    KEY_NUMBER,
    SLICE_KEYS,
    SLICE_NUMBER,
    Sequences,
    is_last_row,
)
from linemetrics.schemas import LONG, MACHINE_KEYS, build_schema
from linemetrics.session import checkpoint_dataframe

# Both are multiples of the ideal cycle time. A cycle adds to the sum once it exceeds TOLERANCE, and
# an alert is raised once the sum exceeds ALERT_THRESHOLD.
TOLERANCE = Decimal("1.25")
ALERT_THRESHOLD = Decimal(10)

_MICROS_PER_SECOND = 1_000_000


@shipped
def _accumulate_cusum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``excess``, the sum before any reset, and keep the rows that alert or end a slice."""
    total = 0
    for batch in batches:
        excesses = []
        columns = (
            batch[name].to_numpy().tolist() for name in ("opening", "step", "limit")
        )
        for initial_sum, step, limit in zip(*columns):
            excess = max(0, (total if initial_sum < 0 else initial_sum) + step)
            excesses.append(excess)
            total = 0 if excess > limit else excess
        batch = batch.append_column("excess", pa.array(excesses, pa.int64()))
        yield batch.filter(
            pc.or_(pc.greater(batch["excess"], batch["limit"]), batch["is_last"])
        )


def _scan_slices(steps: Sequences, initial_sums: DataFrame | None) -> DataFrame:
    """Compute each slice's CUSUM, starting from 0 or from ``initial_sums`` (one row per slice)."""
    df, start = steps.rows, F.lit(0)
    if initial_sums is not None:
        df = df.join(F.broadcast(initial_sums), SLICE_KEYS, "left")
        start = F.coalesce("start", start)
    window = steps.window()
    with_boundaries = df.select(
        *steps.rows.columns,
        F.when(F.row_number().over(window) == 1, start).otherwise(-1).alias("opening"),
        is_last_row(window).alias("is_last"),
    )
    scanned = with_boundaries.mapInArrow(
        _accumulate_cusum, build_schema(with_boundaries.schema, excess=LONG)
    )
    is_alert = F.col("excess") > F.col("limit")
    return scanned.withColumns(
        {
            "alerts": is_alert,
            "sum_micros": F.when(is_alert, 0).otherwise(F.col("excess")),
        }
    )


class _CusumTransferFunction:
    """Piecewise linear map from a slice's initial to its final sum, built in constant time per step.

    A sum that has never been reset equals its initial value plus all steps, and these initial
    values form a range. Each step may split a piece off that range. Sums that reset to 0 on the
    same step are equal from then on and are merged into one group.
    """

    def __init__(self) -> None:
        self.lowest = 0
        self.highest = math.inf
        self.moved = 0
        # Sorted ascending: (sum minus ``moved``, lower bounds of the pieces with that sum).
        self.groups: deque[tuple[int, list[int]]] = deque()

    def advance(self, step: int, limit: int) -> None:
        self.moved += step
        floor = -self.moved
        ceiling = limit - self.moved
        groups = self.groups
        reset_groups = []
        while groups and groups[0][0] <= floor:
            reset_groups.append(groups.popleft()[1])
        while groups and groups[-1][0] > ceiling:
            reset_groups.append(groups.pop()[1])
        if self.lowest <= min(self.highest, floor):
            reset_groups.append([self.lowest])
            self.lowest = floor + 1
        if self.highest >= (first_above := max(self.lowest, ceiling + 1)):
            reset_groups.append([first_above])
            self.highest = ceiling
        if reset_groups:
            *smaller, largest = sorted(reset_groups, key=len)
            largest.extend(bound for bounds in smaller for bound in bounds)
            groups.appendleft((floor, largest))

    def pieces(self) -> list[tuple[int, int, int]]:
        """Return ``(lower bound, slope, offset)`` for each range of initial sums, in order."""
        pieces = [
            (bound, 0, base + self.moved)
            for base, bounds in self.groups
            for bound in bounds
        ]
        if self.lowest <= self.highest:
            pieces.append((self.lowest, 1, self.moved))
        return sorted(pieces)


def _build_transfer_functions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    transfer = _CusumTransferFunction()
    for batch in batches:
        columns = (batch[name].to_pylist() for name in ("step", "limit", "is_last"))
        for i, (step, limit, is_last) in enumerate(zip(*columns)):
            transfer.advance(step, limit)
            if is_last:
                yield batch.select(SLICE_KEYS).slice(i, 1).append_column(
                    "pieces", [transfer.pieces()]
                )
                transfer = _CusumTransferFunction()


def _chain_transfer_functions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    previous_key, total = None, 0
    for batch in batches:
        initial_sums = []
        for key, pieces in zip(batch[KEY_NUMBER].to_pylist(), batch["pieces"]):
            initial_sums.append(total if key == previous_key else 0)
            lower_bounds, slopes, offsets = (
                pieces.values.flatten().to_numpy().reshape(-1, 3).T
            )
            index = bisect_right(lower_bounds, initial_sums[-1]) - 1
            previous_key = key
            total = slopes[index] * initial_sums[-1] + offsets[index]
        yield batch.select(SLICE_KEYS).append_column(
            "start", pa.array(initial_sums, pa.int64())
        )


def _slice_initial_sums(steps: Sequences) -> DataFrame:
    """Compute the initial sum of every slice, for the machines that are split into slices."""
    is_last = is_last_row(steps.window()).alias("is_last")
    df = steps.only_cut().rows.select(*SLICE_KEYS, "step", "limit", is_last)
    key_schema = f"{KEY_NUMBER} long, {SLICE_NUMBER} int"
    transfers = df.mapInArrow(
        _build_transfer_functions, f"{key_schema}, pieces array<array<long>>"
    )
    ordered = transfers.repartition(KEY_NUMBER).sortWithinPartitions(*SLICE_KEYS)
    return checkpoint_dataframe(
        ordered.mapInArrow(_chain_transfer_functions, f"{key_schema}, start long")
    )


def track_drift(
    events: DataFrame,
    initial_state: DataFrame | None = None,
    tolerance: Decimal = TOLERANCE,
    alert_after: Decimal = ALERT_THRESHOLD,
) -> DataFrame:
    """Compute the CUSUM in event id order, as input to :func:`drift_alerts` and :func:`drift_sums`.

    ``initial_state`` holds the sums from before these events. Sums are stored as integer
    microseconds, which is exact for factors with up to four decimal places.
    """
    ideal_sec = ideal_cycle_sec()
    loss = F.col("cycle_time_sec") - ideal_sec * tolerance * produced_units()
    steps = (
        production_cycles(events)
        .where(produced_units() > 0)
        .select(
            "event_id",
            *MACHINE_KEYS,
            "event_time",
            (loss * _MICROS_PER_SECOND).cast(LONG).alias("step"),
        )
        .withColumn("limit", (ideal_sec * alert_after * _MICROS_PER_SECOND).cast(LONG))
    )
    if initial_state is not None:
        # Seed each prior sum as a first step with a null id. Its limit equals it, so it cannot alert.
        prior_sum = F.col("sum_micros")
        seed_rows = initial_state.select(
            *MACHINE_KEYS, prior_sum.alias("step"), prior_sum.alias("limit")
        )
        steps = steps.unionByName(seed_rows, allowMissingColumns=True)
    sequences = Sequences.of(steps, MACHINE_KEYS, ["event_id"])
    return _scan_slices(
        sequences, _slice_initial_sums(sequences) if sequences.is_cut else None
    )


def drift_alerts(cusum: DataFrame) -> DataFrame:
    """Return the events at which the sum exceeded its limit, with the sum before the reset."""
    excess_sec = (F.col("excess") / Decimal(_MICROS_PER_SECOND)).cast("decimal(10,2)")
    return cusum.where("alerts").select(
        "event_id", *MACHINE_KEYS, "event_time", excess_sec.alias("excess_sec")
    )


def drift_sums(cusum: DataFrame) -> DataFrame:
    """Return each machine's sum after its last event."""
    last_sum = F.max_by("sum_micros", SLICE_NUMBER).alias("sum_micros")
    return cusum.where("is_last").groupBy(*MACHINE_KEYS).agg(last_sum)
