"""Machine health states from a hidden Markov model fitted with Baum-Welch.

Each cycle's observation encodes how slow it was for its machine and whether it produced a defect.
Maintenance and repairs start a new sequence (``spell``). Sequences are split into bounded-length
segments (``stretch``), so busy machines do not cause data skew. Inference stays exact across
segments: each is reduced to a small transfer matrix, and a scan over these matrices yields its
boundary probabilities. Each EM iteration computes expected counts on the executors and aggregates
them into a few totals.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from linemetrics.functions.events import (
    has_defects,
    is_breakdown,
    is_maintenance,
    is_running,
)
from linemetrics.functions.shipping import shipped
from linemetrics.operators.events import TIME_ORDER, machine_timelines
from linemetrics.operators.keys import materialize_join_side
from linemetrics.operators.medians import with_median
from linemetrics.operators.scans import RunningSum, RunningSumWithReset
from linemetrics.schemas import MACHINE_KEYS, build_schema
from linemetrics.session import checkpoint_dataframe

# The middle state captures the normal slowdown from tool wear, which does not indicate a fault.
STATES = ["sound", "worn", "ailing"]
AILING = STATES.index("ailing")

# Bin edges for pace, the ratio of cycle time to the machine's median.
PACE_EDGES = [0.95, 0.98, 1.02, 1.05, 1.09, 1.14, 1.2, 1.35]

# An observation symbol is encoded as twice the pace bin, plus 1 for a defect.
SYMBOLS = 2 * (len(PACE_EDGES) + 1)

_SEGMENT_KEYS = [*MACHINE_KEYS, "spell", "stretch"]
_EVIDENCE_COLUMNS = ["begins_spell", "symbols", "before", "after"]


@shipped
@dataclass(frozen=True)
class HealthModel:
    """HMM initial (``start``), transition (``moves``) and emission (``shows``) probabilities."""

    start: np.ndarray
    moves: np.ndarray
    shows: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HealthModel":
        """Estimate a model from the expected counts of :meth:`explain`, with additive smoothing."""
        start, transitions, emissions = np.split(
            counts + 0.5, [1, 1 + len(STATES)], axis=1
        )
        tables = start.ravel(), transitions, emissions
        return cls(*(table / table.sum(axis=-1, keepdims=True) for table in tables))

    def transfers(self, segments: pd.DataFrame) -> np.ndarray:
        """Return per-segment matrices proportional to P(symbols, last state | preceding state)."""
        symbols, first_indices, indices_by_step = _flatten_segments(segments)
        starts_sequence = segments["begins_spell"].to_numpy(dtype=bool)
        transfers = np.where(starts_sequence[:, None, None], self.start, self.moves)
        for step, indices in enumerate(indices_by_step):
            active_segments = np.searchsorted(first_indices, indices, "right") - 1
            predicted = transfers[active_segments] @ self.moves if step else transfers
            joint = predicted * self.shows.T[symbols[indices], None, :]
            transfers[active_segments] = joint / joint.sum(axis=(1, 2), keepdims=True)
        return transfers

    def explain(self, segments: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
        """Return per-cycle state posteriors, per-state expected counts and the log likelihood.

        Segments must have the columns added by :func:`with_boundary_probabilities`. The forward
        and backward passes are vectorized across segments, one time step at a time.
        """
        symbols, first_indices, indices_by_step = _flatten_segments(segments)
        last_indices = np.append(first_indices[1:], len(symbols)) - 1
        starts_sequence = segments["begins_spell"].to_numpy(dtype=bool)
        before, after = (
            np.stack(segments[side].to_list()) for side in ("before", "after")
        )
        initial_probs = np.where(
            starts_sequence[:, None], self.start, before @ self.moves
        )
        emission_probs = self.shows.T[symbols]

        forward = np.empty_like(emission_probs)
        scale = np.empty((len(emission_probs), 1))
        for step, indices in enumerate(indices_by_step):
            joint = (
                forward[indices - 1] @ self.moves if step else initial_probs
            ) * emission_probs[indices]
            scale[indices] = joint.sum(axis=1, keepdims=True)
            forward[indices] = joint / scale[indices]

        backward = np.empty_like(emission_probs)
        transition_weights = np.zeros_like(self.moves)
        backward[last_indices] = after / (forward[last_indices] * after).sum(
            axis=1, keepdims=True
        )
        for indices in reversed(indices_by_step[1:]):
            weighted_backward = (
                backward[indices] * emission_probs[indices] / scale[indices]
            )
            transition_weights += forward[indices - 1].T @ weighted_backward
            backward[indices - 1] = weighted_backward @ self.moves.T
        transition_weights += (
            before[~starts_sequence].T
            @ (backward * emission_probs / scale)[first_indices[~starts_sequence]]
        )

        posteriors = forward * backward
        start_counts = posteriors[first_indices[starts_sequence]].sum(axis=0)[:, None]
        emission_counts = [
            np.bincount(symbols, weights, SYMBOLS) for weights in posteriors.T
        ]
        return (
            posteriors,
            np.hstack([start_counts, transition_weights * self.moves, emission_counts]),
            np.log(scale).sum(),
        )


def _flatten_segments(
    segments: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the concatenated symbols, each segment's start index and the indices per time step."""
    lengths = segments["symbols"].map(len).to_numpy()
    first_indices = np.cumsum(lengths) - lengths
    indices_by_step = [
        first_indices[lengths > step] + step for step in range(lengths.max())
    ]
    return np.concatenate(segments["symbols"].to_list()), first_indices, indices_by_step


def _initial_model() -> HealthModel:
    """Build a model with persistent states, each slower and more defect-prone than the last."""
    bins = np.arange(len(PACE_EDGES) + 1)
    emissions = [
        np.outer(np.exp(-np.abs(bins - center_bin)), [1000 - defects, defects]).ravel()
        for center_bin, defects in [(1.5, 50), (3, 80), (6, 150)]
    ]
    start = [[60], [35], [5]]
    transitions = [[94, 4, 2], [1, 96, 3], [5, 5, 90]]
    return HealthModel.from_counts(np.hstack([start, transitions, emissions]))


def _median_cycle_times(valid_events: DataFrame) -> DataFrame:
    """Return each machine's median cycle time, accurate to within 0.25%."""
    log_time_bin = (F.rint(F.log("cycle_time_sec") * 200) / 200).alias("level")
    counts = (
        valid_events.where(is_running()).groupBy(*MACHINE_KEYS, log_time_bin).count()
    )
    medians = with_median(counts, MACHINE_KEYS, "level", "median")
    return medians.groupBy(*MACHINE_KEYS).agg(F.exp(F.max("median")).alias("usual_sec"))


def build_cycle_segments(valid_events: DataFrame, max_cycles: int = 4096) -> DataFrame:
    """Group production cycles into segments, each with arrays of ``cycles`` and ``symbols``."""
    is_reset = is_maintenance() | is_breakdown()
    pace = F.col("cycle_time_sec") / F.col("usual_sec")
    pace_bin = sum((pace >= edge).cast("int") for edge in PACE_EDGES)
    cycles = (
        machine_timelines(valid_events.where(is_running() | is_reset))
        .scan(
            spell=RunningSum(is_reset.cast("int")),
            place=RunningSumWithReset(is_running().cast("int"), is_reset),
        )
        .rows.where(is_running())
        .join(materialize_join_side(_median_cycle_times(valid_events)), MACHINE_KEYS)
        .withColumn("symbol", 2 * pace_bin + has_defects().cast("int"))
    )
    segments = cycles.groupBy(
        *MACHINE_KEYS,
        "spell",
        F.floor((F.col("place") - 1) / max_cycles).alias("stretch"),
    ).agg(F.sort_array(F.collect_list(F.struct(*TIME_ORDER, "symbol"))).alias("cycles"))
    return segments.withColumns(
        {
            "begins_spell": F.col("stretch") == 0,
            "is_whole_spell": (F.col("stretch") == 0) & (F.size("cycles") < max_cycles),
            "symbols": F.col("cycles.symbol"),
        }
    )


def with_boundary_probabilities(segments: DataFrame, model: HealthModel) -> DataFrame:
    """Add each segment's boundary probabilities, computed from the rest of its sequence.

    ``before`` is the distribution of the preceding state, given all earlier cycles. ``after`` is
    proportional to the likelihood of all later cycles, given each possible last state.
    """

    def compute_transfer_matrices(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            flat_transfers = model.transfers(batch).reshape(len(batch), -1)
            yield batch[_SEGMENT_KEYS].assign(transfer=list(flat_transfers))

    split_sequences = segments.where(~F.col("is_whole_spell")).select(
        *_SEGMENT_KEYS, "begins_spell", "symbols"
    )
    key_schema = split_sequences.select(*_SEGMENT_KEYS).schema
    vector_type = ArrayType(DoubleType())
    boundary_probs = (
        split_sequences.mapInPandas(
            compute_transfer_matrices, build_schema(key_schema, transfer=vector_type)
        )
        .groupBy(*MACHINE_KEYS, "spell")
        .applyInPandas(
            _compute_boundary_probabilities,
            build_schema(key_schema, before=vector_type, after=vector_type),
        )
    )
    uniform = F.lit([1 / len(STATES)] * len(STATES))
    whole_sequences = segments.where("is_whole_spell").withColumns(
        {"before": uniform, "after": uniform}
    )
    return whole_sequences.unionByName(
        segments.where(~F.col("is_whole_spell")).join(boundary_probs, _SEGMENT_KEYS)
    )


def _compute_boundary_probabilities(spell: pd.DataFrame) -> pd.DataFrame:
    def propagate(transfers: np.ndarray) -> list[np.ndarray]:
        vectors = [np.full(len(STATES), 1 / len(STATES))]
        for transfer in transfers[:-1]:
            product = vectors[-1] @ transfer
            vectors.append(product / product.sum())
        return vectors

    spell = spell.sort_values("stretch")
    transfers = np.stack(spell["transfer"].to_list()).reshape(
        -1, len(STATES), len(STATES)
    )
    after = propagate(transfers[::-1].transpose(0, 2, 1))[::-1]
    return spell[_SEGMENT_KEYS].assign(before=propagate(transfers), after=after)


def _expected_counts(
    model: HealthModel, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for segments in batches:
        posteriors, counts, log_likelihood = model.explain(segments)
        values = np.append(counts, [log_likelihood, len(posteriors)])
        yield pd.DataFrame({"slot": np.arange(len(values)), "value": values})


def fit_health_model(
    segments: DataFrame, min_gain: float = 1e-3, max_steps: int = 200
) -> HealthModel:
    """Run Baum-Welch until the log likelihood per cycle improves by less than ``min_gain``."""
    model = _initial_model()
    previous_avg_log_likelihood = -np.inf
    for _ in range(max_steps):
        evidence = with_boundary_probabilities(segments, model).select(
            *_EVIDENCE_COLUMNS
        )
        batch_stats = evidence.mapInPandas(
            partial(_expected_counts, model), "slot int, value double"
        )
        totals = sorted(batch_stats.groupBy("slot").sum("value").collect())
        if not totals:
            return model
        *counts, log_likelihood, cycle_count = (value for _, value in totals)
        model = HealthModel.from_counts(np.reshape(counts, (len(STATES), -1)))
        if log_likelihood / cycle_count - previous_avg_log_likelihood < min_gain:
            return model
        previous_avg_log_likelihood = log_likelihood / cycle_count
    raise ArithmeticError(f"the fit did not settle within {max_steps} steps")


def infer_health_states(segments: DataFrame, model: HealthModel) -> DataFrame:
    """Return each cycle's ailing probability, most likely state and whether it enters ailing."""

    @F.pandas_udf("states array<long>, chances array<double>")
    def decode(batch: pd.DataFrame) -> pd.DataFrame:
        posteriors, _, _ = model.explain(batch)
        split_indices = np.cumsum(batch["symbols"].map(len).to_numpy())[:-1]
        flat_columns = {
            "states": posteriors.argmax(axis=1),
            "chances": posteriors[:, AILING].clip(0, 1),
        }
        return pd.DataFrame(
            {
                name: np.split(values, split_indices)
                for name, values in flat_columns.items()
            }
        )

    with_boundaries = with_boundary_probabilities(segments, model)
    decoded = with_boundaries.withColumn(
        "decoded", decode(F.struct(*_EVIDENCE_COLUMNS))
    )
    decoded = checkpoint_dataframe(
        decoded.select(*_SEGMENT_KEYS, "cycles", "decoded.*")
    )
    boundary_states = decoded.select(
        *MACHINE_KEYS,
        "spell",
        (F.col("stretch") + 1).alias("stretch"),
        F.element_at("states", -1).alias("state_before"),
    )
    # A sequence's first cycle has no previous state, so a machine can re-enter ailing after a repair.
    previous_states = F.array_prepend("states", F.col("state_before"))
    enters_ailing = (F.col("states") == AILING) & ~F.col("before").eqNullSafe(AILING)
    return (
        decoded.join(boundary_states, _SEGMENT_KEYS, "left")
        .withColumn("before", F.slice(previous_states, 1, F.size("states")))
        .select(
            *MACHINE_KEYS,
            F.inline(F.arrays_zip("cycles", "chances", "states", "before")),
        )
        .select(
            "cycles.event_id",
            *MACHINE_KEYS,
            "cycles.event_time",
            F.col("chances").alias("ailing_probability"),
            F.lit(STATES)[F.col("states")].alias("state"),
            enters_ailing.alias("turns_ailing"),
        )
    )
