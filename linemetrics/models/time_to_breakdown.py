"""Expected time to the next breakdown, from a per-machine Markov chain of statuses."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemetrics.functions.events import is_breakdown
from linemetrics.functions.shipping import shipped
from linemetrics.operators.events import machine_timelines
from linemetrics.operators.scans import RunningMax, Lag
from linemetrics.schemas import MACHINE_KEYS


@shipped
def _time_to_absorption(moves: list[dict]) -> list[dict]:
    """Solve one Markov chain. Statuses with no outgoing transitions are absorbing (breakdowns)."""
    status_index = {
        code: i
        for i, code in enumerate(
            sorted({transition["status_code"] for transition in moves})
        )
    }
    visits = np.zeros(len(status_index), dtype=np.int64)
    total_sec = np.zeros(len(status_index))
    transition_counts = np.zeros((len(status_index), len(status_index)), dtype=np.int64)
    for transition in moves:
        row = status_index[transition["status_code"]]
        visits[row] += transition["events"]
        total_sec[row] += transition["seconds"]
        if transition["next_status"] in status_index:
            transition_counts[row, status_index[transition["next_status"]]] = (
                transition["events"]
            )
    expected_sec = np.linalg.solve(np.diag(visits) - transition_counts, total_sec)
    return [
        {"status_code": code, "event_count": visits[i], "expected_sec": expected_sec[i]}
        for code, i in status_index.items()
    ]


def expected_time_to_breakdown(valid_events: DataFrame) -> DataFrame:
    """Return the expected seconds until the next breakdown for each machine and status.

    Events after a machine's last breakdown are excluded. The rest are aggregated into transition
    counts in Spark, so the linear system has no more rows than the status table.
    """

    @F.pandas_udf(
        "array<struct<status_code long, event_count long, expected_sec double>>"
    )
    def solve_chains(chains: pd.Series) -> pd.Series:
        return chains.map(_time_to_absorption)

    events = (
        machine_timelines(valid_events)
        .reversed()
        .scan(next_status=Lag("status_code"), breaks_later=RunningMax(is_breakdown()))
        .rows
    )
    transition = F.struct("status_code", "next_status", "events", "seconds")
    chains = (
        events.where(F.col("breaks_later") & ~is_breakdown())
        .groupBy(*MACHINE_KEYS, "status_code", "next_status")
        .agg(
            F.count("*").alias("events"),
            F.sum("cycle_time_sec").cast("double").alias("seconds"),
        )
        .groupBy(*MACHINE_KEYS)
        .agg(F.sort_array(F.collect_list(transition)).alias("moves"))
    )
    return chains.select(*MACHINE_KEYS, F.inline(solve_chains("moves")))
