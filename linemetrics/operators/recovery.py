"""Matching breakdowns with the machine's return to production."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemetrics.functions.clock import to_micros, period_index, add_micros
from linemetrics.operators.keys import prepare_semi_join_keys
from linemetrics.operators.scans import LastNonNull
from linemetrics.operators.sequences import Sequences
from linemetrics.schemas import MACHINE_KEYS

EVENT_REF_COLUMNS = ["event_id", *MACHINE_KEYS, "event_time"]

# The length of a timeline, as a multiple of the time allowed for a recovery.
_TIMELINE_LENGTH = 8


def prefilter_recovery_cycles(
    cycles: DataFrame, breakdowns: DataFrame, breakdown_count: int, within: timedelta
) -> DataFrame:
    """Some of the ``cycles``, including all up to ``within`` after their machine's breakdowns."""
    period = period_index("event_time", within)
    # A clash of hashes only lets a few more cycles through.
    own, following = (F.xxhash64(*MACHINE_KEYS, period + ahead) for ahead in (0, 1))
    reach = breakdowns.select(F.explode(F.array(own, following)).alias("reached"))
    return cycles.join(
        prepare_semi_join_keys(reach, 2 * breakdown_count),
        own == F.col("reached"),
        "left_semi",
    )


def with_recoveries(
    breakdowns: DataFrame, cycles: DataFrame, within: timedelta
) -> DataFrame:
    """Set each breakdown's ``recovered_at`` and ``recovery_event_id`` to its earliest recovery.

    That is the machine's first cycle that begins later by at most ``within``, or the recovery that
    the breakdown already names if that is earlier. Both kinds of row are merged into timelines and
    scanned from their ends, so no breakdown is paired with more than one cycle. A timeline holds
    one period of a machine and the cycles just after it, so a busy machine spreads over tasks.
    """
    length = _TIMELINE_LENGTH * max(within, timedelta(seconds=1))
    period = period_index("event_time", length)
    reached = F.sequence(
        period_index(add_micros("event_time", -to_micros(within)), length), period
    )
    offered = cycles.select(*EVENT_REF_COLUMNS, F.explode(reached).alias("period"))
    moments = breakdowns.withColumns(
        {"period": period, "is_breakdown": F.lit(True)}
    ).unionByName(
        offered.withColumn("is_breakdown", F.lit(False)), allowMissingColumns=True
    )
    # Sorting is fast when the first key's first bytes differ, which those of names seldom do.
    moments = moments.withColumn("timeline", F.xxhash64(*MACHINE_KEYS, "period"))
    as_recovery = F.struct(
        F.col("event_time").alias("recovered_at"),
        F.col("event_id").alias("recovery_event_id"),
    )
    # A cycle sorts before a breakdown of the same instant, so it cannot be its recovery.
    order = ["event_time", "is_breakdown", "event_id"]
    timelines = Sequences.of(moments, ["timeline", *MACHINE_KEYS, "period"], order)
    scanned = timelines.reversed().scan(
        next=LastNonNull(F.when(~F.col("is_breakdown"), as_recovery))
    )
    in_time = F.col("next.recovered_at") <= add_micros("event_time", to_micros(within))
    known = F.struct("recovered_at", "recovery_event_id")
    earliest = F.least(
        F.when(in_time, F.col("next")), F.when(F.col("recovered_at").isNotNull(), known)
    )
    matched = scanned.rows.where("is_breakdown").withColumn("earliest", earliest)
    return matched.select(
        *EVENT_REF_COLUMNS, "earliest.recovery_event_id", "earliest.recovered_at"
    )
