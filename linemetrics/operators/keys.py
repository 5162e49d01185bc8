"""Helpers for joins, key uniqueness and surrogate ids, since Parquet has no key constraints."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemetrics.operators.scans import RunningSum
from linemetrics.operators.sequences import Sequences
from linemetrics.session import checkpoint_dataframe, get_shuffle_partitions

# Maximum row count for broadcasting a DataFrame of keys or statistics.
MAX_BROADCAST_ROWS = 500_000

# A DataFrame of stored rows, or a reader that loads them given (id_column, min_id, max_id).
StoredSource = DataFrame | Callable[[str, int | None, int | None], DataFrame]


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count``, an upper bound, is within the broadcast limit."""
    return F.broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def prepare_semi_join_keys(keys_df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast semi join keys if ``row_count``, an upper bound, is small; else deduplicate."""
    return (
        F.broadcast(keys_df) if row_count <= MAX_BROADCAST_ROWS else keys_df.distinct()
    )


def materialize_join_side(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint if it is small enough.

    Adaptive query execution (AQE) would only switch to a broadcast after shuffling the large side.
    Larger inputs fall back to a shuffle join, where AQE splits skewed partitions. It could not do
    that if this side came directly from an aggregation on the join keys.
    """
    rows = checkpoint_dataframe(rows)
    return broadcast_if_small(rows, rows.count())


def first_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by key, keeping the lowest ``order``. Partial aggregation reduces the shuffle."""
    value_struct = F.struct(*(name for name in rows.columns if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(F.min_by(value_struct, order).alias("first"))
    return deduplicated.select(*keys, "first.*").select(*rows.columns)


def duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``count``, ignoring keys that contain a null."""
    return (
        rows.dropna(subset=list(keys)).groupBy(*keys).count().where(F.col("count") > 1)
    )


def stored_ids(rows: DataFrame, stored: StoredSource, id_column: str) -> DataFrame:
    """Return stored ids to join against, including at least those that also occur in ``rows``.

    New ids are usually higher than stored ones, so the range filter prunes nearly all stored
    files. For a small batch, a broadcast semi join filters the remaining ids without a shuffle.
    """
    ids = F.col(id_column)
    id_count, min_id, max_id = rows.agg(F.count(ids), F.min(ids), F.max(ids)).first()
    if not isinstance(stored, DataFrame):
        stored = stored(id_column, min_id, max_id)
    ids_in_range = stored.select(ids).where(ids.between(min_id, max_id))
    if id_count > MAX_BROADCAST_ROWS:
        return ids_in_range
    # Stored ids are unique, so the result is no larger than the batch and is safe to broadcast.
    return F.broadcast(
        ids_in_range.join(F.broadcast(rows.select(id_column)), id_column, "left_semi")
    )


def exclude_stored(rows: DataFrame, stored: StoredSource, id_column: str) -> DataFrame:
    """Return the rows whose id is not in ``stored``."""
    return rows.join(stored_ids(rows, stored, id_column), id_column, "left_anti")


def highest_id(rows: DataFrame, id_column: str) -> int:
    """Return the maximum id, or 0 for an empty table."""
    return rows.agg(F.max(id_column)).first()[0] or 0


def with_increasing_ids(
    rows: DataFrame, name: str, order: str, after: int
) -> DataFrame:
    """Add sequential ids starting at ``after + 1``, ordered by a unique integer column."""
    # A literal key would be optimised away, turning hash joins on it into nested loop joins.
    sequence = Sequences.of(
        rows.withColumn("_all", F.col(order) * 0), ["_all"], [order]
    )
    numbered = sequence.scan(_number=RunningSum(F.lit(1))).rows
    return numbered.select(*rows.columns, (F.col("_number") + after).alias(name))


def with_unique_ids(
    rows: DataFrame, name: str, keys: Sequence[str], after: int
) -> DataFrame:
    """Add unique, unordered ids above ``after``, with few gaps, to rows with unique ``keys``.

    Rows are hashed into ``n`` buckets, each of which assigns ids with a stride of ``n``. This
    avoids a count and a global sort, and is deterministic across task retries.
    """
    num_buckets = 8 * get_shuffle_partitions(rows.sparkSession)
    row_index = (
        F.row_number().over(Window.partitionBy("_lane").orderBy(*keys)).cast("long") - 1
    )
    return (
        rows.withColumn("_lane", F.pmod(F.xxhash64(*keys), F.lit(num_buckets)))
        .withColumn(name, row_index * num_buckets + F.col("_lane") + (after + 1))
        .drop("_lane")
    )
