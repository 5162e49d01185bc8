"""Range-partition a corpus by id into shards with roughly equal amounts of text.

Spark's built-in range partitioning balances rows instead of bytes, and resamples bounds every run.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemetrics.functions.literals import array_literal
from linemetrics.llm.batches import (
    doc_id_as_long,
    configure_arrow_batch_size,
    sanitize_text,
)
from linemetrics.llm.ragged import runs
from linemetrics.session import cached

SHARD_BYTES = 32 << 20

# Caps the number of shard bounds and the sample used to pick them. Past this, shards get larger.
MAX_SHARDS = 100_000

_MIN_SHARD_BYTES = 4 << 20
_SAMPLES_PER_SHARD = 50


def _doc_sort_key() -> Column:
    """Return a key that sorts documents by id, nulls first, with the text hash as a tiebreaker."""
    return F.struct(doc_id_as_long(), F.xxhash64(sanitize_text()).alias("tie"))


@dataclass(frozen=True)
class Shards:
    """Shard upper bounds: the sort key of each shard's last document, in ascending order."""

    ends: list[dict]

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> "Shards":
        """Plan shards of about ``shard_bytes``, or smaller ones if cores would otherwise be idle.

        Bounds come from a hash-based sample weighted by text size, so they are deterministic.
        """
        size = F.octet_length(sanitize_text()) + 1
        with cached(
            docs.select(_doc_sort_key().alias("position"), size.alias("size"))
        ) as sizes:
            total_bytes, max_key = sizes.agg(F.sum("size"), F.max("position")).first()
            if not total_bytes:
                return cls([])
            cores = docs.sparkSession.sparkContext.defaultParallelism
            n_shards = max(
                math.ceil(total_bytes / shard_bytes),
                min(cores, total_bytes // _MIN_SHARD_BYTES),
            )
            bounds = _compute_shard_bounds(
                sizes, total_bytes, min(n_shards, MAX_SHARDS)
            )
        return cls(
            [bound for bound in bounds if bound != max_key.asDict()]
            + [max_key.asDict()]
        )

    def __len__(self) -> int:
        return max(len(self.ends), 1)

    def number(self) -> Column:
        """Return each document's shard id, found by binary search over the bounds."""
        bounds = self._ends()
        steps = F.lit([2**bit for bit in reversed(range(len(self).bit_length()))])

        def count_bounds_below(sort_key: Column) -> Column:
            def advance(acc: Column, step: Column) -> Column:
                return acc + F.when(
                    F.get(bounds, acc + step - 1) < sort_key, step
                ).otherwise(0)

            return F.aggregate(steps, F.lit(0), advance)

        # Pass the sort key as a lambda argument so it is evaluated once rather than at every step.
        return F.transform(F.array(_doc_sort_key()), count_bounds_below)[0].alias(
            "shard"
        )

    def is_last(self) -> Column:
        """Return whether a document is the last in its shard, or a duplicate of the last."""
        return F.get(self._ends(), self.number()) == _doc_sort_key()

    def arranged(self, docs: DataFrame, *columns: Column) -> DataFrame:
        """Return ``shard``, ``doc_id``, ``text`` and ``columns``, one sorted partition per shard."""
        configure_arrow_batch_size(docs.sparkSession)
        rows = docs.select(self.number(), doc_id_as_long(), sanitize_text(), *columns)
        partitioned = rows.repartitionById(len(self), "shard")
        return partitioned.sortWithinPartitions("doc_id", F.xxhash64("text"))

    def _ends(self) -> Column:
        return array_literal(self.ends, "struct<doc_id: long, tie: long>")


def _compute_shard_bounds(
    sizes: DataFrame, total_bytes: int, n_shards: int
) -> list[dict]:
    """Return distinct sort keys that split ``total_bytes`` into about ``n_shards`` equal ranges."""
    if n_shards == 1:
        return []
    bytes_per_sample = max(total_bytes // (n_shards * _SAMPLES_PER_SHARD), 1)
    sampled_docs = sizes.where(
        F.pmod(F.xxhash64("position"), F.lit(bytes_per_sample)) < F.col("size")
    )
    weight = F.sum(F.greatest("size", F.lit(bytes_per_sample))).alias("weight")
    samples = (
        sampled_docs.groupBy("position.doc_id", "position.tie").agg(weight).toArrow()
    )
    sort_order = [("doc_id", "ascending"), ("tie", "ascending")]
    samples = samples.take(
        pc.sort_indices(samples, sort_order, null_placement="at_start")
    )
    weights = samples["weight"].to_numpy()
    shard_ids = (np.cumsum(weights) - weights / 2) // (weights.sum() / n_shards)
    return samples.drop_columns("weight").take(runs(shard_ids)[1:-1] - 1).to_pylist()
