"""Mix sources to target weights, sampling whole documents to fit exact word budgets.

Every document is included once per full pass over its source that fits in the source's target.
For the remaining budget, documents are counted by exact size, :mod:`.subset_sum` determines how
many of each size to sample, and a seeded hash selects which ones.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemetrics.llm.batches import ROW_COLUMN, pack_row, unpack_row, map_text_batches
from linemetrics.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    runs,
    segment_sums,
)
from linemetrics.llm.subset_sum import fit_budget
from linemetrics.llm.words import count_words
from linemetrics.operators.scans import RunningSum
from linemetrics.operators.sequences import Sequences
from linemetrics.session import checkpoint_dataframe

# Targets are computed on the driver, from one total per source.
MAX_SOURCES = 1_000_000

Source = str | None

_TARGETS_SCHEMA = (
    "source string, source_size long, target double, passes long, rest long"
)
_QUOTAS_SCHEMA = "source string, source_size long, target double, passes long, size long, lot long, extra long"

# The top hash bits assign a document's bucket (``lot``), so a common size is ranked in many tasks.
_BUCKET_BITS = 4


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` maps each source to its weight, defaulting to 0. If it is a sequence, it is cycled
    over the sources in code point order, with null last. The total budget is ``volume`` times the
    corpus size. Each source is capped at ``max_passes`` times its own size, and any excess is
    redistributed among the other sources by weight.
    """

    weights: Mapping[Source, float] | Sequence[float]
    volume: float = 1.0
    max_passes: int = 2
    seed: int = 0

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Compute the exact target size of each source from all source sizes."""
        raw_weights = self.weights
        if not isinstance(raw_weights, Mapping):
            sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
            raw_weights = dict(zip(sorted_sources, cycle(raw_weights)))
        weights = {
            source: _to_fraction(raw_weights[source])
            for source in sizes
            if raw_weights.get(source, 0) > 0
        }

        targets = dict.fromkeys(sizes, Fraction(0))
        budget = _to_fraction(self.volume) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        # Start with the sources that hit their cap first, so all their excess is redistributed.
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            uncapped_target = budget * weights[source] / remaining_weight
            targets[source] = min(
                uncapped_target, Fraction(self.max_passes * sizes[source])
            )
            budget -= targets[source]
            remaining_weight -= weights[source]
        return targets


def _to_fraction(number: float) -> Fraction:
    """Convert a number via its decimal string, so that 0.4 is exactly 2/5."""
    return Fraction(str(number))


def with_sizes(docs: DataFrame) -> DataFrame:
    """Add each text's ``size`` in words."""
    return map_text_batches(docs, lambda texts: [count_words(texts)], "size long")


def with_copy_counts(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add each document's number of ``copies``, and its source's ``source_size`` and ``target``.

    ``size`` may be in any unit, such as tokens; null counts as 0. A null ``source`` is treated as
    a regular source. Documents of size 0 are included only in full passes over their source. Rows
    with the same id are sampled individually, and which of them gets an extra copy is unspecified.
    """
    size = F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size")
    sample_hash = F.xxhash64(F.lit(config.seed), "doc_id")
    bucket = F.shiftright(sample_hash, 64 - _BUCKET_BITS).alias("lot")
    stratum_key = F.concat_ws(" ", "size", "lot", "source")
    source = F.col("source").cast("string")
    rows = sized_docs.select(
        pack_row(sized_docs), source, size, bucket, sample_hash.alias("draw")
    )
    counts = checkpoint_dataframe(rows.groupBy("source", "size", "lot").count())

    max_stratum_rows = counts.agg(F.max("count")).first()[0] or 0
    strata = Sequences.of(
        rows.withColumn("kind", stratum_key),
        ["kind"],
        ["draw"],
        max_key_rows=max_stratum_rows,
    )
    quotas = _compute_quotas(counts, config).withColumn("kind", stratum_key)
    copies = F.col("passes") + (F.col("place") <= F.col("extra")).cast("long")
    ranked = strata.scan(place=RunningSum(F.lit(1))).rows
    with_copies = ranked.join(quotas, "kind").withColumn("copies", copies)
    return unpack_row(with_copies, "source_size", "target", "copies")


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix by word count, emitting each document unchanged once per sampled copy."""
    sized_docs = with_sizes(
        docs.select(pack_row(docs), "doc_id", "source", "text")
    ).drop("text")
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return unpack_row(
        with_copy_counts(sized_docs, config).select(ROW_COLUMN, exploded_copies)
    )


def _compute_quotas(counts: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of full ``passes`` and ``extra`` copies per source, size and bucket."""
    totals = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("count")))
    sizes = dict(totals.limit(MAX_SOURCES + 1).collect())
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"a mix can weigh at most {MAX_SOURCES} sources")
    target_rows = []
    for source, target in config.targets(sizes).items():
        passes, remainder = divmod(round(target), max(sizes[source], 1))
        target_rows.append((source, sizes[source], float(target), passes, remainder))
    targets = counts.sparkSession.createDataFrame(target_rows, _TARGETS_SCHEMA)

    # A source of n words has fewer than sqrt(2n) + 1 distinct document sizes.
    def compute_source_quotas(buckets: pa.Table, source_target: pa.Table) -> pa.Table:
        buckets = buckets.sort_by([("size", "ascending"), ("lot", "ascending")])
        lengths = buckets["size"].to_numpy()
        bucket_counts = buckets["count"].to_numpy()
        extra = _allocate_extra_copies(
            lengths, bucket_counts, source_target["rest"][0].as_py(), config.seed
        )
        repeated_target = source_target.drop_columns("rest").take(
            np.zeros_like(bucket_counts)
        )
        bucket_columns = {"size": lengths, "lot": buckets["lot"], "extra": extra}
        return pa.table(
            dict(zip(repeated_target.column_names, repeated_target.columns))
            | bucket_columns
        )

    return (
        counts.groupBy("source")
        .cogroup(targets.groupBy("source"))
        .applyInArrow(compute_source_quotas, _QUOTAS_SCHEMA)
    )


def _allocate_extra_copies(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the sample count per bucket, exhausting each document length's buckets in order."""
    run_offsets = runs(lengths)
    unique_lengths = lengths[run_offsets[:-1]]
    available = segment_sums(counts, run_offsets)
    allocated = np.zeros_like(available)
    has_words = unique_lengths > 0
    allocated[has_words] = fit_budget(
        unique_lengths[has_words], available[has_words], budget, seed
    )
    run_indices = parent_indices(run_offsets)
    bucket_offsets = lengths_to_offsets(counts)
    return (
        allocated[run_indices]
        - (bucket_offsets[:-1] - bucket_offsets[run_offsets[run_indices]])
    ).clip(0, counts)
