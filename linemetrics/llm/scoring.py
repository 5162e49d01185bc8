"""Score texts with a context-mixing model trained on a whole corpus.

:mod:`.bit_model` makes predictions from the sharded counts in :mod:`.context_table`. This module
uses Spark to count the corpus's units, compute each distinct unit's bit cost, and look up the cost
of every word. A unigram model with add-one smoothing over the same words serves as a baseline.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemetrics.llm.batches import (
    pack_row,
    split_batches,
    sanitize_text,
    unpack_row,
    map_text_batches,
)
from linemetrics.llm.bit_model import encode_prefixes, prefix_codes_to_units
from linemetrics.llm.context_table import (
    CONTEXTS_PER_SHARD,
    ContextTable,
    count_contexts,
    fit_parameters,
    with_bit_costs,
)
from linemetrics.llm.ragged import (
    to_list_array,
    factorize,
    lengths_to_offsets,
    segment_sums,
)
from linemetrics.llm.words import Vocabulary, lookup_word_indices, split_words
from linemetrics.sources.files import written_out

# Up to this many of the most frequent short words, and as many prefixes, are sent to every task.
# All other units are looked up with a join.
MAX_COMMON_WORDS = 500_000
MAX_COMMON_WORD_LENGTH = 64

_UNIT_KEYS = ["unit", "is_opening"]

_LOOKUP_SCHEMA = (
    "n_tokens long, n_bytes long, n_known long, log_counts double, bits double, "
    "rare_words array<binary>, rare_openings array<binary>"
)


@dataclass(frozen=True)
class TextModel:
    """A trained model. ``units`` holds the ``count`` and the ``bits`` of each training ``unit``.

    A unit is a prefix if ``is_opening`` is true, and a word otherwise. ``contexts`` and
    ``parameters`` are used to compute the bit costs of unseen units.
    """

    contexts: ContextTable
    parameters: np.ndarray
    units: DataFrame
    n_texts: int
    n_tokens: int
    n_types: int


def train_model(docs: DataFrame, shard_contexts: int = CONTEXTS_PER_SHARD) -> TextModel:
    """Train a model on every word of every text, lowercasing ASCII letters.

    The end of a text counts as a token, and rows are not deduplicated. With empty input, every bit
    has probability 0.5. Exact counts are stored for every word and context, so the model grows
    with the corpus. Each task holds about ``shard_contexts`` contexts and trains one mixer.
    """
    partial_counts = docs.select(sanitize_text()).mapInArrow(
        _count_units, "unit binary, is_opening boolean, count long"
    )
    units = partial_counts.groupBy("unit", "is_opening").agg(
        F.sum("count").alias("count")
    )
    units = written_out(units, "text-units")
    stats = units.groupBy("is_opening").agg(F.struct(F.count("*"), F.sum("count")))
    stats = {True: (0, 0), False: (0, 0), **dict(stats.collect())}
    (_, n_tokens), (n_distinct_words, n_words) = stats[True], stats[False]

    contexts = count_contexts(units, shard_contexts)
    parameters = fit_parameters(contexts)
    units = written_out(with_bit_costs(units, contexts, parameters), "unit-costs")
    n_texts = n_tokens - n_words
    n_types = n_distinct_words + (n_texts > 0)
    return TextModel(contexts, parameters, units, n_texts, n_tokens, n_types)


def score_texts(
    docs: DataFrame, model: TextModel, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Replace ``text`` with its likelihood scores under the model.

    ``score`` is the log10 probability of the words and the end-of-text token, and ``bits_per_byte``
    is the equivalent code length per encoded byte. ``base_score`` is the unigram model's log10
    probability, or 0 if it was trained on no texts. ``n_known`` counts how many of the ``n_tokens``
    were seen in training. An empty text has only the end-of-text token. ``max_common_words`` does
    not affect results beyond floating-point rounding.
    """
    common_words = _most_frequent_units(
        model.units.where(~F.col("is_opening")), max_common_words
    )
    common_prefixes = _most_frequent_units(
        model.units.where("is_opening"), max_common_words
    ).drop_columns("count")
    lookup = _UnitLookup(common_words, common_prefixes, model.n_texts)
    rows = docs.select(pack_row(docs, without=["text"]), "text")
    rows = map_text_batches(rows, lookup.totals, _LOOKUP_SCHEMA).drop("text")
    rows = written_out(
        rows.withColumn("number", F.monotonically_increasing_id()), "word-lookups"
    )
    rare_totals = _aggregate_rare_units(rows, model)

    def total(name: str) -> Column:
        return F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))

    log_normalizer = math.log10(model.n_tokens + model.n_types + 1)
    metrics = {
        "n_known": total("n_known"),
        "base_score": total("log_counts") - F.col("n_tokens") * log_normalizer,
        "score": -math.log10(2) * total("bits"),
        "bits_per_byte": total("bits") / F.col("n_bytes"),
    }
    scored = rows.join(rare_totals, "number", "left").withColumns(metrics)
    return unpack_row(scored, "n_tokens", *metrics)


def _aggregate_rare_units(rows: DataFrame, model: TextModel) -> DataFrame:
    """Sum rare-unit metrics per text, first computing bit costs for units unseen in training."""

    def explode_units(column: str, is_opening: bool) -> DataFrame:
        unit = F.explode(column).alias("unit")
        return rows.select("number", unit, F.lit(is_opening).alias("is_opening"))

    word_count = F.when(~F.col("is_opening"), F.col("count"))
    subtotals = (
        explode_units("rare_words", is_opening=False)
        .union(explode_units("rare_openings", is_opening=True))
        .join(model.units, _UNIT_KEYS, "left")
        .groupBy(
            "number", F.when(F.isnull("bits"), F.struct(*_UNIT_KEYS)).alias("unseen")
        )
        .agg(
            F.count("*").alias("times"),
            F.count(word_count).alias("n_known"),
            F.sum(F.log10(word_count + 1)).alias("log_counts"),
            F.sum("bits").alias("bits"),
        )
    )
    subtotals = written_out(subtotals, "rare-units")
    unseen = subtotals.where(F.isnotnull("unseen")).select(
        "number", "times", "unseen.*"
    )
    distinct_unseen = written_out(unseen.select(*_UNIT_KEYS).distinct(), "unseen-units")
    costs = written_out(
        with_bit_costs(distinct_unseen, model.contexts, model.parameters),
        "unseen-costs",
    )
    unseen_bits = unseen.join(costs, _UNIT_KEYS).select(
        "number", F.expr("times * bits AS bits")
    )
    totals = (
        F.sum(name).alias(f"rare_{name}") for name in ("n_known", "log_counts", "bits")
    )
    return (
        subtotals.unionByName(unseen_bits, allowMissingColumns=True)
        .groupBy("number")
        .agg(*totals)
    )


@dataclass(frozen=True)
class _UnitLookup:
    """Task-local lookup tables for scoring common words and prefixes without a join."""

    common: pa.Table
    openings: pa.Table
    n_texts: int

    def totals(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        """Return per-text sums over end tokens and common units, plus the rare units to join."""
        words, offsets = _split_lowercase_words(texts)
        codes, uniques = factorize(words)
        word_indices = lookup_word_indices(self.common["word"], uniques)[codes]
        is_rare = word_indices < 0

        def sum_per_text(common_values: np.ndarray) -> np.ndarray:
            return segment_sums(
                np.append(common_values, 0)[word_indices], offsets, np.float64
            )

        prefixes, token_offsets = encode_prefixes(words, offsets)
        codes, uniques = factorize(prefixes)
        uniques = prefix_codes_to_units(uniques)
        prefix_indices = lookup_word_indices(self.openings["word"], uniques)[codes]
        prefix_bits = np.append(self.openings["bits"].to_numpy(), 0)[prefix_indices]
        unmatched = np.flatnonzero(prefix_indices < 0)
        n_tokens = np.diff(token_offsets)
        return [
            n_tokens,
            segment_sums(pc.binary_length(words).to_numpy(), offsets) + n_tokens,
            segment_sums(~is_rare, offsets) + (self.n_texts > 0),
            sum_per_text(np.log10(self.common["count"].to_numpy() + 1))
            + math.log10(self.n_texts + 1),
            sum_per_text(self.common["bits"].to_numpy())
            + segment_sums(prefix_bits, token_offsets, np.float64),
            to_list_array(words.filter(is_rare), lengths_to_offsets(is_rare)[offsets]),
            to_list_array(
                uniques.take(codes[unmatched]),
                np.searchsorted(unmatched, token_offsets),
            ),
        ]


def _split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    return words.cast(pa.binary()), offsets


class _UnitCounter:
    """Pre-aggregates counts for one unit type within a task, so each unit is shuffled only once."""

    def __init__(self, is_opening: bool) -> None:
        self.is_opening = is_opening
        self.known = Vocabulary()
        self.counts = np.zeros(0, np.int64)

    def add(self, codes: np.ndarray, uniques: pa.Array) -> None:
        unit_ids, new_units = self.known.add(uniques)
        self.counts = np.pad(self.counts, (0, len(new_units)))
        self.counts[unit_ids] += np.bincount(codes)

    def batches(self) -> list[pa.RecordBatch]:
        prefix_flags = pa.repeat(self.is_opening, len(self.counts))
        table = pa.table(
            [self.known.words, prefix_flags, self.counts],
            ["unit", "is_opening", "count"],
        )
        return table.to_batches(max_chunksize=100_000)


def _count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    word_counter = _UnitCounter(False)
    prefix_counter = _UnitCounter(True)
    for batch in split_batches(batches):
        words, offsets = _split_lowercase_words(batch["text"])
        word_counter.add(*factorize(words))
        codes, uniques = factorize(encode_prefixes(words, offsets)[0])
        prefix_counter.add(codes, prefix_codes_to_units(uniques))
        if word_counter.known.is_full() or prefix_counter.known.is_full():
            yield from word_counter.batches() + prefix_counter.batches()
            word_counter = _UnitCounter(False)
            prefix_counter = _UnitCounter(True)
    yield from word_counter.batches() + prefix_counter.batches()


def _most_frequent_units(units: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` most frequent short units, using a count threshold to avoid a sort."""
    words = units.select(F.col("unit").alias("word"), "count", "bits")
    words = words.where(F.octet_length("word") <= MAX_COMMON_WORD_LENGTH)
    # A corpus of n words has fewer than sqrt(2n) distinct counts.
    histogram = words.groupBy("count").agg(F.count("*").alias("words"))
    cumulative_words = F.sum("words").over(Window.orderBy(F.desc("count")))
    over_limit = histogram.withColumn("words", cumulative_words).where(
        F.col("words") > limit
    )
    max_excluded_count = over_limit.agg(F.max("count")).first()[0] or 0
    return words.where(F.col("count") > max_excluded_count).toArrow().combine_chunks()
