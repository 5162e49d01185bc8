"""Quality filtering with adaptive thresholds per language and source.

Typical word lengths and symbol ratios vary by language and by source (e.g. forums vs. manuals).
Each signal is therefore summarized in a quantile sketch per language and source, and a document is
rejected if any of its signals is an outlier within its group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemetrics.llm.batches import ROW_COLUMN, pack_row, unpack_row, map_text_batches
from linemetrics.llm.quantile_sketch import (
    merge_sketches,
    estimate_quantiles,
    build_sketches,
)
from linemetrics.llm.ragged import (
    get_string_buffers,
    factorize,
    lengths_to_offsets,
    parent_indices,
    segment_sums,
)
from linemetrics.llm.words import (
    count_words,
    has_letter,
    split_words,
    drop_empty_strings,
)
from linemetrics.operators.keys import materialize_join_side
from linemetrics.session import checkpoint_dataframe

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_COUNTS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_upper_words long, n_letterless_words long, "
    "n_doubled_words long, n_lines long, n_dup_lines long, n_repeat_words long"
)


@dataclass(frozen=True)
class QualityRule:
    """A quality signal, defined as the ratio of two counts, and its outlier tolerance.

    ``leeway`` is the minimum distance between a threshold and its quartile. It matters for signals
    that are 0 in nearly every document, where a single symbol must not count as an outlier.
    """

    name: str
    count: str
    per: str
    leeway: float
    has_minimum: bool = False

    def signal(self) -> Column:
        """Return the signal value, or null for a text with no words."""
        return F.try_divide(self.count, self.per)


DEFAULT_RULES = (
    QualityRule("word_length", "word_chars", "n_words", leeway=1.5, has_minimum=True),
    QualityRule("symbols", "n_symbols", "n_words", leeway=0.1),
    QualityRule("upper_case", "n_upper_words", "n_words", leeway=0.2),
    QualityRule("letterless_words", "n_letterless_words", "n_words", leeway=0.2),
    QualityRule("doubled_words", "n_doubled_words", "n_words", leeway=0.2),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", leeway=0.3),
    QualityRule("repeated_words", "n_repeat_words", "n_words", leeway=0.2),
)


def with_quality_counts(docs: DataFrame) -> DataFrame:
    """Add the counts used by the quality signals (all 0 for an empty text) and ``base_failed``.

    Only lines containing a word are counted, and a line is a duplicate if it equals an earlier
    one. A doubled word equals the previous word; a repeated word is part of an 8-gram that occurs
    more than once in the text. Regardless of its group, a document fails the base rule if it has
    fewer than 20 words or more than 30% repeated words.
    """
    too_short = F.col("n_words") < MIN_WORDS
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return map_text_batches(docs, _compute_quality_counts, _COUNTS_SCHEMA).withColumn(
        "base_failed", too_short | too_repetitive
    )


def build_signal_sketches(
    counts_df: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Build a sketch per ``lang``, ``source`` and ``rule`` from documents passing the base rule."""
    signals = (
        F.struct(F.lit(rule.name).alias("rule"), rule.signal().alias("value"))
        for rule in rules
    )
    values = counts_df.where(~F.col("base_failed")).select(
        "lang", "source", F.inline(F.array(*signals))
    )
    return build_sketches(values, ["lang", "source", "rule"], F.col("value"))


def compute_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    iqr_multiplier: float = 3.0,
    min_docs: int = 50,
) -> DataFrame:
    """Compute ``limits``, a map of rule to ``low`` and ``high``, per ``lang`` and ``source``.

    Thresholds lie ``iqr_multiplier`` interquartile ranges outside the quartiles, so clean groups
    lose no documents and up to 25% outliers have little effect. Groups with fewer than
    ``min_docs`` documents fall back to language-level thresholds, or to corpus-level ones if the
    language is also too small. Null is treated as a regular language or source value.
    ``sketches`` may be a union of sketches from several runs.
    """
    sketches = checkpoint_dataframe(sketches)
    groups = sketches.select("lang", "source", "rule").distinct()
    scopes = {
        "own": ["lang", "source", "rule"],
        "language": ["lang", "rule"],
        "corpus": ["rule"],
    }
    for scope, keys in scopes.items():
        quartiles = estimate_quantiles(
            merge_sketches(sketches, keys), keys, lower=0.25, upper=0.75
        )
        eligible = quartiles.where(
            F.col("count") >= (1 if scope == "corpus" else min_docs)
        )
        join_key = F.struct(*keys)
        scope_quartiles = eligible.select(
            join_key.alias("key"), F.struct("lower", "upper").alias(scope)
        )
        groups = groups.join(scope_quartiles, join_key == F.col("key"), "left").drop(
            "key"
        )

    q1, q3 = (F.coalesce(*scopes)[field] for field in ("lower", "upper"))

    def build_bounds(rule: QualityRule) -> Column:
        margin = F.greatest(iqr_multiplier * (q3 - q1), F.lit(rule.leeway))
        low = q1 - margin if rule.has_minimum else F.lit(0.0)
        bounds = F.struct(low.alias("low"), (q3 + margin).alias("high"))
        return F.when(F.col("rule") == rule.name, bounds)

    entries = F.collect_list(F.struct("rule", F.coalesce(*map(build_bounds, rules))))
    return groups.groupBy("lang", "source").agg(
        F.map_from_entries(entries).alias("limits")
    )


def apply_quality_rules(
    counts_df: DataFrame,
    thresholds: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
) -> DataFrame:
    """Add ``broken_rules`` and ``kept``, which is true if all rules and the base rule pass.

    Groups missing from ``thresholds`` are checked against the base rule only.
    """

    def flag_violation(rule: QualityRule) -> Column:
        bounds = F.col("limits")[rule.name]
        return F.when(
            ~F.col("signals")[rule.name].between(bounds.low, bounds.high), rule.name
        )

    group_key = F.struct("lang", "source").alias("group")
    signals = F.struct(*(rule.signal().alias(rule.name) for rule in rules)).alias(
        "signals"
    )
    evaluated_df = (
        counts_df.select(pack_row(counts_df), group_key, signals, "base_failed")
        .join(
            materialize_join_side(thresholds.select(group_key, "limits")),
            "group",
            "left",
        )
        .withColumn(
            "broken_rules", F.array_compact(F.array(*map(flag_violation, rules)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    )
    return unpack_row(evaluated_df, "broken_rules", "kept")


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Fit thresholds on ``docs`` and return the documents that pass. Scans the texts twice."""
    counts_df = with_quality_counts(
        docs.select(pack_row(docs), "text", "lang", "source")
    )
    thresholds = compute_thresholds(build_signal_sketches(counts_df, rules), rules)
    return unpack_row(
        apply_quality_rules(counts_df, thresholds, rules)
        .where("kept")
        .select(ROW_COLUMN)
    )


def _compute_quality_counts(texts: pa.Array) -> list[np.ndarray]:
    words, offsets = split_words(texts)
    codes, unique_words = factorize(words)
    data, byte_offsets = get_string_buffers(unique_words)
    word_stats = [
        pc.utf8_length(unique_words).to_numpy(),
        segment_sums(np.isin(np.arange(256), list(SYMBOLS))[data], byte_offsets),
        pc.utf8_is_upper(unique_words).to_numpy(zero_copy_only=False),
        ~has_letter(unique_words),
    ]
    totals = [segment_sums(values[codes], offsets) for values in word_stats]
    doc_word_keys = parent_indices(offsets) << 32 | codes
    totals.append(segment_sums(np.diff(doc_word_keys, prepend=-1) == 0, offsets))
    return [
        np.diff(offsets),
        *totals,
        *_count_lines(texts),
        _count_repeated_words(doc_word_keys, offsets),
    ]


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's lines that contain a word, and how many duplicate an earlier line."""
    lines, offsets = drop_empty_strings(pc.split_pattern(texts, "\n"))
    has_words = count_words(lines) > 0
    doc_line_keys = (parent_indices(offsets) << 32 | factorize(lines)[0])[has_words]
    n_lines = segment_sums(has_words, offsets)
    return n_lines, n_lines - np.bincount(
        np.unique(doc_line_keys) >> 32, minlength=len(texts)
    )


def _count_repeated_words(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words in each text that belong to an n-gram repeated within that text.

    N-grams are assigned collision-free ids by prefix doubling. Codes must not be shared between
    texts, so that an n-gram crossing a text boundary never matches another.
    """
    ngram_ids, width = factorize(codes)[0], 1
    while width < REPEAT_WINDOW_WORDS:
        step = min(width, REPEAT_WINDOW_WORDS - width)
        ngram_ids = factorize(
            ngram_ids[:-step].astype(np.int64) << 32 | ngram_ids[step:]
        )[0]
        width += step
    is_repeat_start = np.zeros(len(codes) + width - 1, bool)
    is_repeat_start[width - 1 :][: len(ngram_ids)] = (
        np.bincount(ngram_ids)[ngram_ids] > 1
    )
    prefix_sums = lengths_to_offsets(is_repeat_start)
    return segment_sums(prefix_sums[width:] > prefix_sums[:-width], offsets)
