"""Tests for quality rules: text statistics, quantile sketch accuracy and document filtering."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linemetrics.llm import quality, quantile_sketch
from linemetrics.llm.queries import document_quality
from tests.builders import values
from tests.llm.corpora import (
    make_corpus_df,
    make_doc,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
    words_of,
)

pytestmark = pytest.mark.usefixtures("spark")

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return [
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    ]


def test_counts_match_reference_implementation():
    rng = Random(1)
    noisy_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", " "], k=n)) for n in range(150)
    ]
    rows = make_edge_case_docs() + [make_doc(100, text) for text in noisy_texts * 2]
    actual = values(
        quality.with_quality_counts(with_conflicting_columns(make_corpus_df(rows))),
        "text",
        *COUNT_COLUMNS,
    )
    assert len(actual) == len(rows)
    for text, *counts in actual:
        assert counts == compute_reference_counts(text)


def test_upper_case_letterless_and_doubled_words_are_counted_per_text():
    counts_df = quality.with_quality_counts(
        make_corpus_df([make_doc(1, "É! 12 so so so"), make_doc(2, "so So")]).coalesce(
            1
        )
    )
    actual = values(
        counts_df, "doc_id", "n_upper_words", "n_letterless_words", "n_doubled_words"
    )
    assert actual == [(1, 1, 1, 2), (2, 0, 0, 0)]


def test_merged_sketches_estimate_quantiles_within_error_bound(spark):
    samples = np.append(np.random.default_rng(0).lognormal(size=3000), np.zeros(500))
    samples_df = spark.createDataFrame(
        [("k", n % 7, float(x)) for n, x in enumerate(samples)]
    )
    partial_sketches_df = quantile_sketch.build_sketches(
        samples_df, ["_1", "_2"], F.col("_3")
    )
    merged_df = quantile_sketch.merge_sketches(partial_sketches_df, ["_1"])
    assert values(merged_df) == values(
        quantile_sketch.build_sketches(samples_df, ["_1"], F.col("_3"))
    )

    _, count, *estimates = quantile_sketch.estimate_quantiles(
        merged_df, ["_1"], a=0.1, b=0.5, c=0.99
    ).first()
    exact_quantiles = np.quantile(samples, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert (count, estimates) == (
        3500,
        pytest.approx(exact_quantiles, rel=0.0101, abs=1e-5),
    )


def test_outlier_thresholds_depend_on_source():
    rng = Random(2)

    def generate_markup_text():
        return " ".join(f"*{word}" for word in words_of(generate_text(rng, 80)))

    rows = [make_doc(n, generate_text(rng, 80), source="books") for n in range(400)]
    rows += [make_doc(400 + n, generate_markup_text(), source=None) for n in range(60)]
    rows += [
        make_doc(-1, generate_markup_text(), source="books"),
        make_doc(-2, generate_markup_text(), source="too small"),
    ]
    rows += [
        make_doc(-3, generate_markup_text(), lang="rare"),
        make_doc(-4, generate_text(rng, 80).upper(), source="books"),
    ]
    assert values(quality.filter_by_quality(make_corpus_df(rows))) == rows[:460]


def test_drops_low_quality_and_keeps_clean_labelled_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    quality_df = document_quality(spark, sample_dir).join(labels_df, "doc_id")
    confusion_matrix = Counter(
        values(quality_df.where("n_words >= 20"), "quality", "kept")
    )
    assert confusion_matrix[1, True] > 30 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 5 * confusion_matrix[0, True]


def test_filter_handles_edge_case_rows_and_empty_corpus():
    docs_df = with_conflicting_columns(make_corpus_df(make_edge_case_docs()))
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert (
        values(filtered_df.where("doc_id BETWEEN 3 AND 9"), "doc_id", "kept")
        == [(9, "own")] * 3
    )
    assert quality.filter_by_quality(make_corpus_df([])).isEmpty()
