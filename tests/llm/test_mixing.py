"""Tests for source mixing: target sizes, knapsack optimality and end-to-end mixes."""

from collections import Counter, defaultdict
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linemetrics.llm.mixing import MixConfig, mix, with_copy_counts, with_sizes
from linemetrics.llm.queries import source_mix
from linemetrics.llm.subset_sum import fit_budget
from tests.builders import values
from tests.compare import collect_dicts
from tests.llm.corpora import (
    make_corpus_df,
    make_doc,
    make_edge_case_docs,
    with_conflicting_columns,
    words_of,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_excess_from_capped_sources_is_redistributed_by_weight():
    sizes = {None: 300, "a": 100, "B": 10, "é": 590}
    targets = MixConfig((5, 2, 1), volume=1.5).targets(sizes)
    assert targets == {"B": 20, "a": 200, "é": 680, None: 600}
    named_weight_targets = MixConfig({"a": 1, "é": 3}, volume=0.4).targets(sizes)
    assert named_weight_targets == {"a": 100, "é": 300, "B": 0, None: 0}


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 5), max_size=4), st.floats(0, 1)
)
def test_knapsack_matches_brute_force_optimum(counts_by_length, budget_fraction):
    lengths = np.array(list(counts_by_length), np.int64)
    counts = np.array(list(counts_by_length.values()), np.int64)
    budget = int(budget_fraction * (lengths @ counts))
    totals = {
        lengths @ np.array(selection)
        for selection in product(*(range(n + 1) for n in counts))
    }
    selected_counts = fit_budget(lengths, counts, budget)
    assert ((selected_counts >= 0) & (selected_counts <= counts)).all()
    assert lengths @ selected_counts == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_with_balanced_counts_per_length():
    lengths = np.arange(1, 3000)
    counts = np.full(2999, 10**6)
    selected_counts = fit_budget(lengths, counts, 10**12 + 7)
    assert lengths @ selected_counts == 10**12 + 7
    assert selected_counts.max() - selected_counts.min() < 5


def test_selects_document_that_nearly_fills_budget():
    assert fit_budget(
        np.array([500_000, 100]), np.array([1, 900]), 500_200
    ).tolist() == [1, 2]


def test_sample_mix_meets_every_target(spark, sample_dir):
    rows_by_source = defaultdict(list)
    for row in collect_dicts(source_mix(spark, sample_dir)):
        rows_by_source[row["source"], row["source_size"], row["target"]].append(row)
    assert sum(map(len, rows_by_source.values())) == 1000
    assert sum(
        1.5 * size - target for _, size, target in rows_by_source
    ) == pytest.approx(0, abs=1e-6)
    for (_, size, target), rows in rows_by_source.items():
        assert sum(row["size"] for row in rows) == size
        assert abs(sum(row["taken"] for row in rows) - target) <= 1
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)


def test_sampling_of_equal_size_documents_depends_only_on_seed(small_slices):
    rows = [make_doc(n, "one two three") for n in range(600)]

    def sample_docs(rows, seed):
        return values(mix(make_corpus_df(rows), MixConfig([1], volume=0.25, seed=seed)))

    baseline = sample_docs(rows, 1)
    assert len(baseline) == 150
    assert (
        baseline == sample_docs(Random(1).sample(rows, 600), 1) != sample_docs(rows, 2)
    )


def test_duplicate_rows_are_sampled_individually():
    sized_df = with_sizes(
        make_corpus_df([make_doc(None, "two words", source=None)] * 10)
    )
    copies = values(with_copy_counts(sized_df, MixConfig([1], volume=1.3)), "copies")
    assert Counter(copies) == {(1,): 7, (2,): 3}


def test_mix_preserves_edge_case_rows_and_handles_empty_corpus():
    docs_df = with_conflicting_columns(make_corpus_df(make_edge_case_docs()))
    upsample_config = MixConfig((5, 2, 1), volume=9)
    assert all(
        len(words_of(text)) == n
        for text, n in values(with_sizes(docs_df), "text", "size")
    )
    assert values(mix(docs_df, upsample_config)) == values(docs_df.union(docs_df))
    assert (
        mix(make_corpus_df([]), upsample_config).collect()
        == mix(make_corpus_df([make_doc(1, None)]), upsample_config).collect()
        == []
    )
