"""Tests for suffix arrays and substring deduplication against brute-force references."""

from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linemetrics.llm.queries import substring_dedup_stats
from linemetrics.llm.repeats import remove_duplicate_substrings
from linemetrics.llm.suffix_array import build_suffix_array
from tests.builders import values
from tests.compare import fetch_sql_rows
from tests.llm.corpora import (
    make_corpus_df,
    make_doc,
    sort_nulls_first,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("spark")


def remove_repeats_brute_force(rows, size=50):
    """Remove every `size`-byte window that also occurs in a document with a lower ID.

    Null IDs sort last. Return each row's ID, original byte count, number of removed
    spans and retained bytes.
    """
    encoded_docs = [
        (float("inf") if n is None else n, n, (text or "").encode())
        for n, text, *_ in rows
    ]
    first_rank_by_window, results = {}, []
    for rank, doc_id, data in sorted(encoded_docs, key=lambda row: row[0]):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if first_rank_by_window.setdefault(data[start : start + size], rank) < rank:
                removal_mask[start : start + size] = b"\1" * size
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
                kept_bytes,
            )
        )
    return sort_nulls_first(results)


def collect_removal_results(docs_df, **options):
    deduped_df = remove_duplicate_substrings(docs_df, **options)
    return values(
        deduped_df.selectExpr("doc_id", "n_bytes", "size(removed_spans)", "kept_bytes")
    )


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([1, 2, 2**31 - 1]), max_size=20), st.integers(1, 6))
def test_suffix_array_matches_sorted_suffixes(pattern, repeats):
    symbols = pattern * repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize(
    "options",
    [{}, {"block_bytes": 20_000}, {"block_bytes": 50_000, "hot_anchor_count": 3}],
)
def test_deduplication_is_independent_of_partitioning(options):
    rng = Random(1)
    passage = generate_text(rng, 80, "xb")
    rows = make_edge_case_docs() + [make_doc(2, "a" * 50), make_doc(1, "la " * 16)]
    for n in range(100, 250):
        start = rng.randrange(len(passage))
        excerpt = passage[start : start + rng.choice([30, 45, 49, 50, 51, 200])]
        rows.append(
            make_doc(
                n,
                generate_text(rng, rng.randrange(9))
                + excerpt
                + generate_text(rng, n % 3),
            )
        )
    assert collect_removal_results(
        with_conflicting_columns(make_corpus_df(rows)), **options
    ) == remove_repeats_brute_force(rows)


@pytest.mark.parametrize("size", [8, 13])
def test_removes_overlapping_matches_in_small_alphabet(size):
    rng = Random(size)
    rows = [
        make_doc(n // 2, "".join(rng.choices("ab", k=rng.randrange(60))))
        for n in range(80)
    ]
    assert collect_removal_results(
        make_corpus_df(rows), min_bytes=size, block_bytes=500
    ) == remove_repeats_brute_force(rows, size)


def test_partially_removed_multibyte_character_is_dropped():
    docs_df = make_corpus_df(
        [
            make_doc(1, "x" * 50 + "é"),
            make_doc(2, "new " + "x" * 50 + "è end", source="own"),
        ]
    )
    result = remove_duplicate_substrings(docs_df).where("doc_id = 2").first()
    assert (result.text, result.source, result.removed_spans) == (
        "new  end",
        "own",
        [(4, 51)],
    )


def test_dedup_stats_match_brute_force_on_sample_data(spark, sample_dir):
    rows = [tuple(row.values()) for row in fetch_sql_rows(sample_dir, "FROM documents")]
    assert values(substring_dedup_stats(spark, sample_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            n_spans,
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, kept_bytes in remove_repeats_brute_force(rows)
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [make_doc(1, None), make_doc(2, "short")], [make_doc(1, "0123456789" * 5)]],
)
def test_handles_corpora_without_duplicate_candidates(rows):
    assert collect_removal_results(make_corpus_df(rows)) == remove_repeats_brute_force(
        rows
    )
