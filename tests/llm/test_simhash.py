"""Tests for SimHash and the Gray-order index against brute-force references."""

from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from linemetrics.llm.gray_index import find_near_duplicate_pairs
from linemetrics.llm.queries import near_duplicates
from linemetrics.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.builders import values
from tests.compare import fetch_sql_rows
from tests.llm.corpora import (
    make_corpus_df,
    sort_nulls_first,
    lower_words,
    make_edge_case_docs,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("spark")


def signed(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def compute_reference_simhash(text):
    words = lower_words(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = (
        str(int(2 * votes.count("1") > len(votes))) for votes in zip(*hashes)
    )
    return int("0" + "".join(majority_bits), 2)


def cluster_brute_force(rows):
    fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text, *_ in rows
    ]
    clusters = {fingerprint: {fingerprint} for _, fingerprint in fingerprints}
    for a, b in combinations(clusters, 2):
        if hamming_distance(a, b) <= 2:
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    sorted_docs = sort_nulls_first(row for row in fingerprints if row[0] is not None)
    return sort_nulls_first(
        (
            doc_id,
            fingerprint,
            next(
                (
                    other_id
                    for other_id, other_fingerprint in sorted_docs
                    if other_fingerprint in clusters[fingerprint]
                ),
                None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    )


@pytest.mark.parametrize(
    ("max_bits", "page_nodes"), [(2, 1024), (2, 16), (4, 100), (0, 1024)]
)
def test_index_matches_brute_force_pair_search(spark, max_bits, page_nodes):
    rng, fingerprints = Random(max_bits), {0, 1, 2**63, 2**64 - 1}
    for centre in [rng.getrandbits(64) for _ in range(30)]:
        flippable_bits = rng.sample(range(64), 8)
        for _ in range(25):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(5)))
            )
    fingerprints = sorted(map(signed, fingerprints))
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(a, b) <= max_bits
    ]
    fingerprints_df = spark.createDataFrame(zip(fingerprints), "fingerprint long")
    assert (
        values(find_near_duplicate_pairs(fingerprints_df, max_bits, page_nodes))
        == expected
    )


def test_near_duplicates_match_brute_force_on_sample_data(spark, sample_dir):
    rows = [tuple(row.values()) for row in fetch_sql_rows(sample_dir, "FROM documents")]
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in cluster_brute_force(rows)
    ]
    assert values(near_duplicates(spark, sample_dir)) == expected


def test_edge_case_rows_are_grouped_and_deduplicated():
    docs_df = with_conflicting_columns(make_corpus_df(make_edge_case_docs()))
    expected = (
        (doc_id, signed(fingerprint), canonical_id)
        for doc_id, fingerprint, canonical_id in cluster_brute_force(
            make_edge_case_docs()
        )
    )
    assert values(find_near_duplicate_groups(docs_df)) == sort_nulls_first(expected)

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected_ids = [None, -(2**62), 3, 6, 7, 8, 9, 9, 10, 11, 12, 2**62]
    assert values(deduped_df, "doc_id", "key") == [
        (doc_id, "own") for doc_id in expected_ids
    ]


def test_drop_near_duplicates_handles_empty_corpus():
    assert drop_near_duplicates(make_corpus_df([])).collect() == []
