"""Tests for multiset fingerprints: order invariance, incremental updates and similarity."""

from itertools import product
from random import Random

import pytest

from linemetrics.llm.multiset_hash import (
    apply_edits,
    fingerprint,
    estimate_similarity,
    update_fingerprint,
)
from tests.builders import collect_tuples
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_docs,
    with_conflicting_columns,
)

PARAGRAPHS = [f"Made-up paragraph number {n}, é." for n in range(20_000)]
EDIT_SCHEMA = "text string, start long, length long, insertion string"


def evaluate_column(spark, column, *rows):
    schema = ", ".join(f"{name} string" for name in "abcd"[: len(rows[0])])
    return [
        value
        for (value,) in collect_tuples(
            spark.createDataFrame(rows, schema).select(column)
        )
    ]


def test_fingerprint_ignores_order_but_not_content_or_multiplicity(spark):
    texts = [
        "a\nb\nb",
        "b\n\na\nb\n",
        "a\nb",
        "a\na\nb",
        "a\nb\nB",
        "a b b",
        None,
        "",
        "\n",
    ]
    fingerprints = evaluate_column(spark, fingerprint("a"), *zip(texts))
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        6,
        6,
    ]
    assert fingerprints[-1] == bytes(512)


@pytest.mark.parametrize("lanes", [128, 1024])
def test_incremental_update_matches_full_rehash(spark, lanes):
    edited_paragraphs = Random(1).sample(
        [*PARAGRAPHS[3:], "new", "new"], len(PARAGRAPHS) - 1
    )
    rows = [
        (
            "\n".join(PARAGRAPHS),
            "\n".join(PARAGRAPHS[:3]),
            "new\nnew",
            "\n".join(edited_paragraphs),
        ),
        ("only", "only", None, ""),
        (None, None, "first", "first"),
    ]
    matches_rehash = update_fingerprint(
        fingerprint("a", lanes), "b", "c", lanes
    ) == fingerprint("d", lanes)
    assert evaluate_column(spark, matches_rehash, *rows) == [True] * 3


def test_apply_edits_splices_text_and_updates_fingerprint(spark):
    offsets = [None, -1, *range(9), 2**40]
    rows = list(
        product([None, "é🔧\n\nab\nb"], offsets, offsets, [None, "x", "\n", "b\nab\ny"])
    )
    rows.append(("\n".join(PARAGRAPHS), 300_000, 100, "new\nlines"))
    edits_df = with_conflicting_columns(spark.createDataFrame(rows, EDIT_SCHEMA))
    edited_df = apply_edits(edits_df.withColumn("fingerprint", fingerprint("text")))
    matches_rehash = edited_df["edited_fingerprint"] == fingerprint("edited_text")

    def splice_text(text, start, length, insertion):
        text = text or ""
        start = max(start or 0, 0)
        length = max(length or 0, 0)
        return text[:start] + (insertion or "") + text[start + length :]

    assert collect_tuples(edited_df.select("edited_text", matches_rehash)) == [
        (splice_text(*row), True) for row in rows
    ]
    assert apply_edits(edited_df.limit(0)).collect() == []


def test_apply_edits_does_not_rehash_unchanged_paragraphs(spark):
    rows = [
        (
            "withheld\nold line\nwithheld",
            9,
            3,
            "new",
            "a\nold line\nz",
            "a\nnew line\nz",
        )
    ]
    edits_df = spark.createDataFrame(
        rows, f"{EDIT_SCHEMA}, before string, after string"
    )
    edited_df = apply_edits(edits_df.withColumn("fingerprint", fingerprint("before")))
    assert collect_tuples(
        edited_df.select(edited_df["edited_fingerprint"] == fingerprint("after"))
    ) == [(True,)]


@pytest.mark.parametrize("size", [4, 8000])
def test_similarity_approximates_paragraph_overlap(spark, size):
    overlaps = [1, 0.75, 0.5, 0.25, 0]
    shifted_texts = (
        "\n".join(PARAGRAPHS[int(size * (1 - overlap)) :][:size])
        for overlap in overlaps
    )
    rows = [
        ("\n".join(PARAGRAPHS[:size]), shifted_text) for shifted_text in shifted_texts
    ]
    similarities = evaluate_column(
        spark, estimate_similarity(fingerprint("a"), fingerprint("b")), *rows
    )
    assert similarities == pytest.approx(overlaps, abs=0.2)
    assert similarities[0] == 1 > similarities[1]


def test_empty_texts_are_similar_only_to_each_other(spark):
    rows = [(None, ""), ("", "text")]
    assert evaluate_column(
        spark, estimate_similarity(fingerprint("a"), fingerprint("b")), *rows
    ) == [1, 0]


def test_distinct_edge_case_texts_have_distinct_fingerprints(spark):
    docs_df = with_conflicting_columns(make_corpus_df(make_edge_case_docs()))
    actual = collect_tuples(docs_df.select("text", fingerprint("text")))
    pairs = {(text or "", value) for text, value in actual}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert make_corpus_df([]).select(fingerprint("text")).collect() == []
