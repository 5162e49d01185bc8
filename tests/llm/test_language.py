"""Tests for language identification: exact inference, held-out accuracy and code switching."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from linemetrics.llm.chain_crf import Beliefs
from linemetrics.llm.corpus import read_documents
from linemetrics.llm.language import (
    fit_tagger,
    identify_languages,
    filter_by_language_score,
)
from linemetrics.llm.queries import document_languages
from tests.builders import values
from tests.llm.corpora import (
    SYLLABLES,
    make_corpus_df,
    make_doc,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(1)
    rows = [
        make_doc(n, generate_text(rng, 150, lang), lang)
        for n, lang in enumerate(30 * list(SYLLABLES))
    ]
    return fit_tagger(
        make_corpus_df(
            [*rows, make_doc(99, "never learned", None), make_doc(100, None, "xz")]
        )
    )


@pytest.mark.parametrize("piece_words", [1, 2, 100])
def test_forward_backward_matches_brute_force_enumeration(piece_words):
    rng = np.random.default_rng(0)
    offsets = np.array([0, 0, 1, 8, 8, 11])
    scores = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(np.unique(offsets)):
        positions = np.arange(start, end)
        paths = np.array(list(product(range(3), repeat=len(positions))))
        label_pairs = paths[:, :-1], paths[:, 1:]
        path_weights = np.exp(
            scores[positions, paths].sum(axis=1) + transitions[label_pairs].sum(axis=1)
        )
        np.add.at(
            marginals, (positions, paths), path_weights[:, None] / path_weights.sum()
        )
        np.add.at(
            transition_counts, label_pairs, path_weights[:, None] / path_weights.sum()
        )

    beliefs = Beliefs.of(scores, transitions, offsets, piece_words)
    assert beliefs.marginals() == pytest.approx(marginals)
    assert beliefs.expected_transitions() == pytest.approx(transition_counts)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).join(
        read_documents(spark, sample_dir), "doc_id"
    )
    held_out = values(predictions_df.where("held_out"), "lang", "lang_pred", "score")
    assert 300 < len(held_out) < 370
    assert np.mean([lang == predicted for lang, predicted, _ in held_out]) > 0.97
    assert all(0 <= score <= 1 for *_, score in held_out)


def test_detects_code_switching_in_long_text(tagger):
    rng = Random(2)
    spans = [(3000, "xa"), (20, "xb"), (5000, "xc")]
    text = " 42 ".join(generate_text(rng, n_words, lang) for n_words, lang in spans)
    result = identify_languages(make_corpus_df([make_doc(1, text)]), tagger).first()
    assert result.language_spans == [
        (0, 2999, "xa"),
        (3001, 3020, "xb"),
        (3022, 8021, "xc"),
    ]
    assert (result.lang_pred, result.score) == (
        "xc",
        pytest.approx(5000 / 8020, abs=0.01),
    )


def test_learned_transitions_assign_surrounding_language_to_unknown_word(tagger):
    rng = Random(3)
    texts = [
        f"{generate_text(rng, 9, lang)} ξψω {generate_text(rng, 9, lang)}"
        for lang in SYLLABLES
    ]
    tagged_df = identify_languages(
        make_corpus_df([make_doc(*row) for row in enumerate(texts)]), tagger
    )
    spans = [row.language_spans for row in tagged_df.orderBy("doc_id").collect()]
    assert spans == [[(0, 18, lang)] for lang in SYLLABLES]


def test_texts_without_letters_are_undetermined_and_dropped(tagger):
    docs_df = with_conflicting_columns(make_corpus_df(make_edge_case_docs()))
    assert tagger.languages == list(SYLLABLES)
    predictions = values(
        identify_languages(docs_df, tagger), "text", "lang_pred", "score"
    )
    assert len(predictions) == len(make_edge_case_docs())
    for text, lang, score in predictions:
        assert (
            (lang == "und") == (score == 0) == (not any(map(str.isalpha, text or "")))
        )

    filtered_df = filter_by_language_score(docs_df, tagger)
    assert filtered_df.dtypes == docs_df.dtypes
    assert values(filtered_df, "text") == [
        (text,) for text, _, score in predictions if score >= 0.5
    ]


def test_sample_covers_all_languages_despite_skew_and_duplicates(spark):
    rng = Random(4)
    rows = [make_doc(n, generate_text(rng, 9)) for n in range(3000)] + [
        make_doc(-1, "börgel", "xb")
    ] * 3000
    tagger = fit_tagger(
        make_corpus_df([*rows, make_doc(-2, "даро", "xc")]), sample_docs=20
    )
    assert tagger.languages == list(SYLLABLES)


def test_tagger_fit_on_empty_corpus_predicts_undetermined(spark):
    untrained_tagger = fit_tagger(make_corpus_df([]))
    assert identify_languages(make_corpus_df([]), untrained_tagger).isEmpty()
    predictions_df = identify_languages(
        make_corpus_df([make_doc(1, "kaki")]), untrained_tagger
    )
    assert values(predictions_df, "lang_pred", "score") == [("und", 0)]
