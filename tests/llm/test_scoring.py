"""Tests for language model scoring: the unigram baseline and the context-mixing model."""

import math
import zlib
from collections import Counter
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from linemetrics.llm import context_table
from linemetrics.llm.bit_model import (
    CHUNK_BYTES,
    CONTEXT_ORDERS,
    BitModel,
    init_parameters,
    iter_symbol_chunks,
)
from linemetrics.llm.context_table import load_context_counts
from linemetrics.llm.corpus import read_documents
from linemetrics.llm.queries import text_likelihoods
from linemetrics.llm.scoring import score_texts, train_model
from tests.builders import values
from tests.compare import fetch_sql_rows
from tests.llm.corpora import (
    make_corpus_df,
    make_doc,
    lower_words,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)

TRAINING_DOCS = [
    make_doc(n, generate_text(Random(n), 300)) for n in range(200)
] + make_edge_case_docs()[:6]


@pytest.fixture(scope="module")
def model(spark):
    return train_model(make_corpus_df(TRAINING_DOCS), shard_contexts=6000)


@pytest.fixture(scope="module")
def trained(spark, sample_dir):
    training_df = read_documents(spark, sample_dir).where("doc_id >= 50")
    return to_local_model(train_model(training_df, shard_contexts=30_000))


@pytest.fixture(scope="module")
def held_out_texts(spark, sample_dir):
    return [
        text
        for (text,) in values(
            read_documents(spark, sample_dir).where("doc_id < 50"), "text"
        )
    ]


def tokens_of(text):
    return [*lower_words(text), None]


def compute_reference_unigram_scores(training_texts, texts):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    smoothed_total = counts.total() + len(counts) + 1
    for tokens in map(tokens_of, texts):
        score = math.fsum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), pytest.approx(
            score
        )


def to_local_model(model):
    return BitModel(
        load_context_counts(model.contexts.rows.toArrow()), model.parameters
    )


def cost(predictor, units, is_opening):
    bit_costs = np.zeros(len(units))
    for unit_indices, symbols in iter_symbol_chunks(
        pa.array(units, pa.binary()), np.full(len(units), is_opening)
    ):
        bit_costs += np.bincount(unit_indices, predictor.cost(symbols), len(units))
    return bit_costs


def split_words_and_openings(text):
    words = [word.encode() for word in lower_words(text)]
    openings = [
        previous_word[-3:].rjust(3, b"\0") + b" " + terminated_word[:3]
        for previous_word, terminated_word in zip(
            [b"", *words], [*(word + b" " for word in words), b"\n"]
        )
    ]
    return words, openings


def compute_sequential_bit_cost(predictor, text):
    words, openings = split_words_and_openings(text)
    return cost(predictor, words, False).sum() + cost(predictor, openings, True).sum()


def count_text_units(texts):
    return Counter(
        (unit, is_opening)
        for text in texts
        for is_opening, units in zip((False, True), split_words_and_openings(text))
        for unit in units
    )


def get_shard_bit_counts(model, units):
    """Return the owning shard's zero and one counts for each encoded byte, context order and bit."""
    unit_bytes, is_opening = zip(*units)
    chunks = iter_symbol_chunks(pa.array(unit_bytes), np.array(is_opening))
    symbols = np.concatenate([symbols for _, symbols in chunks])
    context_rows = model.contexts.rows.toArrow()
    bit_counts = np.full((len(symbols), len(CONTEXT_ORDERS), 8, 2), -1)
    for shard, assigned in model.contexts.ranges.dealt(symbols):
        for positions, step in load_context_counts(
            context_rows.filter(pc.field("shard") == shard)
        ).steps(symbols, assigned):
            counts = np.stack([step.zeros, step.ones], axis=-1)
            bit_counts[positions] = counts.reshape(
                len(CONTEXT_ORDERS), -1, 8, 2
            ).swapaxes(0, 1)
    return bit_counts


@pytest.mark.parametrize("common_words", [0, 300])
def test_lookup_costs_match_sequential_encoding(model, common_words):
    docs_df = make_corpus_df(make_edge_case_docs() + TRAINING_DOCS[:3]).selectExpr(
        "*", "text AS original"
    )
    scored_df = score_texts(with_conflicting_columns(docs_df), model, common_words)
    actual = values(scored_df, "original", "score", "n_tokens", "n_known", "base_score")
    texts = [text for (text,) in values(docs_df, "text")]
    assert [row[2:] for row in actual] == list(
        compute_reference_unigram_scores((r[1] for r in TRAINING_DOCS), texts)
    )
    predictor = to_local_model(model)
    expected = [
        -math.log10(2) * compute_sequential_bit_cost(predictor, text) for text in texts
    ]
    assert [row[1] for row in actual] == pytest.approx(expected)


def test_next_byte_probabilities_sum_to_one(model):
    predictor = to_local_model(model)
    for prefix in (b"aki ", b"aki k", b"aki ka", b"\0\0\0 ", b"??? "):
        bit_costs = cost(predictor, [prefix + bytes([n]) for n in range(256)], True)
        prefix_cost = cost(predictor, [prefix], True)
        assert np.exp2(prefix_cost - bit_costs).sum() == pytest.approx(1, abs=1e-5)


def test_lane_averaged_weights_outperform_uniform_weights_on_held_out_text(
    trained, held_out_texts
):
    untrained = BitModel(trained.counters, init_parameters())
    text = " ".join(held_out_texts)
    assert compute_sequential_bit_cost(
        trained, text
    ) < 0.98 * compute_sequential_bit_cost(untrained, text)


def test_original_word_order_costs_fewer_bits_than_shuffled(trained, held_out_texts):
    def compute_bit_cost(words):
        return compute_sequential_bit_cost(trained, " ".join(words))

    tokenized_texts = [
        words for words in map(lower_words, held_out_texts) if len(words) >= 100
    ]
    has_lower_cost = [
        compute_bit_cost(words) < compute_bit_cost(Random(1).sample(words, len(words)))
        for words in tokenized_texts
    ]
    assert np.mean(has_lower_cost) > 0.9


def test_in_distribution_text_costs_fewer_bits_than_scrambled_or_foreign_text(model):
    rng = Random(999)
    in_distribution_text = generate_text(rng, 200)
    scrambled_text = "".join(
        rng.sample(in_distribution_text, len(in_distribution_text))
    )
    docs_df = make_corpus_df(
        [
            make_doc(1, in_distribution_text),
            make_doc(2, scrambled_text),
            make_doc(3, generate_text(rng, 200, "xc")),
        ]
    )
    costs = [
        bits_per_byte
        for _, bits_per_byte in values(
            score_texts(docs_df, model), "doc_id", "bits_per_byte"
        )
    ]
    assert costs[0] < 2.2 and min(costs[1:]) > 5


def test_context_counts_are_independent_of_shard_count(model):
    single_shard_model = train_model(make_corpus_df(TRAINING_DOCS))
    units = count_text_units(row[1] for row in TRAINING_DOCS)
    assert single_shard_model.contexts.ranges.shards == 1 < model.contexts.ranges.shards
    assert (
        get_shard_bit_counts(single_shard_model, units)
        == get_shard_bit_counts(model, units)
    ).all()


def test_shards_return_exact_counts_for_seen_and_unseen_contexts(spark):
    def iter_context_bits(unit, is_opening):
        data = unit if is_opening else unit + b" "
        for position in range(4 if is_opening else 3, len(data)):
            for order in CONTEXT_ORDERS.tolist():
                context_bytes = data[:position].rjust(order, b"\0")[-order:]
                for shift in range(8):
                    yield (context_bytes, data[position] + 256 >> shift + 1), data[
                        position
                    ] >> shift & 1

    texts = [
        f"{generate_text(Random(n), 60)} {n % 3}-the-same-long-stem-{n}"
        for n in range(30)
    ]
    expected = Counter()
    for unit, count in count_text_units(texts[:20]).items():
        for context_and_bit in iter_context_bits(*unit):
            expected[context_and_bit] += count

    sharded_model = train_model(
        make_corpus_df([make_doc(n, texts[n]) for n in range(20)]), shard_contexts=256
    )
    units = count_text_units(texts)
    queried_contexts = [
        context for unit in units for context, _ in iter_context_bits(*unit)
    ]
    assert sharded_model.contexts.ranges.shards > 4
    assert get_shard_bit_counts(sharded_model, units).reshape(-1, 2).tolist() == [
        [expected[context, 0], expected[context, 1]] for context in queried_contexts
    ]


def test_unseen_contexts_do_not_use_counts_from_unrelated_words(spark):
    # Synthetic words: train on random Latin letters and score shuffled Greek letters.
    rng = Random(5)
    greek_letters = "αβγδεζηθικλμνξ"
    latin_text = " ".join(
        "".join(rng.choices(ascii_lowercase, k=12)) for _ in range(20_000)
    )
    docs_df = make_corpus_df(
        [
            make_doc(n, f"ωω{''.join(rng.sample(greek_letters, len(greek_letters)))}ωω")
            for n in range(10)
        ]
    )
    scores = values(
        score_texts(docs_df, train_model(make_corpus_df([make_doc(1, latin_text)]))),
        "score",
    )
    assert [score for (score,) in scores] == pytest.approx([scores[0][0]] * 10)


def test_replicated_shards_score_word_spanning_multiple_chunks(model, monkeypatch):
    monkeypatch.setattr(
        context_table, "_LANES_PER_TASK", 1 / model.contexts.ranges.shards
    )
    # A synthetic word of random letters, longer than one chunk.
    text = "".join(Random(6).choices(ascii_lowercase, k=CHUNK_BYTES + 1000))
    expected = -math.log10(2) * compute_sequential_bit_cost(to_local_model(model), text)
    scored_df = score_texts(make_corpus_df([make_doc(1, text)]), model)
    assert values(scored_df, "score") == [(pytest.approx(expected),)]


def test_likelihood_report_excludes_held_out_documents_from_training(spark, sample_dir):
    docs = fetch_sql_rows(sample_dir, "FROM documents ORDER BY doc_id")
    held_out_mask = [zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2 for row in docs]
    training_texts = [
        row["text"] for row, is_held_out in zip(docs, held_out_mask) if not is_held_out
    ]
    n_training_tokens = sum(len(tokens_of(text)) for text in training_texts)
    reference_scores = compute_reference_unigram_scores(
        training_texts, (row["text"] for row in docs)
    )

    actual = values(text_likelihoods(spark, sample_dir))
    assert [row[:6] for row in actual] == [
        (row["doc_id"], is_held_out, n_tokens, n_known, n_training_tokens, score)
        for row, is_held_out, (n_tokens, n_known, score) in zip(
            docs, held_out_mask, reference_scores
        )
    ]
    assert np.median([row[7] for row in actual if row[1]]) < 2.5


def test_model_trained_on_empty_corpus_scores_eight_bits_per_byte(spark):
    empty_model = train_model(make_corpus_df([]))
    scored_df = score_texts(
        make_corpus_df([make_doc(1, None), make_doc(2, "any words")]), empty_model
    )
    actual = values(scored_df, "n_known", "base_score", "bits_per_byte")
    assert actual == [(0, 0, pytest.approx(8))] * 2
    assert score_texts(make_corpus_df([]), empty_model).collect() == []
