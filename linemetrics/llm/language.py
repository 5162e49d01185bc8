"""Word-level language identification with a linear-chain conditional random field (CRF).

Affix, n-gram and lexicon features score each word for each language. Learned transition weights
link adjacent words, and forward-backward computes per-word marginals. Code-switched text is
therefore labelled span by span, and a document's language is that of most of its words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemetrics.llm.batches import (
    ROW_COLUMN,
    pack_row,
    sanitize_text,
    unpack_row,
    map_text_batches,
)
from linemetrics.llm.chain_crf import Beliefs, non_final_indices
from linemetrics.llm.ragged import (
    to_list_array,
    to_struct_array,
    parent_indices,
    ranges,
    runs,
    segment_sums,
)
from linemetrics.llm.word_features import Spellings, feature_count, extract_features
from linemetrics.operators.keys import materialize_join_side

UNDETERMINED = "und"

_RESULT_SCHEMA = (
    "lang_pred string, score double, "
    "language_spans array<struct<first_word: long, last_word: long, lang: string>>"
)

_SPELLING_BATCH_SIZE = 8192
_MIN_LEXICON_COUNT = 3
_MEAN_SPAN_WORDS = 24
_CHAIN_WORDS = 64
_STEPS_PER_EPOCH = 16
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted CRF. Its size depends on the number of languages, not on the corpus size."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        """Return each text's language, the fraction of words in that language, and its spans."""
        label_names = pa.array([*self.languages, UNDETERMINED])
        words = Spellings.of(texts if self.languages else pa.array([""] * len(texts)))
        scores = self._scores(words.different).take(words.codes, axis=0)
        marginals = Beliefs.of(scores, self.transitions, words.offsets).marginals()

        n_words = np.diff(words.offsets)
        fractions = (
            segment_sums(marginals, words.offsets, np.float64)
            / np.maximum(n_words, 1)[:, None]
        )
        text_labels = np.where(
            n_words > 0, fractions.argmax(axis=1), len(self.languages)
        )

        word_labels = marginals.argmax(axis=1)
        span_offsets = runs(word_labels, parent_indices(words.offsets))
        spans = to_struct_array(
            first_word=words.places[span_offsets[:-1]],
            last_word=words.places[span_offsets[1:] - 1],
            lang=label_names.take(word_labels[span_offsets[:-1]]),
        )
        spans_by_text = to_list_array(
            spans, np.searchsorted(span_offsets, words.offsets)
        )
        return [
            label_names.take(text_labels),
            fractions.max(axis=1).clip(0, 1),
            spans_by_text,
        ]

    def _scores(self, vocabulary: pa.Array) -> np.ndarray:
        scores = np.empty((len(vocabulary), len(self.weights)), np.float32)
        for start in range(0, len(vocabulary), _SPELLING_BATCH_SIZE):
            batch = slice(start, start + _SPELLING_BATCH_SIZE)
            scores[batch] = _sum_feature_weights(
                self.weights, *extract_features(vocabulary[batch], self.lexicons)
            )
        return scores


def fit_tagger(
    labelled_docs: DataFrame,
    sample_docs: int = 2000,
    excerpt_chars: int = 1500,
    lexicon_words: int = 2000,
    epochs: int = 2,
    seed: int = 0,
) -> LanguageTagger:
    """Fit the CRF on documents labelled with ``lang``, ignoring null labels.

    Training uses one excerpt of at most ``excerpt_chars`` from each of at most ``sample_docs``
    documents, sampled by hash and balanced across languages. Labels are document-level, so spans
    of the excerpts are spliced into code-switched sequences to learn the transitions.
    Without labelled text, no language is learned and every prediction is ``und``.
    """
    sample = _balanced_sample(labelled_docs, sample_docs, excerpt_chars, seed)
    languages, text_labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    words = Spellings.of(sample["text"].combine_chunks())
    labels = text_labels[parent_indices(words.offsets)]
    lexicons = [
        words.different.take(
            _most_frequent_codes(words.codes[labels == label], lexicon_words)
        )
        for label in range(len(languages))
    ]
    n_labels = max(len(languages), 1)
    tagger = LanguageTagger(
        languages.tolist(),
        lexicons,
        np.zeros((n_labels, feature_count(lexicons)), np.float32),
        np.zeros((n_labels, n_labels), np.float32),
    )

    # Maximize the conditional likelihood by stochastic gradient ascent with AdaGrad.
    parameters = (tagger.weights, tagger.transitions)
    accumulators = [np.full_like(values, 1e-2) for values in parameters]
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for batch in filter(
            len, np.array_split(_shuffle_language_spans(labels, rng), _STEPS_PER_EPOCH)
        ):
            gradients = _compute_gradients(
                tagger, words.different, words.codes[batch], labels[batch]
            )
            for values, accumulator, gradient in zip(
                parameters, accumulators, gradients
            ):
                accumulator += gradient**2
                values += _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return tagger


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``language_spans``, predicted from the text alone.

    The score is the expected fraction of words in the predicted language; ties go to the language
    that sorts first. Spans hold the zero-based indices of their first and last word. Words without
    a letter are ignored, and a text with no other words is ``und`` with score 0 and no spans.
    """
    return map_text_batches(docs, tagger.tag, _RESULT_SCHEMA)


def filter_by_language_score(
    docs: DataFrame, tagger: LanguageTagger, min_score: float = 0.5
) -> DataFrame:
    """Keep documents in which one known language covers at least ``min_score`` of the words."""
    tagged = identify_languages(docs.select(pack_row(docs), "text"), tagger)
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return unpack_row(tagged.where(is_identified).select(ROW_COLUMN))


def _balanced_sample(
    labelled_docs: DataFrame, size: int, excerpt_chars: int, seed: int
) -> pa.Table:
    candidates = labelled_docs.where(F.col("lang").isNotNull()).select(
        "doc_id", "lang", sanitize_text()
    )
    sample_hash = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(2**40))
    max_offset = F.greatest(F.length("text") - excerpt_chars, F.lit(0))
    start = (sample_hash % (max_offset + 1) + 1).cast("int")
    # Duplicate rows have the same hash, so they must be counted once.
    counts = candidates.groupBy("lang").agg(
        (F.approx_count_distinct("doc_id") + 1).alias("count")
    )
    # Approximate the rank of each document's hash within its language, avoiding a sort.
    rank = (sample_hash / 2**40 * F.col("count")).alias("rank")
    return (
        candidates.join(materialize_join_side(counts), "lang")
        .select(
            rank, "lang", F.substr("text", start, F.lit(excerpt_chars)).alias("text")
        )
        .where((F.col("rank") < size) & F.col("text").rlike(r"\p{L}"))
        .distinct()
        .orderBy("rank", "lang")
        .limit(size)
        .toArrow()
    )


def _most_frequent_codes(codes: np.ndarray, limit: int) -> np.ndarray:
    counts = np.bincount(codes)
    top = np.argsort(-counts, kind="stable")[:limit]
    return top[counts[top] >= _MIN_LEXICON_COUNT]


def _shuffle_language_spans(labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return all word indices, split into single-language spans and shuffled by span."""
    span_offsets = runs(
        labels, np.cumsum(rng.random(len(labels)) < 1 / _MEAN_SPAN_WORDS)
    )
    order = rng.permutation(len(span_offsets) - 1)
    return ranges(span_offsets[order], np.diff(span_offsets)[order])


def _sum_feature_weights(
    weights: np.ndarray, word_ids: np.ndarray, feature_ids: np.ndarray
) -> np.ndarray:
    """Sum the feature weights for each word and language."""
    return np.column_stack(
        [np.bincount(word_ids, row.take(feature_ids)) for row in weights]
    )


def _compute_gradients(
    tagger: LanguageTagger, vocabulary: pa.Array, codes: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return observed minus expected feature and transition counts over word sequences."""
    unique_codes, codes = np.unique(codes, return_inverse=True)
    word_ids, feature_ids = extract_features(
        vocabulary.take(unique_codes), tagger.lexicons
    )
    offsets = np.append(np.arange(0, len(codes), _CHAIN_WORDS), len(codes))
    scores = _sum_feature_weights(tagger.weights, word_ids, feature_ids)[codes]
    beliefs = Beliefs.of(scores, tagger.transitions, offsets)

    observed = np.eye(len(tagger.languages))[labels]
    residuals = (observed - beliefs.marginals()).T
    n_features = tagger.weights.shape[1]
    feature_gradients = [
        np.bincount(feature_ids, np.bincount(codes, row)[word_ids], n_features)
        for row in residuals
    ]
    non_final = non_final_indices(offsets)
    transition_gradients = (
        observed[non_final].T @ observed[non_final + 1] - beliefs.expected_transitions()
    )
    return np.array(feature_gradients), transition_gradients
