"""Encode batches of texts as token ids, tokenizing each distinct word only once."""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from linemetrics.llm.ragged import (
    to_binary_array,
    get_string_buffers,
    factorize,
    lengths_to_offsets,
    ranges,
)
from linemetrics.llm.words import Vocabulary, is_space

END_ID = 2

_WORDS_PER_CALL = 512
_PLAIN_WORDS_PER_CALL = 64

# Plain words, which a byte-level pre-tokenizer never splits, and the separator used to join them.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ſА-я]+$"
_WORD_SEPARATOR = "\0"

# Added tokens of this form cannot occur inside a plain word or touch a split point next to one.
_SPECIAL_TOKEN_PATTERN = r"[<\[][\w|/]+[>\]]"

# If per-word and whole-text encoding disagree on this text, fall back to encoding whole texts.
_PROBE_TEXT = "It's one,  two\tThree.\n\n 4 56\r\nx é 語 \n"


@dataclass(frozen=True)
class EncodedBatch:
    """Token ids for a batch of texts, with per-text offsets and sentence end positions."""

    ids: np.ndarray
    offsets: np.ndarray
    sentence_ends: np.ndarray


class Encoder:
    """Encodes texts with the tokenizer in the JSON ``definition``, appending an end id to each.

    Most tokenizers never merge a word with trailing whitespace. Texts are split at those points,
    and the ids of each word, including its leading space, are cached across batches. Byte-level
    BPE spends most of its time on pre-tokenization, so that step is skipped for plain words.
    """

    def __init__(self, definition: str, end_id: int = END_ID) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._unsplitting = _build_no_split_tokenizer(self._tokenizer)
        self._end_id = end_id
        self._forget()
        self._by_word = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_word = (
            self.encode(pa.array([_PROBE_TEXT])).ids[:-1].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode non-null texts. Sentences end at ``.``, ``!``, ``?`` or a newline."""
        data, text_offsets = get_string_buffers(texts)
        is_boundary = (
            _word_end_mask(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        if self._by_word and self._unsplitting:
            is_boundary |= _letter_boundary_mask(data, is_boundary)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        codes, unique_words = factorize(to_binary_array(data, boundaries))
        ids, id_offsets = self._ids_of(unique_words)

        lengths = np.diff(id_offsets)[codes]
        ids = ids[ranges(id_offsets[codes], lengths)]
        token_offsets = lengths_to_offsets(lengths)
        text_ends = token_offsets[np.searchsorted(boundaries, text_offsets[1:])]

        split_points = boundaries[1:-1]
        is_sentence_end = np.isin(data[split_points - 1], list(b".!?")) | (
            data[split_points] == ord("\n")
        )
        n_prior_end_ids = np.searchsorted(
            text_offsets[1:], split_points[is_sentence_end], "right"
        )
        return EncodedBatch(
            np.insert(ids, text_ends, self._end_id),
            np.append(0, text_ends + np.arange(1, len(text_ends) + 1)),
            token_offsets[1:-1][is_sentence_end] + n_prior_end_ids,
        )

    def _forget(self) -> None:
        self._known = Vocabulary()
        self._ids = np.zeros(0, np.int32)
        self._offsets = np.zeros(1, np.int64)

    def _ids_of(self, unique_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._known.is_full():
            self._forget()
        word_indices, new_words = self._known.add(unique_words)
        ids, lengths = self._tokenized(new_words.cast(pa.string()))
        self._ids = np.concatenate([self._ids, ids])
        self._offsets = np.concatenate(
            [self._offsets, self._offsets[-1] + np.cumsum(lengths)]
        )
        starts = self._offsets[word_indices]
        lengths = self._offsets[word_indices + 1] - starts
        return self._ids[ranges(starts, lengths)], lengths_to_offsets(lengths)

    def _tokenized(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count per word."""
        if not self._unsplitting:
            return _encode_words(self._tokenizer, words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        other_encoded = _encode_words(self._tokenizer, words.filter(~is_plain))
        plain_encoded = _encode_plain_words(self._unsplitting, words.filter(is_plain))
        ids, lengths = map(np.concatenate, zip(other_encoded, plain_encoded))
        input_order = np.argsort(np.argsort(is_plain, stable=True))
        return (
            ids[ranges(lengths_to_offsets(lengths)[input_order], lengths[input_order])],
            lengths[input_order],
        )


def make_encoder_factory(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[], Encoder]:
    """Return a function that gets the Python worker's encoder, reusing its cache across tasks.

    The tokenizer file is read on the driver, so executors do not need a copy of it.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers cache a broadcast value across tasks and release it along with the broadcast.
        cache = broadcast.value
        if "encoder" not in cache:
            cache["encoder"] = Encoder(cache["definition"], end_id)
        return cache["encoder"]

    return get_encoder


def _build_no_split_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """Wrap the same model for separator-joined plain words, or return None if ids could differ."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    if tokenizer.normalizer is not None or not isinstance(pre_tokenizer, ByteLevel):
        return None
    if (
        pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
        or not isinstance(model, BPE)
    ):
        return None
    has_word_markers = model.continuing_subword_prefix or model.end_of_word_suffix
    if has_word_markers or model.dropout or model.ignore_merges:
        return None
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not all(
        re.fullmatch(_SPECIAL_TOKEN_PATTERN, token.content) for token in added_tokens
    ):
        return None
    ((separator, _),) = pre_tokenizer.pre_tokenize_str(_WORD_SEPARATOR)
    if [token for token in tokenizer.get_vocab() if separator in token] != [separator]:
        return None
    no_split_tokenizer = Tokenizer(model)
    no_split_tokenizer.pre_tokenizer = ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    return no_split_tokenizer


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [np.zeros(0, np.int32)]
    lengths = [np.zeros(0, np.int64)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        chunk = words.slice(start, _WORDS_PER_CALL).to_pylist()
        encoding = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.int32))
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(chunk))
        )
    return np.concatenate(ids), np.concatenate(lengths)


def _encode_plain_words(
    no_split_tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    step = _PLAIN_WORDS_PER_CALL
    chunks = (
        _WORD_SEPARATOR.join(word_list[i : i + step]) + _WORD_SEPARATOR
        for i in range(0, len(word_list), step)
    )
    encoded_chunks = (
        no_split_tokenizer.encode_batch_fast([text])[0].ids for text in chunks
    )
    ids = np.fromiter(chain.from_iterable(encoded_chunks), np.int32)
    is_separator = ids == no_split_tokenizer.encode(_WORD_SEPARATOR).ids[0]
    return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1


def _letter_boundary_mask(data: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
    """Mark byte boundaries between a letter and following punctuation or a lone newline before it."""
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    for punctuation in b".,!?;:":
        is_boundary[1:-1] |= is_letter[:-1] & (data[1:] == punctuation)
    is_boundary[1:-1] |= word_ends[:-2] & (data[:-1] == ord("\n")) & is_letter[1:]
    return is_boundary


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Mark byte boundaries where whitespace follows a visible character."""
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = is_space(data[1:]) & (data[:-1] > 0x20)
    # Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
    is_word_end[2:] &= data[:-1] != 0xC2
    is_word_end[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return is_word_end
