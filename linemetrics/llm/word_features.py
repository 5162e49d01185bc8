"""Word features for language identification: affixes, character n-grams and lexicon membership."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linemetrics.llm.ragged import (
    get_string_buffers,
    factorize,
    lengths_to_offsets,
    parent_indices,
    splitmix64,
)
from linemetrics.llm.words import has_letter, split_words

NUM_HASHED_FEATURES = 1 << 18

_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4


@dataclass(frozen=True)
class Spellings:
    """The words in a text batch that contain a letter, lowercased and stripped of non-letters."""

    different: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Spellings":
        """Extract and normalize the words in ``texts``.

        ``codes`` index into ``different``; ``places`` are positions among all words of the text.
        """
        words, offsets = split_words(texts)
        codes, unique_words = factorize(words)
        contains_letter = has_letter(unique_words)[codes]
        letters_only = pc.replace_substring_regex(unique_words, r"[^\p{L}\p{M}]+", "")
        spelling_codes, spellings = factorize(pc.utf8_lower(letters_only))
        positions = (np.arange(len(words)) - offsets[parent_indices(offsets)])[
            contains_letter
        ]
        return cls(
            spellings,
            spelling_codes[codes[contains_letter]],
            lengths_to_offsets(contains_letter)[offsets],
            positions,
        )


def feature_count(lexicons: Sequence[pa.Array]) -> int:
    """Return the number of hashed features plus one per lexicon and one per lexicon entry."""
    return NUM_HASHED_FEATURES + sum(len(lexicon) + 1 for lexicon in lexicons)


def extract_features(
    spellings: pa.Array, lexicons: Sequence[pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return all features as parallel arrays of spelling indices and feature ids."""
    padded = pc.binary_join_element_wise("^", spellings.cast(pa.string()), "$", "")
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    code_points = np.frombuffer(
        get_string_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    char_to_word = parent_indices(offsets)
    remaining_chars = offsets[char_to_word + 1] - np.arange(len(code_points))

    word_indices, feature_ids = [], []
    hashes = np.zeros(len(code_points), np.uint64)
    for length in range(1, _MAX_AFFIX_LENGTH + 2):
        hashes = splitmix64(hashes + np.roll(code_points, 1 - length))
        mask = remaining_chars >= length
        if length > _MAX_NGRAM_LENGTH:
            mask &= (code_points == ord("^")) | (remaining_chars == length)
        word_indices.append(char_to_word[mask])
        feature_ids.append((hashes[mask] & (NUM_HASHED_FEATURES - 1)).view(np.int64))

    base_id = NUM_HASHED_FEATURES
    for lexicon in lexicons:
        entry_indices = (
            pc.index_in(spellings, value_set=lexicon).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(entry_indices >= 0)
        word_indices += [matched, matched]
        feature_ids += [
            np.full(len(matched), base_id),
            base_id + 1 + entry_indices[matched],
        ]
        base_id += len(lexicon) + 1
    return np.concatenate(word_indices), np.concatenate(feature_ids)
