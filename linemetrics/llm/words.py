"""Word tokenization utilities. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linemetrics.llm.ragged import get_string_buffers, lengths_to_offsets

# Size limit for a task's vocabulary, including offsets: about two million words.
VOCABULARY_BYTES = 32 << 20


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, or tab through carriage return)."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def drop_empty_strings(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists and return their non-empty strings with per-list offsets."""
    strings = lists.flatten()
    is_non_empty = pc.binary_length(strings).to_numpy() > 0
    offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
    return strings.filter(is_non_empty), lengths_to_offsets(is_non_empty)[offsets]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words with per-text offsets."""
    return drop_empty_strings(pc.ascii_split_whitespace(texts))


def count_words(texts: pa.Array) -> np.ndarray:
    """Return the number of words in each text."""
    data, offsets = get_string_buffers(texts)
    space_mask = is_space(data)
    is_boundary = np.append(True, space_mask)
    is_boundary[offsets] = True
    return np.diff(
        np.searchsorted(np.flatnonzero(is_boundary[:-1] & ~space_mask), offsets)
    )


def has_letter(words: pa.Array) -> np.ndarray:
    """Return a mask of words that contain a Unicode letter."""
    return pc.match_substring_regex(words, r"\p{L}").to_numpy(zero_copy_only=False)


def lookup_word_indices(vocabulary: pa.Array, unique_words: pa.Array) -> np.ndarray:
    """Return the index of each unique word in ``vocabulary``, or -1 if it is missing."""
    # Hash the short array and probe with the long one so the hash table fits in the CPU cache.
    matches = pc.index_in(vocabulary, value_set=unique_words).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(matches >= 0)
    indices = np.full(len(unique_words), -1)
    indices[matches[matched_indices]] = matched_indices
    return indices


class Vocabulary:
    """Assigns IDs to the words seen by a task so that each is processed only once."""

    def __init__(self) -> None:
        self.words = pa.array([], pa.binary())

    def is_full(self) -> bool:
        """Return whether the vocabulary exceeds its size limit and should be replaced."""
        return self.words.nbytes > VOCABULARY_BYTES

    def add(self, unique_words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Add unseen words, returning the ID of every input word and the newly added words."""
        word_ids = lookup_word_indices(self.words, unique_words)
        unseen_indices = np.flatnonzero(word_ids < 0)
        word_ids[unseen_indices] = len(self.words) + np.arange(len(unseen_indices))
        new_words = unique_words.take(unseen_indices)
        self.words = pa.concat_arrays([self.words, new_words])
        return word_ids, new_words
