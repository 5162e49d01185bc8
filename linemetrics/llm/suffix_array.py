"""Suffix array construction with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, JACM 2006)."""

import numpy as np

from linemetrics.llm.ragged import (
    uint64_cover_offsets,
    sliding_uint64,
    lengths_to_offsets,
    parent_indices,
    ranges,
)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be in [1, 2^31)."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    # Row i holds the triple starting at 3i. The zero padding at the end sorts before every symbol.
    n_triples = -(-size // 3)
    triples = np.zeros((n_triples + 1, 3), np.int64)
    triples.ravel()[:size] = symbols
    first, second, third = triples.T

    # Rank the sample triples at 3i + 1 and 3i + 2, and recurse on the ranks if there are ties.
    mod1_rows = slice(n_triples)
    mod2_rows = slice(size // 3)
    ranks = _rank_triples(
        np.concatenate([second[mod1_rows], third[mod2_rows]]),
        np.concatenate([third[mod1_rows], first[1:][mod2_rows]]),
        np.concatenate([first[1:][mod1_rows], second[1:][mod2_rows]]),
    )
    if ranks.max() < len(ranks):
        sample_order = build_suffix_array(ranks)
        ranks[sample_order] = np.arange(1, len(ranks) + 1)
    else:
        sample_order = np.empty_like(ranks)
        sample_order[ranks - 1] = np.arange(len(ranks))
    mod1_ranks, mod2_ranks = np.zeros((2, n_triples + 1), np.int64)
    mod1_ranks[mod1_rows], mod2_ranks[mod2_rows] = ranks[:n_triples], ranks[n_triples:]

    # A non-sample suffix, at 3i, is one symbol followed by a sample suffix. Comparing it with a
    # sample suffix takes at most two symbols before both reach sample suffixes with known ranks.
    pair_keys = _pack_pair(first[mod1_rows], mod1_ranks[mod1_rows])
    mod0 = np.argsort(pair_keys)
    mod1 = sample_order[sample_order < n_triples]
    mod2 = sample_order[sample_order >= n_triples] - n_triples
    n_mod1_below = np.searchsorted(
        _pack_pair(second[mod1], mod2_ranks[mod1]), pair_keys[mod0]
    )
    triple_keys = _sort_keys(
        np.concatenate([first[mod0], third[mod2]]),
        np.concatenate([second[mod0], first[mod2 + 1]]),
        np.concatenate([mod2_ranks[mod0], mod1_ranks[mod2 + 1]]),
    )
    n_mod2_below = np.searchsorted(triple_keys[n_triples:], triple_keys[:n_triples])

    is_mod0 = np.zeros(n_triples + len(sample_order), bool)
    is_mod0[np.arange(n_triples) + n_mod1_below + n_mod2_below] = True
    merged = np.empty(len(is_mod0), np.int64)
    merged[is_mod0] = 3 * mod0
    merged[~is_mod0] = 3 * sample_order + np.where(
        sample_order < n_triples, 1, 2 - 3 * n_triples
    )
    return merged[len(merged) - size :]


def min_label_per_window(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, window_size: int
) -> np.ndarray:
    """For each window of each string, in order, return the minimum label of strings containing it.

    ``window_size`` must be at least 8 bytes, and no string may be shorter. Equal windows are
    prefixes of adjacent suffixes, so a single pass over the suffix array finds them all.
    """
    n_windows = np.diff(offsets) - window_size + 1
    string_indices = parent_indices(lengths_to_offsets(n_windows))
    starts = ranges(offsets[:-1], n_windows)
    # End each string with a unique sentinel so that string length bounds the recursion depth.
    symbols = np.insert(
        data.astype(np.int32) + 1, offsets[1:], 257 + np.arange(len(labels))
    )
    position_to_window = np.full(len(symbols), -1)
    position_to_window[starts + string_indices] = np.arange(len(starts))
    sorted_windows = position_to_window[build_suffix_array(symbols)]
    sorted_windows = sorted_windows[sorted_windows >= 0]

    is_group_start = np.arange(len(sorted_windows)) == 0
    words = sliding_uint64(data)
    sorted_starts = starts[sorted_windows]
    for shift in uint64_cover_offsets(window_size):
        chunks = words[sorted_starts + shift]
        is_group_start[1:] |= chunks[1:] != chunks[:-1]

    min_labels = np.empty(len(sorted_windows), labels.dtype)
    group_mins = np.minimum.reduceat(
        labels[string_indices[sorted_windows]], np.flatnonzero(is_group_start)
    )
    min_labels[sorted_windows] = group_mins[np.cumsum(is_group_start) - 1]
    return min_labels


def _pack_pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high << 32 | low


def _sort_keys(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """Encode triples as integer keys that preserve lexicographic order."""
    if max(first.max(), second.max(), third.max()) < 1 << 21:
        return first << 42 | second << 21 | third
    return _pack_pair(_dense_ranks(_pack_pair(first, second)), third)


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1] + 1


def _rank_triples(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    """Return the 1-based dense rank of each triple."""
    return _dense_ranks(_sort_keys(first, second, third))
