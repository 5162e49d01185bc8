"""Split a batch of documents into fragments so that equal windows get equal hash keys.

A window is a fixed-length string. Its anchor is the minimum hash of its half-length substrings
(a minimizer; Roberts et al., Bioinformatics 2004), and so depends only on the window's content.
Adjacent windows usually share an anchor and are grouped into one fragment.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from linemetrics.llm.ragged import (
    to_binary_array,
    get_string_buffers,
    split_ranges,
    uint64_cover_offsets,
    sliding_uint64,
    factorize,
    lengths_to_offsets,
    ranges,
    splitmix64,
)

# Anchor frequency in the corpus: once, more than once, or too often for a single task.
UNIQUE, SHARED, HOT = 0, 1, 2

# Sentinel for a null id, which sorts last.
_MAX_DOC_ID = np.iinfo(np.int64).max

_WINDOW_BATCH_SIZE = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Fragments:
    """Runs of windows in ``data``: start, window count, document id and hash key (address)."""

    data: np.ndarray
    window: int
    starts: np.ndarray
    n_windows: np.ndarray
    doc_ids: np.ndarray
    addresses: np.ndarray

    @classmethod
    def of(cls, docs: pa.RecordBatch, window: int) -> "Fragments":
        """Build fragments from every window that lies within a document, keyed by anchor."""
        data, offsets = get_string_buffers(docs["text"])
        run_starts, anchors = _find_anchor_runs(data, window)
        limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        boundaries = np.sort(
            np.concatenate([run_starts, offsets, limits]), kind="stable"
        )
        doc_indices = np.searchsorted(offsets[:-1], boundaries[:-1], "right") - 1
        lengths = np.where(
            boundaries[:-1] < limits[doc_indices], np.diff(boundaries), 0
        )
        run_indices, starts, n_windows = split_ranges(
            boundaries[:-1], lengths, window - _anchor_length(window) + 1
        )
        hash_keys = splitmix64(
            anchors[np.searchsorted(run_starts, starts, "right") - 1]
        )
        doc_ids = (
            docs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[doc_indices[run_indices]]
        )
        return cls(data, window, starts, n_windows, doc_ids, hash_keys)

    def take(self, selection: np.ndarray) -> "Fragments":
        """Return the selected fragments."""
        columns = (self.starts, self.n_windows, self.doc_ids, self.addresses)
        return Fragments(
            self.data, self.window, *(column[selection] for column in columns)
        )

    def texts(self) -> pa.Array:
        """Return the bytes of each fragment."""
        lengths = self.n_windows + self.window - 1
        max_length = lengths.max(initial=1)
        rows = sliding_window_view(np.pad(self.data, (0, max_length)), max_length)[
            self.starts
        ]
        length_masks = np.tri(max_length + 1, max_length, -1, bool)
        return to_binary_array(rows[length_masks[lengths]], lengths_to_offsets(lengths))

    def split(self, hot_keys: np.ndarray) -> "Fragments":
        """Split fragments with a hot key into single windows, rekeyed by their full content."""
        is_hot = np.isin(self.addresses, hot_keys)
        max_windows = np.where(is_hot, 1, self.window)
        parents, starts, n_windows = split_ranges(
            self.starts, self.n_windows, max_windows
        )
        hash_keys = self.addresses[parents]
        needs_rehash = is_hot[parents]
        for offset in uint64_cover_offsets(self.window):
            words = sliding_uint64(self.data)[starts[needs_rehash] + offset]
            hash_keys[needs_rehash] = splitmix64(hash_keys[needs_rehash] ^ words)
        return Fragments(
            self.data, self.window, starts, n_windows, self.doc_ids[parents], hash_keys
        )


@dataclass(frozen=True)
class Collapsed:
    """Deduplicated fragments sorted by hash key, each with its lowest document id."""

    different: Fragments
    codes: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, doc_ids: np.ndarray, hash_keys: np.ndarray, window: int
    ) -> "Collapsed":
        """Deduplicate fragment texts. Equal texts must have equal hash keys."""
        codes, unique_texts = factorize(texts)
        key_by_code = np.empty(len(unique_texts), hash_keys.dtype)
        key_by_code[codes] = hash_keys
        min_doc_ids = np.full(len(unique_texts), _MAX_DOC_ID)
        np.minimum.at(min_doc_ids, codes, doc_ids)

        order = np.argsort(key_by_code, kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        data, offsets = get_string_buffers(unique_texts.take(order))
        n_windows = np.diff(offsets) - window + 1
        deduplicated = Fragments(
            data,
            window,
            offsets[:-1],
            n_windows,
            min_doc_ids[order],
            key_by_code[order],
        )
        return cls(deduplicated, inverse_order[codes])

    def expanded(self, values: np.ndarray) -> np.ndarray:
        """Map per-window values from the deduplicated fragments back to the original ones."""
        n_windows = self.different.n_windows
        return values[
            ranges(lengths_to_offsets(n_windows)[self.codes], n_windows[self.codes])
        ]


def deduplicate_fragments(fragments: Fragments) -> Collapsed:
    """Deduplicate fragments by content."""
    return Collapsed.of(
        fragments.texts(), fragments.doc_ids, fragments.addresses, fragments.window
    )


def _anchor_length(window: int) -> int:
    return max(window // 2, 8)


def _find_anchor_runs(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run of windows that share an anchor."""
    anchor_length = _anchor_length(window)
    n_candidates = window - anchor_length + 1
    run_starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        words = sliding_uint64(data[start : start + _WINDOW_BATCH_SIZE + window]).copy()
        hashes = np.zeros(len(words) - anchor_length + 8, np.uint64)
        for offset in uint64_cover_offsets(anchor_length):
            hashes ^= words[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered += step
        # Batches overlap by one window to detect an anchor change at the batch boundary.
        change_indices = np.flatnonzero(
            np.append(start == 0, hashes[1:] != hashes[:-1])
        )
        run_starts.append(start + change_indices)
        anchors.append(hashes[change_indices])
    return np.concatenate(run_starts), np.concatenate(anchors)
