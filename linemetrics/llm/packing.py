"""Order-preserving packing of documents into training sequences.

A sequence can end at a document boundary at no cost, or at a sentence boundary with a penalty.
Dynamic programming finds the split points that minimize padding plus penalties, using a monotonic
queue to find each candidate's best predecessor in amortized constant time.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemetrics.llm.batches import split_batches
from linemetrics.llm.ragged import to_list_array, split_ranges
from linemetrics.llm.shards import SHARD_BYTES, Shards
from linemetrics.llm.token_files import checksums
from linemetrics.llm.tokenizing import END_ID, EncodedBatch, make_encoder_factory

_SEGMENTS_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, ids array<int>"
)

_SEQUENCES_PER_SHARD = 1 << 32

# Sentences longer than this fraction of the window may be split at intervals of that length.
_LONG_SENTENCE_FRACTION = 1 / 16


@dataclass(frozen=True)
class PackingCosts:
    """Sequence length and the penalties for splitting a document, measured in padding tokens."""

    window: int = 4096
    between_sentences: int = 32
    within_sentence: int = 256


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    costs: PackingCosts = PackingCosts(),
    end_id: int = END_ID,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into sequences in id order, appending ``end_id`` to each document.

    Returns one row per segment: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, ``ids`` and ``ids_crc32``.
    Sequence ids increase in document order, with gaps between shards. Other columns are dropped.

    An empty text yields only the end id. Null ids sort first, and duplicate rows are packed once
    per occurrence. Splits are optimal within each batch of texts (roughly a hundred sequences),
    and the incomplete last sequence carries over to the shard's next batch.
    """
    get_encoder = make_encoder_factory(docs.sparkSession, tokenizer_path, end_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover, start_offset, n_sequences = [], 0, 0
        for batch, next_batch in pairwise(chain(split_batches(batches), [None])):
            rows = pa.concat_batches([*carryover, batch])
            tokens = get_encoder().encode(rows["text"])
            positions, penalties = _find_split_candidates(tokens, start_offset, costs)
            splits = positions[
                find_optimal_splits(
                    positions, penalties, costs.window, next_batch is not None
                )
            ]
            first_sequence_id = (
                rows["shard"][0].as_py() * _SEQUENCES_PER_SHARD + n_sequences
            )
            yield _build_segments(rows["doc_id"], tokens, splits, first_sequence_id)
            n_sequences += len(splits) - 1
            first_pending = np.searchsorted(tokens.offsets, splits[-1], "right") - 1
            carryover = [rows.slice(first_pending)]
            start_offset = splits[-1] - tokens.offsets[first_pending]

    return (
        Shards.of(docs, shard_bytes)
        .arranged(docs)
        .mapInArrow(pack_partition, _SEGMENTS_SCHEMA)
    )


def build_padded_sequences(
    segments: DataFrame, window: int = PackingCosts.window, pad_id: int = 0
) -> DataFrame:
    """Return ``input_ids`` per ``sequence_id``, with ``piece_lengths`` for the attention mask.

    Sequences are padded to ``window`` unless their length is already a power of two.
    """
    sorted_segments = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = segments.groupBy("sequence_id").agg(
        F.flatten(sorted_segments["ids"]).alias("input_ids"),
        sorted_segments["length"].alias("piece_lengths"),
    )
    length = F.size("input_ids")
    pad_length = F.when(F.bit_count(length) == 1, 0).otherwise(window - length)
    padded = F.concat("input_ids", F.array_repeat(F.lit(pad_id), pad_length))
    return sequences.withColumn("input_ids", padded)


def find_optimal_splits(
    positions: np.ndarray, penalties: np.ndarray, window: int, has_more: bool = False
) -> list[int]:
    """Return the indices of the minimum-cost path from the first to the last of ``positions``.

    Positions must be ascending. Each step spans at most ``window`` and costs its padding plus the
    penalty at its end position. If ``has_more``, the path may end anywhere in the last window.
    """
    offsets = positions.tolist()
    split_costs = penalties.tolist()
    # A step's padding is the window minus its span, and the spans sum to the distance covered,
    # so paths to the same position can be compared by window count and penalties alone.
    min_costs = [0] * len(offsets)
    predecessors = [0] * len(offsets)
    queue = deque([0])
    for i in range(1, len(offsets)):
        window_start = offsets[i] - window
        while offsets[queue[0]] < window_start:
            queue.popleft()
        predecessors[i] = best = queue[0]
        min_costs[i] = cost = min_costs[best] + window + split_costs[i]
        while min_costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(i)

    path = [
        (
            min(queue, key=lambda i: min_costs[i] - offsets[i])
            if has_more
            else len(offsets) - 1
        )
    ]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return path[::-1]


def _find_split_candidates(
    tokens: EncodedBatch, start_offset: int, costs: PackingCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate split positions at or after ``start_offset`` and their penalties."""
    boundaries = np.union1d(tokens.offsets, tokens.sentence_ends)
    max_length = max(int(costs.window * _LONG_SENTENCE_FRACTION), 1)
    positions = np.append(
        split_ranges(boundaries[:-1], np.diff(boundaries), max_length)[1],
        boundaries[-1],
    )
    penalties = np.full(len(positions), costs.within_sentence)
    penalties[np.searchsorted(positions, boundaries)] = costs.between_sentences
    penalties[np.searchsorted(positions, tokens.offsets)] = 0
    return positions[positions >= start_offset], penalties[positions >= start_offset]


def _build_segments(
    doc_ids: pa.Array, tokens: EncodedBatch, splits: np.ndarray, first_sequence_id: int
) -> pa.RecordBatch:
    boundaries = np.union1d(splits, tokens.offsets.clip(splits[0], splits[-1]))
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(tokens.offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(splits, starts, "right") - 1
    ids = to_list_array(tokens.ids, boundaries)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - tokens.offsets[doc_indices],
            "length": np.diff(boundaries),
            "ids_crc32": checksums(ids),
            "doc_tokens": np.diff(tokens.offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - splits[sequence_indices],
            "ids": ids,
        }
    )
