"""Exact substring deduplication across documents, using a sharded suffix array.

Building one suffix array for a whole corpus would take many times the corpus size in memory.
However, only suffixes that share their first 50 bytes need to be sorted together, so suffixes are
partitioned into shards by the anchor of those bytes (see :mod:`.fragments`) without losing matches:

1. Documents are hash-partitioned into blocks, and anchors are counted across all blocks. A suffix
   whose anchor occurs only once in the corpus cannot have a match and is not shuffled.
2. Each shard sorts its suffixes with the difference-cover algorithm and compares adjacent prefixes
   to find the earliest document containing each window.
3. The results are shuffled back to the blocks, which remove spans found in an earlier document.

A block sends each distinct anchor and fragment only once, and the windows of hot anchors are spread
across all shards to avoid skew. The data for each sender-receiver pair is shuffled as a single row
of arrays. Responses (``answers``) preserve the order of requests (``questions``), so neither needs
to include positions.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from linemetrics.llm.batches import (
    ROW_COLUMN,
    pack_row,
    doc_id_as_long,
    sanitize_text,
    unpack_row,
    build_passthrough_schema,
)
from linemetrics.llm.fragments import (
    HOT,
    SHARED,
    UNIQUE,
    Collapsed,
    Fragments,
    deduplicate_fragments,
)
from linemetrics.llm.ragged import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    get_string_buffers,
    lengths_to_offsets,
    ranges,
    runs,
)
from linemetrics.llm.suffix_array import min_label_per_window
from linemetrics.session import get_shuffle_partitions

MIN_BYTES = 50
BLOCK_BYTES = 4 << 20
HOT_ANCHOR_COUNT = 100_000

_MAX_WINDOW_BYTES = 4096
_MIN_BLOCK_BYTES = 256 << 10

# Each shard is sorted a few buckets at a time so that the suffix arrays fit in the CPU cache.
_NUM_BUCKETS = 128
_SUFFIX_ARRAY_BYTES = 128 << 10

_ANCHORS_SCHEMA = "receiver int, sender int, tags array<int>, counts array<int>"
_ANCHOR_KINDS_SCHEMA = "receiver int, sender int, kinds array<tinyint>"
_FRAGMENTS_SCHEMA = (
    "receiver int, sender int, lanes array<tinyint>, doc_ids array<long>, lengths array<short>, "
    "texts binary"
)
_EARLIEST_DOCS_SCHEMA = "receiver int, sender int, earliest array<long>"
_RESULT_SCHEMA = (
    "text string, n_bytes long, removed_spans array<struct<start: long, length: long>>, "
    "kept_bytes binary"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor_count: int = HOT_ANCHOR_COUNT,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Adds ``n_bytes`` (the original UTF-8 size), the maximal ``removed_spans`` and ``kept_bytes``.
    ``text`` is replaced with the remaining text, dropping any partially removed character; null
    becomes empty. Matches are found in the original input and never cross document boundaries.

    Duplicates within a document or between rows with the same id are kept. Null ids sort last.
    ``block_bytes`` and ``hot_anchor_count`` only tune performance and never affect the result.
    """
    if not 8 <= min_bytes <= _MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from 8 to {_MAX_WINDOW_BYTES}")
    total_bytes = docs.agg(F.sum(F.octet_length(sanitize_text()) + 1)).first()[0] or 1
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        min(n_partitions, total_bytes // _MIN_BLOCK_BYTES),
    )
    plan = _DedupPlan(min_bytes, n_blocks, hot_anchor_count)

    # All three passes over the blocks reuse this single shuffle of the texts.
    block = (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int").alias("block")
    )
    rows = docs.select(
        block, doc_id_as_long(), sanitize_text(), pack_row(docs, without=["text"])
    )
    blocks = rows.repartition(n_partitions, "block").groupBy("block")

    def shuffle_by_receiver(messages: DataFrame) -> DataFrame:
        return messages.repartition(n_partitions, "receiver")

    def apply_step(groups: GroupedData, step: Callable, schema: str) -> DataFrame:
        return groups.applyInArrow(lambda group: step(plan, group), schema)

    anchors = shuffle_by_receiver(apply_step(blocks, _emit_anchors, _ANCHORS_SCHEMA))
    kinds = shuffle_by_receiver(
        apply_step(anchors.groupBy("receiver"), _count_anchors, _ANCHOR_KINDS_SCHEMA)
    )

    blocks_with_kinds = blocks.cogroup(kinds.groupBy("receiver"))
    candidates = shuffle_by_receiver(
        blocks_with_kinds.applyInArrow(
            partial(_emit_candidate_fragments, plan), _FRAGMENTS_SCHEMA
        )
    )
    earliest_docs = apply_step(
        candidates.groupBy("receiver"), _find_earliest_docs, _EARLIEST_DOCS_SCHEMA
    )

    responses = shuffle_by_receiver(
        kinds.unionByName(earliest_docs, allowMissingColumns=True)
    )
    blocks_with_responses = blocks.cogroup(responses.groupBy("receiver"))
    output_schema = build_passthrough_schema(rows, _RESULT_SCHEMA)
    deduped_df = blocks_with_responses.applyInArrow(
        partial(_deduplicate_block, plan), output_schema
    )
    return unpack_row(deduped_df, *output_schema.names[1:])


@dataclass(frozen=True)
class _DedupPlan:
    """Settings shared by all steps. ``parts`` is both the block count and the shard count."""

    window: int
    parts: int
    hot_anchor_count: int


def _emit_anchors(plan: _DedupPlan, block: pa.Table) -> pa.Table:
    """Emit a block's distinct anchors and their counts, grouped by destination shard."""
    keys, counts = np.unique(
        _keys(plan, _extract_block_fragments(plan, block)[1]), return_counts=True
    )
    tags = keys.astype(np.int32)
    counts = counts.astype(np.int32)
    return _build_requests(block, keys >> 32, tags=tags, counts=counts)


def _count_anchors(plan: _DedupPlan, questions: pa.Table) -> pa.Table:
    """Classify each anchor sent to a shard as unique, shared or hot by its corpus-wide count."""
    _, anchor_indices = np.unique(
        _flatten_column(questions, "tags").to_numpy(), return_inverse=True
    )
    counts = np.bincount(
        anchor_indices, _flatten_column(questions, "counts").to_numpy()
    )
    kinds = np.select(
        [counts == 1, counts < plan.hot_anchor_count], [UNIQUE, SHARED], HOT
    )
    return _build_responses(
        questions,
        _offsets(questions, "tags"),
        kinds=kinds.astype(np.int8)[anchor_indices],
    )


def _emit_candidate_fragments(
    plan: _DedupPlan, block: pa.Table, answers: pa.Table
) -> pa.Table:
    """Emit a block's fragments that may contain duplicates, grouped by destination shard."""
    outgoing = _select_candidate_fragments(
        plan, _extract_block_fragments(plan, block)[1], answers
    )[-1].different
    buckets = (outgoing.addresses % _NUM_BUCKETS).astype(np.int8)
    receivers = _keys(plan, outgoing) >> 32
    offsets = np.append(outgoing.starts, len(outgoing.data))
    lengths = np.diff(offsets).astype(np.int16)
    requests = _build_requests(
        block, receivers, lanes=buckets, doc_ids=outgoing.doc_ids, lengths=lengths
    )
    # Spark's default shuffle codec has no entropy coding and compresses short fragments poorly.
    compressor = ZstdCompressor(level=1)
    payloads = [
        compressor.compress(outgoing.data[a:b])
        for a, b in pairwise(offsets[runs(receivers)])
    ]
    return requests.append_column("texts", pa.array(payloads, pa.binary()))


def _find_earliest_docs(plan: _DedupPlan, questions: pa.Table) -> pa.Table:
    """Find the earliest document containing each window sent to a shard."""
    doc_ids, buckets = (
        _flatten_column(questions, name).to_numpy() for name in ("doc_ids", "lanes")
    )
    data = b"".join(map(ZstdDecompressor().decompress, questions["texts"].to_pylist()))
    texts = to_binary_array(
        data, lengths_to_offsets(_flatten_column(questions, "lengths").to_numpy())
    )
    shard = Collapsed.of(texts, doc_ids, buckets, plan.window)
    earliest_ids = shard.expanded(
        np.concatenate(list(_iter_earliest_by_bucket(shard.different)))
    )
    window_offsets = lengths_to_offsets(shard.different.n_windows[shard.codes])
    return _build_responses(
        questions, window_offsets[_offsets(questions, "lengths")], earliest=earliest_ids
    )


def _deduplicate_block(
    plan: _DedupPlan, block: pa.Table, answers: pa.Table
) -> pa.Table:
    """Recompute a block's requests, align the responses with them and remove duplicate spans."""
    docs, fragments = _extract_block_fragments(plan, block)
    candidates, deduped, outgoing = _select_candidate_fragments(
        plan, fragments, answers
    )
    earliest_ids = _flatten_column(answers.sort_by("sender"), "earliest").to_numpy()
    earliest_ids = deduped.expanded(outgoing.expanded(earliest_ids))
    is_duplicate = earliest_ids < np.repeat(candidates.doc_ids, candidates.n_windows)
    return _remove_spans(
        docs, ranges(candidates.starts, candidates.n_windows)[is_duplicate], plan.window
    )


def _extract_block_fragments(
    plan: _DedupPlan, block: pa.Table
) -> tuple[pa.RecordBatch, Fragments]:
    """Return a block's documents, sorted so every pass sees the same order, and its fragments."""
    sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    (docs,) = sorted_block.combine_chunks().to_batches()
    return docs, Fragments.of(docs, plan.window)


def _keys(plan: _DedupPlan, fragments: Fragments) -> np.ndarray:
    """Pack each address's shard id (monotonic in the address) and low 32 bits into one key.

    Key collisions between anchors are harmless: they only produce extra candidate windows.
    """
    receivers = (fragments.addresses >> 32) * plan.parts >> 32
    return receivers << 32 | fragments.addresses & 0xFFFFFFFF


def _select_candidate_fragments(
    plan: _DedupPlan, fragments: Fragments, answers: pa.Table
) -> tuple[Fragments, Collapsed, Collapsed]:
    """Return the fragments with non-unique anchors: as is, deduplicated, and as sent to shards."""
    _, anchor_indices = np.unique(_keys(plan, fragments), return_inverse=True)
    kinds = _flatten_column(answers.sort_by("sender"), "kinds").to_numpy()[
        anchor_indices
    ]
    candidates = fragments.take(kinds != UNIQUE)
    deduped = deduplicate_fragments(candidates)
    split_fragments = deduped.different.split(fragments.addresses[kinds == HOT])
    return candidates, deduped, deduplicate_fragments(split_fragments)


def _build_requests(
    block: pa.Table, receivers: np.ndarray, **columns: pa.Array | np.ndarray
) -> pa.Table:
    """Build one row of list columns per receiver. ``receivers`` must be sorted ascending."""
    offsets = runs(receivers)
    receiver_ids = receivers[offsets[:-1]].astype(np.int32)
    list_columns = {
        name: to_list_array(values, offsets) for name, values in columns.items()
    }
    return pa.table(
        {
            "receiver": receiver_ids,
            "sender": pa.repeat(block["block"][0], len(receiver_ids)),
            **list_columns,
        }
    )


def _build_responses(
    questions: pa.Table, offsets: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    list_columns = {
        name: to_list_array(values, offsets) for name, values in columns.items()
    }
    return pa.table(
        {
            "receiver": questions["sender"],
            "sender": questions["receiver"],
            **list_columns,
        }
    )


def _flatten_column(messages: pa.Table, name: str) -> pa.Array:
    return messages[name].combine_chunks().flatten()


def _offsets(messages: pa.Table, name: str) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(messages[name]).to_numpy())


def _iter_earliest_by_bucket(shard: Fragments) -> Iterator[np.ndarray]:
    offsets = np.append(shard.starts, len(shard.data))
    bucket_offsets = runs(shard.addresses)
    for start, end in pairwise(
        bucket_offsets[runs(offsets[bucket_offsets[:-1]] // _SUFFIX_ARRAY_BYTES)]
    ):
        data = shard.data[offsets[start] : offsets[end]]
        local_offsets = offsets[start : end + 1] - offsets[start]
        yield min_label_per_window(
            data, local_offsets, shard.doc_ids[start:end], shard.window
        )


def _remove_spans(
    docs: pa.RecordBatch, dup_starts: np.ndarray, window: int
) -> pa.Table:
    """Remove duplicate windows from a block, given their ascending byte offsets within it."""
    _, offsets = get_string_buffers(docs["text"])
    doc_boundaries = np.searchsorted(dup_starts, offsets)
    boundaries = np.union1d(
        np.flatnonzero(np.diff(dup_starts) > window) + 1, doc_boundaries
    )
    span_offsets = np.searchsorted(boundaries, doc_boundaries)
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    starts = dup_starts[boundaries[:-1]] - doc_starts
    ends = dup_starts[boundaries[1:] - 1] + window - doc_starts

    texts, kept_bytes = [], []
    for text, (lo, hi) in zip(docs["text"].cast(pa.binary()), pairwise(span_offsets)):
        text_bytes = text.as_py()
        parts = [
            text_bytes[a:b] for a, b in zip([0, *ends[lo:hi]], [*starts[lo:hi], None])
        ]
        kept_bytes.append(b"".join(parts))
        texts.append("".join(part.decode(errors="ignore") for part in parts))
    return pa.table(
        {
            ROW_COLUMN: docs[ROW_COLUMN],
            "text": pa.array(texts, pa.string()),
            "n_bytes": np.diff(offsets),
            "removed_spans": to_list_array(
                to_struct_array(start=starts, length=ends - starts), span_offsets
            ),
            "kept_bytes": pa.array(kept_bytes, pa.binary()),
        }
    )
