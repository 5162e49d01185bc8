"""Near-duplicate detection with SimHash (Charikar, STOC 2002).

A text's 64-bit fingerprint is a bitwise majority vote over its word shingle hashes, so similar
texts have a small Hamming distance. Groups are connected components of nearby fingerprints.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linemetrics.llm.batches import ROW_COLUMN, pack_row, unpack_row, map_text_batches
from linemetrics.llm.gray_index import find_near_duplicate_pairs
from linemetrics.llm.ragged import (
    get_string_buffers,
    lengths_to_offsets,
    parent_indices,
    ranges,
)
from linemetrics.llm.words import split_words
from linemetrics.operators.components import connected_components
from linemetrics.sources.files import written_out

SHINGLE_WORDS = 3
MAX_BITS = 2

_SEED = 42


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add each text's ``fingerprint``: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text with too few
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return map_text_batches(
        docs, partial(_compute_fingerprints, size=shingle_words), "fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_bits``. ``component_id``
    is the smallest id in the component, and is null only if all its ids are. Texts without words
    are matched like any others. Fingerprints are deduplicated first, so exact duplicates add no
    search cost.
    """
    fingerprints, representatives = _find_group_representatives(
        docs, shingle_words, max_bits
    )
    return fingerprints.join(representatives.drop("key"), "fingerprint").select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Keep the row with the smallest id in each group, picking one if ids are null or tied."""
    _, representatives = _find_group_representatives(docs, shingle_words, max_bits)
    keys = representatives.where("key = leader").select("key")
    deduplicated = docs.select(_doc_sort_key(), pack_row(docs)).dropDuplicates(["key"])
    return unpack_row(deduplicated.join(keys, "key").select(ROW_COLUMN))


def _doc_sort_key() -> Column:
    """Return a key that identifies documents and sorts them by id, nulls last."""
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"))
    # Make the fields nullable, as they are in files, so joins need no cast or extra shuffle.
    return key.cast("struct<is_null: boolean, doc_id: long, tie: long>").alias("key")


def _find_group_representatives(
    docs: DataFrame, shingle_words: int, max_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each fingerprint's minimum ``key`` and group ``leader``."""
    keyed = with_fingerprints(docs.select(_doc_sort_key(), "text"), shingle_words)
    fingerprints = written_out(keyed.drop("text"), "fingerprints")
    min_keys = fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    min_keys = written_out(min_keys, "different-fingerprints")

    components = connected_components(find_near_duplicate_pairs(min_keys, max_bits))
    members = min_keys.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    members = written_out(members, "linked-fingerprints")
    component_keys = written_out(
        members.groupBy("component").agg(F.min("key").alias("head")), "group-heads"
    )
    assignments = members.join(component_keys, "component").select(
        "fingerprint", "head"
    )
    representatives = min_keys.join(assignments, "fingerprint", "left").select(
        "fingerprint", "key", F.coalesce("head", "key").alias("leader")
    )
    # Reading from files shuffles both sides of a later join, which lets Spark split skewed keys.
    return fingerprints, written_out(representatives, "group-leaders")


def _compute_fingerprints(texts: pa.Array, size: int) -> list[np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    buffer, word_starts = get_string_buffers(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - size + 1, n_words > 0)
    text_indices = parent_indices(lengths_to_offsets(n_shingles))
    first_words = ranges(offsets[:-1], n_shingles)
    ends = word_starts[np.minimum(first_words + size, offsets[text_indices + 1])] - 1

    data = buffer.tobytes()
    spans = zip(memoryview(word_starts[first_words]), memoryview(ends))
    hashes = np.fromiter(
        (xxh64_intdigest(data[start:end], _SEED) for start, end in spans),
        "<u8",
        len(first_words),
    )

    # A histogram of byte values is cheaper than counting each bit separately.
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        np.float64
    )
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return [
        np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1)
        .view("<i8")
        .ravel()
    ]
