"""Incremental multiset hashing of texts (based on Bellare and Micciancio, Eurocrypt 1997).

Each paragraph (non-empty line) is hashed to a vector, and a text's fingerprint is the sum of these
vectors modulo 2^16. Texts with the same multiset of paragraphs have the same fingerprint,
regardless of order. After an edit, only the changed paragraphs need to be rehashed.

The leading lanes of a vector are uniformly distributed and determine equality. The last 128 are +1
or -1: a random projection that preserves the angle between paragraph count vectors and is used to
estimate similarity.
"""

from functools import partial
from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemetrics.llm.batches import (
    configure_arrow_batch_size,
    split_batches,
    sanitize_text,
)
from linemetrics.llm.ragged import to_binary_array, get_string_buffers, segment_sums
from linemetrics.llm.words import drop_empty_strings

# Enough to avoid accidental collisions. Use 1024 if the input may be adversarial.
UNIFORM_LANES = 128

_SIGN_LANES = 128
_PARAGRAPH_BATCH_SIZE = 8192


def fingerprint(text: Column | str, lanes: int = UNIFORM_LANES) -> Column:
    """Return a text's binary fingerprint, which is all zeros if it is null or has no paragraphs."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        return _serialize_fingerprints(_sum_paragraph_vectors(texts, lanes))

    return F.arrow_udf(hash_texts, "binary")(sanitize_text(text))


def update_fingerprint(
    current: Column | str,
    deleted: Column | str,
    inserted: Column | str,
    lanes: int = UNIFORM_LANES,
) -> Column:
    """Update the ``current`` fingerprint with the ``deleted`` and ``inserted`` paragraphs.

    The rest of the document is not needed. A null fingerprint is treated as that of an empty text.
    """

    def apply_delta(
        fingerprints: pa.Array, old_texts: pa.Array, new_texts: pa.Array
    ) -> pa.Array:
        sum_vectors = partial(_sum_paragraph_vectors, lanes=lanes)
        return _serialize_fingerprints(
            _deserialize_fingerprints(fingerprints, lanes)
            - sum_vectors(old_texts)
            + sum_vectors(new_texts)
        )

    return F.arrow_udf(apply_delta, "binary")(
        current, sanitize_text(deleted), sanitize_text(inserted)
    )


def apply_edits(edits: DataFrame, lanes: int = UNIFORM_LANES) -> DataFrame:
    """Replace ``length`` code points of ``text`` at zero-based offset ``start`` with ``insertion``.

    Adds ``edited_text`` and ``edited_fingerprint``. The latter is computed incrementally from the
    ``fingerprint`` column by rehashing only the paragraphs that the edit touches.

    A null or negative ``start`` or ``length`` is treated as 0, and both are clamped to the end of
    the text. A null text or insertion is treated as empty.
    """
    configure_arrow_batch_size(edits.sparkSession)
    text = sanitize_text()
    insertion = sanitize_text("insertion")

    def clamp(name: str, upper_bound: Column) -> Column:
        return F.least(F.greatest(name, F.lit(0)), upper_bound).cast("int")

    start = clamp("start", F.length(text))
    length = clamp("length", F.length(text) - start)
    prefix = F.left(text, start)
    suffix = F.substr(text, start + length + 1)

    def expand_to_paragraphs(span: Column) -> Column:
        return F.concat(
            F.substring_index(prefix, "\n", -1),
            span,
            F.substring_index(suffix, "\n", 1),
        )

    deleted = expand_to_paragraphs(F.substr(text, start + 1, length))
    return edits.withColumns(
        {
            "edited_text": F.concat(prefix, insertion, suffix),
            "edited_fingerprint": update_fingerprint(
                "fingerprint", deleted, expand_to_paragraphs(insertion), lanes
            ),
        }
    )


def estimate_similarity(
    left: Column | str, right: Column | str, lanes: int = UNIFORM_LANES
) -> Column:
    """Estimate the paragraph overlap between two fingerprints, from 0 to 1.

    Approximates the Dice coefficient of the paragraph counts, with a standard error below 0.09.
    Equal fingerprints return exactly 1. A null fingerprint is treated as that of an empty text.
    """

    def compute_dice(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        decoded = [
            _deserialize_fingerprints(batch, lanes)
            for batch in (left_batch, right_batch)
        ]
        a, b = (
            vectors.view(np.int16)[:, lanes:].astype(np.int64) for vectors in decoded
        )
        dice = 2 * (a * b).sum(axis=1) / np.maximum((a * a + b * b).sum(axis=1), 1)
        return pa.array(
            np.where((decoded[0] == decoded[1]).all(axis=1), 1.0, dice.clip(0, 1))
        )

    return F.arrow_udf(compute_dice, "double")(left, right)


def _sum_paragraph_vectors(texts: pa.Array, lanes: int) -> np.ndarray:
    totals = np.zeros((len(texts), lanes + _SIGN_LANES), np.uint16)
    row_offset = 0
    for batch in split_batches([pa.record_batch([texts], ["text"])]):
        paragraphs, offsets = drop_empty_strings(pc.split_pattern(batch["text"], "\n"))
        for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
            vectors = _hash_paragraphs(
                paragraphs.slice(start, _PARAGRAPH_BATCH_SIZE), lanes
            )
            local_offsets = (offsets - start).clip(0, len(vectors))
            totals[row_offset : row_offset + len(batch)] += segment_sums(
                vectors, local_offsets, np.uint16
            )
        row_offset += len(batch)
    return totals


def _hash_paragraphs(paragraphs: pa.Array, lanes: int) -> np.ndarray:
    digest_size = 2 * lanes + _SIGN_LANES // 8
    digests = (
        shake_128(text).digest(digest_size)
        for text in paragraphs.cast(pa.binary()).to_pylist()
    )
    hash_bytes = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, digest_size)
    signs = 2 * np.unpackbits(hash_bytes[:, 2 * lanes :], axis=1).astype(np.uint16) - 1
    return np.hstack([hash_bytes[:, : 2 * lanes].view("<u2"), signs])


def _serialize_fingerprints(vectors: np.ndarray) -> pa.Array:
    return to_binary_array(
        vectors.ravel(), np.arange(len(vectors) + 1) * 2 * vectors.shape[1]
    )


def _deserialize_fingerprints(fingerprints: pa.Array, lanes: int) -> np.ndarray:
    width = lanes + _SIGN_LANES
    data, offsets = get_string_buffers(fingerprints.fill_null(bytes(2 * width)))
    if (np.diff(offsets) != 2 * width).any():
        raise ValueError(f"expected fingerprints with {lanes} uniform lanes")
    return data.view("<u2").reshape(-1, width)
