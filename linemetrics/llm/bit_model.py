"""Bit-level text prediction with logistic context mixing (based on Mahoney, 2005).

Each predictor looks up how often a 0 and a 1 followed its exact context: the last few bytes and
the preceding bits of the current byte. A mixer computes a weighted sum of the predictors' log odds,
with weights gated by the position in the word and the confidence of the longest context. An
adaptive probability map (APM) then refines the result. The weights and the APM are learned online.

A text is encoded as its words, each terminated by a space, followed by a line feed. Contexts are
chosen so that this decomposes into independent units: a word's *prefix*, which is its first three
bytes conditioned on the last three of the previous word, and its *suffix* conditioned on that
prefix. For shorter words, the trailing space is part of the prefix. Identical units have the same
cost wherever they occur, so a corpus can be reduced to its distinct units and their counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linemetrics.llm.ragged import (
    to_binary_array,
    to_fixed_binary_array,
    get_string_buffers,
    sliding_uint64,
    factorize,
    lengths_to_offsets,
    parent_indices,
    splitmix64,
)

# Context length in bytes for each predictor. All but the last are called short contexts.
CONTEXT_ORDERS = np.array([1, 2, 3, 5, 16])

# A target byte, the previous eight bytes, the eight before those, and its position in the word.
SYMBOL_DTYPE = np.dtype(
    [("near", "<u8"), ("far", "<u8"), ("place", "u1"), ("byte", "u1")]
)

# Number of bytes processed per chunk.
CHUNK_BYTES = 1 << 19

_NUM_POSITIONS = 12
_NUM_CONFIDENCE_LEVELS = 8
_NUM_KNOTS = 25
_MAX_LOG_ODDS = 12
_BYTES_PER_STEP = 2048
_KEYS_PER_SEARCH = 8192
_LEARNING_RATE = 0.05
_PRIOR_COUNT = np.float32(0.2)

# A frequent symbol is split into at most this many weighted samples, shuffled across training steps.
_MAX_MINIBATCHES = 256
_MIN_MINIBATCH_SIZE = 16

# Counter key layout: the order index, five bytes of context, and the next byte.
_ORDER_SHIFT = 48

# A prefix packs into one integer: the previous word's tail, a space, the target bytes, their count.
_PREFIX_CONTEXT_BYTES = 4
_PREFIX_CODED_BYTES = 3

NUM_WEIGHTS = len(CONTEXT_ORDERS) * _NUM_POSITIONS * _NUM_CONFIDENCE_LEVELS
NUM_PARAMETERS = NUM_WEIGHTS + 256 * _NUM_KNOTS


@dataclass(frozen=True)
class BitBatch:
    """A batch of bits to predict. ``zeros`` and ``ones`` have one row of counts per context order."""

    places: np.ndarray
    states: np.ndarray
    bits: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray


def encode_prefixes(
    words: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes for all word prefixes and end-of-text markers, with per-text offsets."""
    data, starts = get_string_buffers(words)
    lengths = np.diff(starts)
    windows = sliding_uint64(np.pad(data, 8))
    tails = _keep_last_bytes(
        windows[starts[1:]], np.minimum(lengths, _PREFIX_CONTEXT_BYTES - 1)
    )
    contexts = np.insert(tails >> 40, offsets[:-1], 0) | ord(" ") << 24

    end_bit = 1 << 8 * np.minimum(lengths, _PREFIX_CODED_BYTES)
    terminated = (
        windows[starts[:-1] + 8].view(np.int64) & (end_bit - 1) | ord(" ") * end_bit
    )
    heads = terminated & 0xFFFFFF | np.minimum(lengths + 1, _PREFIX_CODED_BYTES) << 24
    targets = np.insert(heads, offsets[1:], ord("\n") | 1 << 24).astype(np.uint64)
    return contexts | targets << 32, offsets + np.arange(len(offsets))


def prefix_codes_to_units(codes: pa.Array) -> pa.Array:
    """Unpack each prefix code into its context bytes followed by its target bytes."""
    rows = codes.to_numpy().view(np.uint8).reshape(-1, 8)
    lengths = _PREFIX_CONTEXT_BYTES + rows[:, -1].astype(np.int64)
    return to_binary_array(
        rows[np.arange(8) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def iter_symbol_chunks(
    units: pa.Array, is_prefix: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of unit indices and symbols for the target bytes of prefix and suffix units."""
    terminators = pc.if_else(pa.array(is_prefix, pa.bool_()), b"", b" ")
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(units.cast(pa.binary()), terminators, b"")
    )
    history = sliding_uint64(np.pad(data, (16, 0)))
    for start in range(0, len(data), CHUNK_BYTES):
        byte_idx = np.arange(start, min(start + CHUNK_BYTES, len(data)))
        unit_idx = parent_indices(offsets.clip(start, start + CHUNK_BYTES))
        pos = byte_idx - offsets[unit_idx]
        is_target = pos >= np.where(
            is_prefix[unit_idx], _PREFIX_CONTEXT_BYTES, _PREFIX_CODED_BYTES
        )
        byte_idx = byte_idx[is_target]
        unit_idx = unit_idx[is_target]
        pos = pos[is_target]

        symbols = np.empty(len(byte_idx), SYMBOL_DTYPE)
        symbols["near"] = _keep_last_bytes(history[byte_idx + 8], pos)
        symbols["far"] = _keep_last_bytes(history[byte_idx], pos - 8)
        symbols["place"] = np.minimum(
            pos - _PREFIX_CONTEXT_BYTES * is_prefix[unit_idx], _NUM_POSITIONS - 1
        )
        symbols["byte"] = data[byte_idx]
        if len(symbols):
            yield unit_idx, symbols


def context_sort_keys(symbols: np.ndarray) -> np.ndarray:
    """Return sort keys that make symbols with the same context, short or long, contiguous.

    The high bytes of a key are the short-context bytes of ``near``, and the low bytes are a hash.
    """
    max_short_order = int(CONTEXT_ORDERS[-2])
    return (
        _keep_last_bytes(symbols["near"], max_short_order)
        | _hash_contexts(symbols) >> 8 * max_short_order
    )


def short_context_keys(near: np.ndarray) -> np.ndarray:
    """Return the base counter key (next byte zero) of each context, with one row per short order."""
    return np.stack(
        [
            order_idx << _ORDER_SHIFT | (near >> 64 - 8 * order).view(np.int64) << 8
            for order_idx, order in enumerate(CONTEXT_ORDERS[:-1].tolist())
        ]
    )


class ContextCounts:
    """Next-byte frequencies per context, built from ``symbols`` weighted by ``counts``.

    ``totals`` override the counts for ``total_keys``, for short contexts that also occur elsewhere.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        counts: np.ndarray,
        total_keys: np.ndarray,
        totals: np.ndarray,
    ) -> None:
        context_ids, self._long_contexts = factorize(_long_contexts(symbols))
        local_keys = _keys(symbols, context_ids).ravel()
        keys, inverse = _unique_with_inverse(np.append(local_keys, total_keys))
        key_counts = np.zeros(len(keys), np.int64)
        np.add.at(
            key_counts, inverse[: len(local_keys)], np.tile(counts, len(CONTEXT_ORDERS))
        )
        key_counts[inverse[len(local_keys) :]] = totals
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._before = lengths_to_offsets(key_counts)

    def steps(
        self, symbols: np.ndarray, indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, BitBatch]]:
        """Yield minibatches of ``indices``, each with the bits of the symbols it selects."""
        context_ids = pc.index_in(
            _long_contexts(symbols), value_set=self._long_contexts
        )
        context_ids = context_ids.fill_null(len(self._long_contexts)).to_numpy()
        keys, inverse = _unique_with_inverse(_keys(symbols, context_ids).ravel())
        zeros, ones = self._bit_counts(keys)
        inverse = inverse.reshape(len(CONTEXT_ORDERS), -1)
        shifts = np.arange(8)
        for start in range(0, len(indices), _BYTES_PER_STEP):
            symbol_idx = indices[start : start + _BYTES_PER_STEP]
            with_sentinel = symbols["byte"][symbol_idx, None].astype(np.int64) + 256
            batch = BitBatch(
                places=np.repeat(symbols["place"][symbol_idx].astype(np.int64), 8),
                states=(with_sentinel >> (shifts + 1)).ravel(),
                bits=(with_sentinel >> shifts & 1).ravel(),
                zeros=zeros.take(inverse[:, symbol_idx], axis=0).reshape(
                    len(CONTEXT_ORDERS), -1
                ),
                ones=ones.take(inverse[:, symbol_idx], axis=0).reshape(
                    len(CONTEXT_ORDERS), -1
                ),
            )
            yield symbol_idx, batch

    def _bit_counts(self, keys: np.ndarray) -> np.ndarray:
        """Count the zeros and ones at each bit of each key's byte, conditioned on the higher bits."""
        counts = np.empty((2, len(keys), 8), np.float32)
        for start in range(0, len(keys), _KEYS_PER_SEARCH):
            chunk = slice(start, start + _KEYS_PER_SEARCH)
            low, high = (
                self._keys.searchsorted((keys[chunk] & ~255) + bound)
                for bound in (0, 256)
            )
            for shift in reversed(range(8)):
                split_key = (keys[chunk] >> shift | 1) << shift
                has_zeros = self._keys[low] < split_key
                middle = np.where(has_zeros, high, low)
                search_idx = np.flatnonzero(
                    has_zeros & (self._keys[high - 1] >= split_key)
                )
                middle[search_idx] = self._keys.searchsorted(split_key[search_idx])
                counts[0, chunk, shift] = self._before[middle] - self._before[low]
                counts[1, chunk, shift] = self._before[high] - self._before[middle]
                is_one = keys[chunk] >= split_key
                low = np.where(is_one, middle, low)
                high = np.where(is_one, high, middle)
        return counts


def init_parameters() -> np.ndarray:
    """Return the initial parameters: uniform mixer weights and an identity APM."""
    return np.where(
        np.arange(NUM_PARAMETERS) < NUM_WEIGHTS, 1 / len(CONTEXT_ORDERS), 0
    ).astype(np.float32)


@dataclass(frozen=True)
class BitModel:
    """Context counts and a parameter vector of mixer weights followed by APM corrections."""

    counters: ContextCounts
    parameters: np.ndarray

    def cost(self, symbols: np.ndarray) -> np.ndarray:
        """Return the code length of each symbol in bits."""
        bits = np.zeros(len(symbols), np.float32)
        for start in range(0, len(symbols), CHUNK_BYTES):
            chunk = symbols[start : start + CHUNK_BYTES]
            for symbol_idx, batch in self.counters.steps(chunk, np.arange(len(chunk))):
                *_, mixed = self._mix(batch, leave_out=0)
                error_logits = self._refine(batch, mixed)[-1] * (
                    1 - 2 * batch.bits
                ).astype(np.float32)
                nats = np.log1p(np.exp(error_logits)).reshape(-1, 8).sum(1, float)
                bits[start + symbol_idx] = nats / np.log(2)
        return bits

    def learn(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Update the parameters in place by gradient descent over shuffled distinct symbols.

        The counters include the training bits, so predictions use leave-one-out counts. Otherwise
        the mixer would overfit to contexts seen only once. Step sizes decay as in AdaGrad.
        Returns each parameter's accumulated gradient norm, a measure of the evidence behind it.
        """
        num_samples = np.minimum(-(-counts // _MIN_MINIBATCH_SIZE), _MAX_MINIBATCHES)
        offsets = lengths_to_offsets(num_samples)
        indices = parent_indices(offsets)
        sample_idx = np.arange(len(indices)) - offsets[indices]
        salts = (sample_idx << 8 | symbols["place"][indices]) << 8 | symbols["byte"][
            indices
        ]
        shuffle_keys = splitmix64(
            _hash_contexts(symbols)[indices] ^ salts.view(np.uint64)
        )

        squared_grad_sum = np.zeros(NUM_PARAMETERS)
        for symbol_idx, batch in self.counters.steps(
            symbols, indices[np.argsort(shuffle_keys)]
        ):
            sample_weights = np.repeat(counts[symbol_idx] / num_samples[symbol_idx], 8)
            inputs, weight_idx, mixed = self._mix(batch, leave_out=1)
            knots, fraction, refined = self._refine(batch, mixed)
            mixer_error, apm_error = (
                sample_weights * (batch.bits - 1 / (1 + np.exp(-logits)))
                for logits in (mixed, refined)
            )
            grad = (
                np.bincount(
                    weight_idx.ravel(), (inputs * mixer_error).ravel(), NUM_PARAMETERS
                )
                + np.bincount(knots, apm_error * (1 - fraction), NUM_PARAMETERS)
                + np.bincount(knots + 1, apm_error * fraction, NUM_PARAMETERS)
            )
            squared_grad_sum += grad**2
            self.parameters[:] += _LEARNING_RATE * grad / np.sqrt(squared_grad_sum + 1)
        return np.sqrt(squared_grad_sum)

    def _mix(
        self, batch: BitBatch, leave_out: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predictors' log odds of a 1, their weight indices, and the weighted sum."""
        held_out_ones = (leave_out * batch.bits).astype(np.float32)
        ones = np.maximum(batch.ones - held_out_ones, 0)
        zeros = np.maximum(batch.zeros - (leave_out - held_out_ones), 0)
        inputs = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))

        confidence = np.minimum(
            (np.frexp(ones[-1] + zeros[-1])[1] + 1) // 2, _NUM_CONFIDENCE_LEVELS - 1
        )
        gates = batch.places * _NUM_CONFIDENCE_LEVELS + confidence
        weight_idx = (
            gates * len(CONTEXT_ORDERS) + np.arange(len(CONTEXT_ORDERS))[:, None]
        )
        mixed = (self.parameters.take(weight_idx) * inputs).sum(axis=0)
        return inputs, weight_idx, mixed.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)

    def _refine(
        self, batch: BitBatch, mixed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the APM and return lower knot indices, interpolation fractions and refined log odds."""
        scaled = (mixed + _MAX_LOG_ODDS) * np.float32(
            (_NUM_KNOTS - 1) / (2 * _MAX_LOG_ODDS)
        )
        bins = np.minimum(np.floor(scaled), _NUM_KNOTS - 2)
        knots = NUM_WEIGHTS + batch.states * _NUM_KNOTS + bins.astype(np.int64)
        fraction = scaled - bins
        lower = self.parameters.take(knots)
        upper = self.parameters.take(knots + 1)
        return knots, fraction, mixed + lower + (upper - lower) * fraction


def _long_contexts(symbols: np.ndarray) -> pa.Array:
    return to_fixed_binary_array(np.stack([symbols["near"], symbols["far"]], axis=1))


def _hash_contexts(symbols: np.ndarray) -> np.ndarray:
    return splitmix64(symbols["near"] ^ splitmix64(symbols["far"]))


def _keys(symbols: np.ndarray, context_ids: np.ndarray) -> np.ndarray:
    """Return each symbol's counter key per order. ``context_ids`` identify the long contexts."""
    long_keys = (
        len(CONTEXT_ORDERS) - 1 << _ORDER_SHIFT | context_ids.astype(np.int64) << 8
    )
    return np.vstack([short_context_keys(symbols["near"]), long_keys]) | symbols["byte"]


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the index of each input key among them."""
    codes, unique_keys = factorize(keys)
    sorted_keys, inverse = np.unique(unique_keys.to_numpy(), return_inverse=True)
    return sorted_keys, inverse[codes]


def _keep_last_bytes(values: np.ndarray, num_bytes: np.ndarray) -> np.ndarray:
    """Zero all but the last ``num_bytes`` bytes of each little-endian 64-bit value."""
    masks = np.array([2**64 - 2 ** (64 - 8 * width) for width in range(9)], np.uint64)
    return values & masks.take(num_bytes, mode="clip")
