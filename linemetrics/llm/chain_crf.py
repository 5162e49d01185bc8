"""Batched forward-backward inference for a linear-chain conditional random field."""

from dataclasses import dataclass

import numpy as np

from linemetrics.llm.ragged import split_ranges

SEGMENT_WORDS = 512


@dataclass(frozen=True)
class Beliefs:
    """Forward messages, emission potentials and backward messages for each word and label."""

    before: np.ndarray
    own: np.ndarray
    after: np.ndarray
    steps: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        emission_scores: np.ndarray,
        transition_scores: np.ndarray,
        offsets: np.ndarray,
        segment_words: int = SEGMENT_WORDS,
    ) -> "Beliefs":
        """Run the forward and backward passes on the given emission and transition scores."""
        emissions = np.exp(emission_scores - emission_scores.max(axis=1, keepdims=True))
        trans = np.exp(transition_scores - transition_scores.max())
        alpha = _forward_messages(emissions, trans, offsets, segment_words)
        beta = _forward_messages(
            emissions[::-1].copy(), trans.T, offsets[-1] - offsets[::-1], segment_words
        )
        return cls(alpha, emissions, beta[::-1], trans, offsets)

    def marginals(self) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its whole chain."""
        return _normalise_rows(self.before * self.own * self.after)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        word_idx = non_final_indices(self.offsets)
        forward = (self.before * self.own)[word_idx]
        backward = (self.own * self.after)[word_idx + 1]
        normalisers = ((forward @ self.steps) * backward).sum(axis=1, keepdims=True)
        return (forward / normalisers).T @ backward * self.steps


def non_final_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the indices of all words except the last in each chain."""
    return np.setdiff1d(np.arange(offsets[-1]), offsets - 1)


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones(rows.shape[-1], rows.dtype))[..., None]


def _forward_messages(
    emissions: np.ndarray, trans: np.ndarray, offsets: np.ndarray, segment_words: int
) -> np.ndarray:
    """Return each word's label distribution, conditioned only on the preceding words.

    Chains are split into segments processed in lockstep, so that even a single long text is
    vectorised. Each segment starts from its exact state, so splitting does not affect the result.
    """
    chain_ids, starts, lengths = split_ranges(
        offsets[:-1], np.diff(offsets), segment_words
    )
    states = _normalise_rows(np.ones((len(starts), len(trans)), emissions.dtype))
    non_final = np.flatnonzero(chain_ids[1:] == chain_ids[:-1])
    for i, transfer in zip(
        non_final,
        _transfer_matrices(emissions, trans, starts[non_final], segment_words),
    ):
        states[i + 1] = _normalise_rows(states[i] @ transfer)

    longest_first = np.argsort(-lengths, kind="stable")
    starts = starts[longest_first]
    lengths = lengths[longest_first]
    states = states[longest_first]
    messages = np.empty_like(emissions)
    for pos, num_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    ):
        word_idx = starts[:num_active] + pos
        states = states[:num_active]
        messages[word_idx] = states
        states = _normalise_rows((states * emissions.take(word_idx, axis=0)) @ trans)
    return messages


def _transfer_matrices(
    emissions: np.ndarray, trans: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the matrix that maps each segment's initial state to its final state."""
    transfers = np.tile(np.eye(len(trans)), (len(starts), 1, 1))
    for pos in range(length if len(starts) else 0):
        transfers = (transfers * emissions[starts + pos, None, :]) @ trans
        transfers /= transfers.sum(axis=(1, 2), keepdims=True)
    return transfers
