"""Vectorized hidden Markov model computations over batches of sequence chunks.

Outcomes are numbered from 1, and shorter chunks are right-padded with ``PADDING``. Each chunk
reduces to one transfer matrix, so chunks can be processed independently and combined exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PADDING = 0


class HiddenMarkovModel(NamedTuple):
    """The initial state, transition and emission probabilities of a hidden Markov model."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def matrices(self, outcomes: np.ndarray) -> np.ndarray:
        """Return transfer matrices mapping each chunk's prior to the next chunk's, up to scale."""
        identity = np.eye(len(self.start))
        step_matrices = np.concatenate(
            [[identity], self.emission.T[:, :, None] * self.transition]
        )
        products = np.tile(identity, (outcomes.shape[1], 1, 1))
        for outcome in outcomes:
            products = _normalize(products @ step_matrices[outcome], axis=(1, 2))
        return products

    def last_beliefs(self, outcomes: np.ndarray, prior: np.ndarray) -> np.ndarray:
        """Return the filtered state distribution at each chunk's last outcome."""
        last_positions = np.count_nonzero(outcomes, axis=0) - 1
        return self._forward(outcomes, prior)[0][
            last_positions, np.arange(len(last_positions))
        ]

    def expected_counts(
        self,
        outcomes: np.ndarray,
        forward: np.ndarray,
        backward: np.ndarray,
        is_first: np.ndarray,
    ) -> np.ndarray:
        """Return flattened expected start, transition and emission counts, then log-likelihood."""
        alpha, emission_probs, scales = self._forward(outcomes, forward)
        is_observed = (outcomes != PADDING)[..., None]
        beta = np.empty_like(alpha)
        # The transition out of a chunk's last position is attributed to that chunk.
        has_next = ~np.isnan(backward[:, :1])
        message = np.where(has_next, backward, 1)
        message /= (alpha[-1] @ self.transition * message).sum(axis=1, keepdims=True)
        transitions = np.zeros_like(self.transition)
        for t in reversed(range(len(outcomes))):
            transitions += self.transition * (alpha[t].T @ (message * has_next))
            beta[t] = message @ self.transition.T
            message = emission_probs[t] * beta[t] / scales[t][:, None]
            has_next = is_observed[t]
        gamma = alpha * beta
        emissions = [
            gamma[outcomes == n + 1].sum(axis=0) for n in range(self.emission.shape[1])
        ]
        starts = gamma[0, is_first].sum(axis=0)
        stats = [starts, transitions, np.transpose(emissions), np.log(scales).sum()]
        return np.concatenate([np.ravel(stat) for stat in stats])

    def _forward(
        self, outcomes: np.ndarray, prior: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the filtered distribution, emission probabilities and scaling factor per step."""
        emission_probs = np.vstack([np.ones(len(self.start)), self.emission.T])[
            outcomes
        ]
        alpha = np.empty_like(emission_probs)
        scales = np.empty(outcomes.shape)
        for t in range(len(outcomes)):
            joint = prior * emission_probs[t]
            scales[t] = joint.sum(axis=1)
            alpha[t] = joint / scales[t][:, None]
            prior = alpha[t] @ self.transition
        return alpha, emission_probs, scales


def pad_sequences(chunks: pa.Array) -> np.ndarray:
    """Pad lists of outcomes into a matrix of shape ``(max_length, num_chunks)``."""
    lengths = pc.list_value_length(chunks).to_numpy()
    outcomes = np.full((len(lengths), lengths.max()), PADDING, np.int8)
    outcomes[np.arange(lengths.max()) < lengths[:, None]] = chunks.flatten().to_numpy()
    return outcomes.T.copy()


def combine_chunk_matrices(matrices: np.ndarray) -> np.ndarray:
    """Multiply the transfer matrices of consecutive chunks, normalizing after each step."""
    product = matrices[0]
    for matrix in matrices[1:]:
        product = _normalize(product @ matrix)
    return product


def compute_boundary_messages(
    matrices: np.ndarray, run_forward: np.ndarray, run_backward: np.ndarray
) -> np.ndarray:
    """Return each chunk's concatenated forward and backward messages, given those of its run.

    The forward message is the distribution of the chunk's first state given all earlier outcomes.
    The backward message is the likelihood of all later outcomes given the state after the chunk,
    or NaN if there are no later outcomes.
    """
    forward, backward = [run_forward], [run_backward]
    for matrix in matrices[:-1]:
        forward.append(_normalize(forward[-1] @ matrix))
    for matrix in matrices[:0:-1]:
        backward.append(_normalize(matrix @ np.nan_to_num(backward[-1], nan=1)))
    return np.hstack([forward, backward[::-1]])


def _normalize(values: np.ndarray, axis: tuple[int, ...] | None = None) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
