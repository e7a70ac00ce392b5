"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) with hashed features.

A labelling splits a passage into segments. Label 0 marks a single token outside any entity; other labels mark entities
of bounded token length, scored by segment-level features. Each pair of adjacent labels adds a transition score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

N_BUCKETS = 1 << 15
OUTSIDE_LABEL = 0

_LOG_ZERO = -1e9

Segment = tuple[int, int, int]


@dataclass(frozen=True)
class Lattice:
    """Candidate entities for a batch of passages, laid out for vectorized processing.

    A node is the position before a passage's first token or after any token, and `depths` holds the number of tokens
    that precede it in its passage. Candidate `i` spans the `lengths[i]` tokens ending at node `ends[i]`, and has the
    feature hash buckets `features[i]`. A segment is a tuple of (end node, length, label).
    """

    depths: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    features: np.ndarray

    @property
    def reach(self) -> np.ndarray:
        return np.arange(1, self.lengths.max(initial=1) + 1)

    @property
    def last_nodes(self) -> np.ndarray:
        return np.flatnonzero(np.append(self.depths[1:], 0) == 0)

    def steps(self) -> list[np.ndarray]:
        """Group nodes by time step: those after the first token of each passage, then after the second, and so on."""
        return np.split(
            np.argsort(self.depths, kind="stable"),
            np.cumsum(np.bincount(self.depths))[:-1],
        )[1:]


@dataclass(frozen=True)
class SemiCrf:
    """Semi-Markov CRF. `weights` has one column per label, and one row per feature bucket, then per previous label."""

    weights: np.ndarray

    @property
    def transitions(self) -> np.ndarray:
        return self.weights[N_BUCKETS:]

    def decode(self, lattice: Lattice) -> Iterator[tuple[Segment, float]]:
        """Yield the entities and their scores on each passage's Viterbi path, decoding boundaries and labels jointly."""
        scores = self._scores(lattice)
        segment_lengths = lattice.reach
        alpha_end, alpha_start = self._forward(lattice, scores, np.max)
        for node in lattice.last_nodes.tolist():
            label = OUTSIDE_LABEL
            while lattice.depths[node]:
                label = int((alpha_end[node] + self.transitions[:, label]).argmax())
                length = 1
                if label != OUTSIDE_LABEL:
                    length += int(
                        (
                            alpha_start[node - segment_lengths, label]
                            + scores[node, :, label]
                        ).argmax()
                    )
                    yield (node, length, label), float(scores[node, length - 1, label])
                node -= length

    def gradient(self, lattice: Lattice, entities: Sequence[Segment]) -> np.ndarray:
        """Return the negative log-likelihood gradient for the gold `entities`: expected minus observed counts."""
        scores = self._scores(lattice)
        gold_scores = np.full_like(scores, _LOG_ZERO)
        gold_scores[:, 0, OUTSIDE_LABEL] = 0
        for end, length, label in entities:
            if length <= scores.shape[1] and scores[end, length - 1, label] > _LOG_ZERO:
                gold_scores[end - length + 1 : end + 1, 0, OUTSIDE_LABEL] = _LOG_ZERO
                gold_scores[end, length - 1, label] = 0
        return self._expected_counts(lattice, scores) - self._expected_counts(
            lattice, gold_scores
        )

    def _scores(self, lattice: Lattice) -> np.ndarray:
        """Return the score of every segment, indexed by [end node, length - 1, label]."""
        scores = np.full(
            (len(lattice.depths), len(lattice.reach), self.weights.shape[1]),
            _LOG_ZERO,
            np.float32,
        )
        scores[lattice.ends, lattice.lengths - 1, 1:] = sum(
            self.weights[column, 1:] for column in lattice.features.T
        )
        scores[:, 0, OUTSIDE_LABEL] = 0
        return scores

    def _forward(
        self, lattice: Lattice, scores: np.ndarray, reduce_fn: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return forward scores by [node, label] for segments ending and starting there, combining paths with `reduce_fn`."""
        alpha_start = np.tile(self.transitions[OUTSIDE_LABEL], (len(lattice.depths), 1))
        segment_lengths = lattice.reach
        alpha_end = np.zeros_like(alpha_start)
        for nodes in lattice.steps():
            alpha_end[nodes] = reduce_fn(
                alpha_start[nodes[:, None] - segment_lengths] + scores[nodes], axis=1
            )
            alpha_start[nodes] = reduce_fn(
                alpha_end[nodes, :, None] + self.transitions, axis=1
            )
        return alpha_end, alpha_start

    def _expected_counts(self, lattice: Lattice, scores: np.ndarray) -> np.ndarray:
        """Compute expected feature and transition counts by propagating marginals backward from each passage's end."""
        alpha_end, alpha_start = self._forward(lattice, scores, _log_sum_exp)
        counts = np.zeros_like(self.weights)
        segment_probs = np.zeros(scores.shape)
        start_probs = np.zeros_like(alpha_start)
        start_probs[lattice.last_nodes, OUTSIDE_LABEL], segment_lengths = (
            1,
            lattice.reach,
        )
        for nodes in reversed(lattice.steps()):
            transition_probs = (
                np.exp(
                    alpha_end[nodes, :, None]
                    + self.transitions
                    - alpha_start[nodes, None]
                )
                * start_probs[nodes, None]
            )
            counts[N_BUCKETS:] += transition_probs.sum(axis=0)
            starts = nodes[:, None] - segment_lengths
            segment_probs[nodes] = (
                np.exp(alpha_start[starts] + scores[nodes] - alpha_end[nodes, None])
                * transition_probs.sum(axis=2)[:, None]
            )
            n_lengths = lattice.depths[nodes[0]]
            start_probs[starts[:, :n_lengths]] += segment_probs[nodes, :n_lengths]
        counts[N_BUCKETS + OUTSIDE_LABEL] += start_probs[lattice.depths == 0].sum(
            axis=0
        )
        buckets = lattice.features.ravel()
        n_features = lattice.features.shape[1]
        for label in range(1, counts.shape[1]):
            candidate_probs = segment_probs[lattice.ends, lattice.lengths - 1, label]
            counts[:N_BUCKETS, label] = np.bincount(
                buckets, np.repeat(candidate_probs, n_features), N_BUCKETS
            )
        return counts


def _log_sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return max_values.squeeze(axis) + np.log(np.exp(values - max_values).sum(axis=axis))
