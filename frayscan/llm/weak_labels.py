"""Labelling functions (LFs) for text quality, and a label model that estimates their accuracy without ground truth.

The model follows Dawid and Skene (1979): given the latent class, each LF votes bad, abstains or votes good with its
own conditional probabilities. The counts of each vote pattern are sufficient statistics for fitting it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from frayscan.llm.batches import map_texts
from frayscan.llm.measures import TextMetrics

BAD, ABSTAIN, GOOD = 0, 1, 2

# With more LFs, there could be too many distinct vote patterns to collect on the driver.
MAX_LABELLING_FUNCTIONS = 12

_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LabellingFunction:
    """Votes good or bad when `measure` reaches the `good` or `bad` threshold, and abstains between the two."""

    name: str
    measure: Callable[[TextMetrics], float]
    good: float
    bad: float

    def vote(self, text: TextMetrics) -> int:
        if not text.n_words:
            return BAD
        scaled_score = (self.measure(text) - self.good) / (self.bad - self.good)
        return GOOD if scaled_score <= 0 else BAD if scaled_score >= 1 else ABSTAIN


def _plain_word_ratio(text: TextMetrics) -> float:
    """Return the fraction of words that end in a letter, discounting consecutive duplicate words."""
    n_plain = sum(
        n
        for word, n in text.word_counts.items()
        if word[-1] > 0x7F or word[-1:].isalpha()
    )
    return (n_plain - text.n_echoes) / text.n_words


def _noise_per_word(text: TextMetrics) -> float:
    return (text.n_symbols + text.count(b"!") + text.n_echoes) / text.n_words


def _prose_ratio(text: TextMetrics) -> float:
    """Return the lowercase letter ratio, scaled by the fraction of words outside repeated phrases."""
    return (
        (text.n_letters - text.n_capitals)
        / max(text.word_chars, 1)
        * (1 - text.n_repeat_words / text.n_words)
    )


LABELLING_FUNCTIONS = (
    LabellingFunction("length", lambda text: text.n_words, good=50, bad=9),
    LabellingFunction(
        "symbols", lambda text: text.n_symbols / text.n_words, good=0.01, bad=0.2
    ),
    LabellingFunction(
        "capitals",
        lambda text: text.n_capitals / max(text.n_letters, 1),
        good=0.06,
        bad=0.3,
    ),
    LabellingFunction(
        "repeated_phrases",
        lambda text: text.n_repeat_words / text.n_words,
        good=0.05,
        bad=0.4,
    ),
    LabellingFunction(
        "vocabulary",
        lambda text: len(text.word_counts) / text.n_words**0.8,
        good=1.3,
        bad=0.9,
    ),
    LabellingFunction("plain_words", _plain_word_ratio, good=0.7, bad=0.55),
    LabellingFunction("noise", _noise_per_word, good=0.08, bad=0.4),
    LabellingFunction("prose", _prose_ratio, good=0.9, bad=0.6),
)


@dataclass(frozen=True)
class LabelModel:
    """Conditional vote probabilities `vote_chances[lf, vote, class]` and class priors; class 0 is bad, 1 is good."""

    vote_chances: np.ndarray
    class_shares: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each LF is correct, given that it does not abstain."""
        joint = self.vote_chances * self.class_shares
        return (joint[:, BAD, 0] + joint[:, GOOD, 1]) / (
            1 - joint[:, ABSTAIN].sum(axis=1)
        )

    def chance_of_good(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        joint = self._joint(votes)
        return joint[:, 1] / joint.sum(axis=1)

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximisation on vote patterns weighted by `counts`, initialised by majority vote."""
        n_good = (votes == GOOD).sum(axis=1)
        n_bad = (votes == BAD).sum(axis=1)
        p_good = (np.sign(n_good - n_bad) + 1) / 2
        one_hot = np.eye(3)[votes]
        # The pseudo-counts assume that an LF is more often right than wrong, which prevents label switching.
        pseudo_counts = np.array([[2.0, 0.5], [1.0, 1.0], [0.5, 2.0]])
        objective = -np.inf
        while True:
            weights = counts[:, None] * np.stack([1 - p_good, p_good], axis=1)
            n_votes = np.einsum("plv,pc->lvc", one_hot, weights) + pseudo_counts
            class_counts = weights.sum(axis=0) + 1
            model = cls(
                n_votes / n_votes.sum(axis=1, keepdims=True),
                class_counts / class_counts.sum(),
            )
            log_prior = (pseudo_counts * np.log(model.vote_chances)).sum() + np.log(
                model.class_shares
            ).sum()
            prev_objective = objective
            objective = counts @ np.log(model._joint(votes).sum(axis=1)) + log_prior
            if objective - prev_objective <= _TOLERANCE * abs(objective):
                return model
            p_good = model.chance_of_good(votes)

    def _joint(self, votes: np.ndarray) -> np.ndarray:
        return (
            self.vote_chances[np.arange(votes.shape[1]), votes].prod(axis=1)
            * self.class_shares
        )


def with_votes(
    docs: DataFrame, lfs: Sequence[LabellingFunction] = LABELLING_FUNCTIONS
) -> DataFrame:
    """Add a `votes` array with one vote per labelling function. Every LF votes bad on a text with no words."""

    def apply_lfs(texts: list[bytes]) -> Iterator[tuple]:
        return (
            ([lf.vote(metrics) for lf in lfs],) for metrics in map(TextMetrics, texts)
        )

    return map_texts(docs, apply_lfs, "votes array<tinyint>")


def fit_label_model(
    docs: DataFrame, lfs: Sequence[LabellingFunction] = LABELLING_FUNCTIONS
) -> LabelModel:
    """Estimate the reliability of the labelling functions from their votes on every row of `docs`."""
    if not 0 < len(lfs) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"give 1 to {MAX_LABELLING_FUNCTIONS} labellers")
    pattern_counts = sorted(
        with_votes(docs.select("text"), lfs).groupBy("votes").count().collect()
    )
    votes = np.array([row["votes"] for row in pattern_counts], np.int64).reshape(
        -1, len(lfs)
    )
    return LabelModel.fit(
        votes, np.array([row["count"] for row in pattern_counts], float)
    )
