"""A weakly supervised quality classifier that needs no labelled data.

A label model weights the votes of heuristic labelling functions over the whole corpus. Its posteriors serve as soft
labels for a logistic regression on hashed word features, which is cheaper to apply than the labelling functions and
generalises beyond them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from frayscan.llm.batches import map_texts, text_bytes
from frayscan.llm.learning import fit_weights
from frayscan.llm.measures import TextMetrics
from frayscan.llm.tables import ScratchStore, sample_texts
from frayscan.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    fit_label_model,
)
from frayscan.llm.words import Words, combine_hashes

_N_BUCKETS = 1 << 15
_MAX_SHAPE_LENGTH = 12
_TEXT_LENGTH_BOUNDS = (10, 50, 250)
_LEARNING_RATE = 2.0


def _build_byte_classes() -> np.ndarray:
    """Map digits, uppercase letters and other letters to one class each, and every other byte to its own class."""
    classes = np.arange(256, dtype=np.uint64)
    for first, last in (b"09", b"AZ", b"az"):
        classes[first : last + 1] = first
    classes[0x80:] = ord("a")
    return classes


_BYTE_CLASSES = _build_byte_classes()


@dataclass(frozen=True)
class QualityModel:
    label_model: LabelModel
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_size: int = 10_000,
    epochs: int = 5,
) -> QualityModel:
    """Fit the label model on all rows and the linear classifier on about `sample_size` distinct documents.

    The label model counts every occurrence of a duplicate row. If `docs` is empty, the classifier scores any text that
    contains a word as 0.5.
    """
    label_model = fit_label_model(docs, labelling_functions)

    def label_batch(texts: list[bytes]) -> Iterator[tuple]:
        votes = [
            [lf.vote(metrics) for lf in labelling_functions]
            for metrics in map(TextMetrics, texts)
        ]
        return zip(label_model.chance_of_good(np.array(votes)).tolist())

    with ScratchStore(docs.sparkSession, "quality-model") as scratch:
        labelled_df = map_texts(
            sample_texts(docs, sample_size), label_batch, "good double"
        )
        train_df = scratch.store(labelled_df.select(text_bytes().alias("text"), "good"))
        return QualityModel(
            label_model,
            fit_weights(
                train_df, _log_loss_gradient, (_N_BUCKETS,), epochs, _LEARNING_RATE
            ),
        )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `quality`, the probability that the full text is high quality, and `kept`, true if it is at least `threshold`.

    Each row is scored independently. Text that is null or contains no words has quality 0.
    """

    def score_batch(texts: list[bytes]) -> Iterator[tuple]:
        probabilities = _extract_features(texts).chances(model.weights)
        return zip(probabilities.tolist(), (probabilities >= threshold).tolist())

    return map_texts(docs, score_batch, "quality double, kept boolean")


class _SparseFeatures(NamedTuple):
    """A sparse COO matrix with one row per text: entry `i` adds `values[i]` to bucket `buckets[i]` of row `rows[i]`."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    has_words: np.ndarray

    def chances(self, weights: np.ndarray) -> np.ndarray:
        logits = np.bincount(
            self.rows, weights[self.buckets] * self.values, len(self.has_words)
        )
        return (0.5 + 0.5 * np.tanh(logits / 2)) * self.has_words


def _log_loss_gradient(weights: np.ndarray, examples: list[dict]) -> np.ndarray:
    features = _extract_features([example["text"] for example in examples])
    errors = features.chances(weights) - [example["good"] for example in examples]
    return np.bincount(
        features.buckets, errors[features.rows] * features.values, _N_BUCKETS
    )


def _extract_features(texts: list[bytes]) -> _SparseFeatures:
    """Return hashed word features, normalised by each text's word count.

    The features are the word hash, its first and last byte classes, its length, whether it repeats the previous word,
    and the text's length bucket.
    """
    words = Words(texts)
    hashes = words.hashes()
    n_words = np.diff(words.bounds)
    row_indices = np.repeat(np.arange(len(texts)), n_words)
    repeats_previous = (hashes == np.roll(hashes, 1)) & (
        np.arange(len(hashes)) > words.bounds[row_indices]
    )
    features = (
        hashes,
        _BYTE_CLASSES[words.data[words.starts]],
        _BYTE_CLASSES[words.data[words.starts + words.lengths - 1]],
        np.minimum(words.lengths, _MAX_SHAPE_LENGTH),
        repeats_previous,
        np.searchsorted(_TEXT_LENGTH_BOUNDS, n_words, "right")[row_indices],
    )
    feature_hashes = [
        combine_hashes(feature.astype(np.uint64), np.uint64(feature_id))
        for feature_id, feature in enumerate(features, 1)
    ]
    buckets = np.concatenate(feature_hashes).view(np.int64) & (_N_BUCKETS - 1)
    return _SparseFeatures(
        np.tile(row_indices, len(features)),
        buckets,
        np.tile(1 / n_words[row_indices], len(features)),
        n_words > 0,
    )
