"""Column functions for class indexes, names and probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from frayscan.defaults import ALERT_THRESHOLD, CLASSES

MIN_PROBABILITY = 1e-7


def argmax(scores: Column) -> Column:
    """Return the index of the highest score, breaking ties by lowest index."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def class_name(index: Column, classes: Sequence[str] = CLASSES) -> Column:
    """Return the class name for an index, or null if the index is out of range."""
    return F.get(F.lit(list(classes)), index)


def class_index(name: Column, classes: Sequence[str] = CLASSES) -> Column:
    """Return the index of a class name, or null if the name is unknown."""
    return F.nullifzero(F.array_position(F.lit(list(classes)), name)).cast("int") - 1


def one_hot(index: Column, n_classes: int = len(CLASSES)) -> Column:
    """Return the one-hot vector for a class index, or null if the index is out of range."""
    return F.when(
        index.between(0, n_classes - 1),
        F.array([(index == k).cast("float") for k in range(n_classes)]),
    )


def cross_entropy(scores: Column, y_true: Column) -> Column:
    return -F.log(
        F.greatest(F.get(scores, y_true).cast("double"), F.lit(MIN_PROBABILITY))
    )


def meets_threshold(confidence: Column, threshold: float = ALERT_THRESHOLD) -> Column:
    """Check that the confidence is at least the threshold. Excludes NaN, which Spark orders above every number."""
    return (confidence.cast("double") >= threshold) & ~F.isnan(confidence)


def format_two_decimals(confidence: Column) -> Column:
    """Format with two decimal places, rounding the exact binary value half to even."""
    return F.call_function("format_number", confidence, F.lit("0.00"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
