"""Column functions for feature vectors and clips (arrays of feature vectors, oldest first)."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from frayscan.defaults import EDGE_WIDTH, WINDOW_FRAMES
from frayscan.functions.udfs import apply_to_tensors
from frayscan.kernels.arrays import to_lists
from frayscan.models import layers

_CACHE_BLOCK_VALUES = 1 << 15
_CHECKSUMS_SCHEMA = (
    "struct<n_values: int, value_sum: double, square_sum: double, weighted_sum: double>"
)


def is_finite(vector: Column) -> Column:
    """Check that the vector is non-null and contains no null, NaN or infinite values. Never null."""
    # array_contains returns null rather than false when there is no match and the array contains a null.
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains(vector, F.lit(x).cast("float")) for x in ("NaN", "Inf", "-Inf")
    )
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)


def is_valid_vector(vector: Column, width: Column | int = EDGE_WIDTH) -> Column:
    """Check that the vector has exactly `width` values, all finite. Never null."""
    return F.array_size(vector).eqNullSafe(width) & is_finite(vector)


def is_valid_clip(
    clip: Column, width: int | None = EDGE_WIDTH, length: int | None = None
) -> Column:
    """Check that the clip has `length` finite vectors of size `width`. None allows any uniform width or nonzero length."""
    expected_width = F.array_size(F.get(clip, 0)) if width is None else width
    has_valid_length = (
        F.array_size(clip) > 0 if length is None else F.array_size(clip) == length
    )
    return (
        has_valid_length
        & F.forall(clip, lambda vector: F.array_size(vector) == expected_width)
        & is_finite(F.flatten(clip))
    )


def shape_error(clip: Column, length: int = WINDOW_FRAMES) -> Column:
    """Return an error reason if the clip is not `length` equal-width vectors, otherwise null. Values are not checked."""
    return (
        F.when(clip.isNull(), "null_sequence")
        .when(F.array_size(clip) != length, "wrong_length")
        .when(F.exists(clip, lambda vector: vector.isNull()), "null_vector")
        .when(F.array_size(F.array_distinct(vector_widths(clip))) > 1, "uneven_width")
    )


def vector_widths(clip: Column) -> Column:
    return F.transform(clip, lambda vector: F.array_size(vector))


def fill_forward(values: Column) -> Column:
    """Forward-fill nulls in a short array. Leading nulls are preserved."""

    def append(acc: Column, value: Column) -> Column:
        return F.concat(
            acc, F.array(F.coalesce(value, F.try_element_at(acc, F.lit(-1))))
        )

    return F.aggregate(values, F.slice(values, 1, 0), append)


def shift_channels(clip: Column, n_groups: int = 4) -> Column:
    """Apply a temporal shift: take the first channel group from the previous vector and the second from the next."""
    prev_vectors = F.slice(F.concat(F.array(F.lit(None)), clip), 1, F.array_size(clip))
    next_vectors = F.slice(clip, 2, F.array_size(clip))

    def shift_vector(step: Column) -> Column:
        width = F.array_size(step["own"])
        group_size = F.floor(width / n_groups).cast("int")
        zeros = F.array_repeat(F.lit(0).cast("float"), group_size)
        return F.concat(
            F.coalesce(F.slice(step["before"], 1, group_size), zeros),
            F.coalesce(F.slice(step["after"], group_size + 1, group_size), zeros),
            F.slice(step["own"], 2 * group_size + 1, width),
        )

    return F.transform(
        F.arrays_zip(
            prev_vectors.alias("before"), clip.alias("own"), next_vectors.alias("after")
        ),
        shift_vector,
    )


def apply_motion_gate(clip: Column, gate_weights: Broadcast[layers.Tensors]) -> Column:
    """Scale each vector of a valid clip by its motion mask, computed with the weight tensors `r`, `o` and `u`."""

    def apply_gate(clips: np.ndarray) -> pa.Array:
        return to_lists(
            layers.motion_gate(gate_weights.value, clips.astype(np.float64))[0]
        )

    return apply_to_tensors(apply_gate, clip, "array<array<double>>")


def mean_vector(clip: Column) -> Column:
    """Compute the per-channel mean of a valid clip."""
    return F.aggregate(
        clip,
        F.array_repeat(F.lit(0.0), F.array_size(clip[0])),
        lambda totals, vector: F.zip_with(
            totals, vector, lambda total, value: total + value
        ),
        lambda totals: F.transform(totals, lambda total: total / F.array_size(clip)),
    )


def mean_of_wide_clip(clip: Column) -> Column:
    """Compute `mean_vector` in the Python worker, so a clip produced by another UDF is never sent to the JVM."""

    def average(clips: np.ndarray) -> np.ndarray:
        return clips.mean(axis=1, dtype=np.float64)

    return apply_to_tensors(average, clip, "array<double>")


def attention_pool(clip: Column, pool_weights: layers.Tensors) -> Column:
    """Return `attention`, the softmax over time of `tanh(x @ w + b)`, and `pooled`, the weighted sum of a valid clip."""

    def attend(clips: np.ndarray) -> pa.Array:
        clips = clips.astype(np.float64)
        attention = layers.softmax(
            np.tanh(clips @ pool_weights["w"] + pool_weights["b"])
        )
        pooled = np.einsum("nt,ntc->nc", attention, clips)
        return pa.StructArray.from_arrays(
            [to_lists(attention), to_lists(pooled)], ["attention", "pooled"]
        )

    return apply_to_tensors(
        attend, clip, "struct<attention: array<double>, pooled: array<double>>"
    )


def checksums(tensor: Column, lift: float = 0.0) -> Column:
    """Fingerprint a wide vector or clip by its element count, sum, sum of squares and weighted sum.

    In the weighted sum, each value is offset by `lift` and weighted by the product of its 1-based indexes on each axis.
    """

    def compute_checksums(batch: np.ndarray) -> pa.Array:
        weights = reduce(
            np.multiply.outer, [np.arange(1.0, size + 1) for size in batch.shape[1:]]
        ).reshape(-1)
        rows = batch.reshape(len(batch), len(weights))
        ones = np.ones_like(weights)
        block_sums = []
        for block in np.array_split(
            rows, min(rows.size // _CACHE_BLOCK_VALUES + 1, len(rows))
        ):
            values = block.astype(np.float64)
            block_sums.append(
                [values @ ones, np.vecdot(values, values), values @ weights]
            )
        sums = np.concatenate(block_sums, axis=1)
        sums[2] += lift * weights.sum()
        sizes = np.full(len(batch), len(weights), np.int32)
        return pa.StructArray.from_arrays(
            [sizes, *sums], ["n_values", "value_sum", "square_sum", "weighted_sum"]
        )

    return apply_to_tensors(compute_checksums, tensor, _CHECKSUMS_SCHEMA)
