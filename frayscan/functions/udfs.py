"""Wrap NumPy kernels as column functions.

All wrappers are iterator Arrow UDFs, for two reasons. First, Spark runs directly nested ones in a single Python
worker, so `project(hog_descriptor(image))` never sends the descriptor back to the JVM. Second, a batch can be
processed in small slices, so memory usage stays flat even when the output is sixty times the size of the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from frayscan.kernels.arrays import Kernel, map_images, map_tensors

_IMAGES_PER_SLICE = 256
_IMAGES_PER_CLIP = 16
_TENSORS_PER_SLICE = 512


def apply_to_images(
    kernel: Kernel,
    images: Column,
    return_type: str,
    clip: bool = False,
    slice_size: int = _IMAGES_PER_SLICE,
) -> Column:
    """Apply `kernel` to an image column or, if `clip` is set, to each element of an image array column."""
    if clip:
        return _make_sliced_udf(
            map_images, kernel, f"array<{return_type}>", slice_size // _IMAGES_PER_CLIP
        )(images)
    return _make_sliced_udf(map_images, kernel, return_type, slice_size)(images)


def apply_to_tensors(kernel: Kernel, tensor: Column, return_type: str) -> Column:
    """Apply `kernel` to a vector or an array of equal-width vectors. The input must not contain null elements."""
    return _make_sliced_udf(map_tensors, kernel, return_type, _TENSORS_PER_SLICE)(
        tensor
    )


def _make_sliced_udf(
    mapper: Callable[..., pa.Array], kernel: Kernel, return_type: str, slice_size: int
) -> Callable[[Column], Column]:
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), slice_size):
                yield mapper(batch.slice(start, slice_size), kernel, arrow_type)

    apply.__name__ = kernel.__name__
    return F.arrow_udf(apply, spark_type)
