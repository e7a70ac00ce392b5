"""Apply NumPy kernels to Arrow columns of images and tensors, batching rows of the same shape."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

Kernel = Callable[..., np.ndarray | pa.Array]

# Limit the batch size so that a batch and its intermediate results fit in the CPU cache.
_MAX_STACK_IMAGES = 16
_MAX_STACK_BYTES = 1 << 20


def to_numpy(array: pa.Array) -> np.ndarray:
    """Convert the non-null rows of a column of numbers or equally shaped nested lists to one NumPy array."""
    shape = [len(array) - array.null_count]
    while _is_list(array):
        n_parents = len(array) - array.null_count
        array = array.flatten()
        shape.append(len(array) // max(n_parents, 1))
    return array.to_numpy(zero_copy_only=False).reshape(shape)


def to_lists(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow array with one nested list per entry of the first axis."""
    lists = pa.array(values.reshape(-1))
    for axis in range(values.ndim - 1, 0, -1):
        offsets = (
            np.arange(np.prod(values.shape[:axis]) + 1, dtype=np.int32)
            * values.shape[axis]
        )
        lists = pa.ListArray.from_arrays(offsets, lists)
    return lists


def to_images(batch: np.ndarray) -> pa.Array:
    """Convert a batch shaped (image, channel, row, column) to image structs."""
    n_images, channels, height, width = batch.shape
    data = np.ascontiguousarray(batch.transpose(0, 2, 3, 1), dtype=np.uint8)
    offsets = np.arange(n_images + 1, dtype=np.int32) * (channels * height * width)
    pixels = pa.Array.from_buffers(
        pa.binary(), n_images, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    sizes = [
        np.full(n_images, size, dtype=np.int32) for size in (height, width, channels)
    ]
    return pa.StructArray.from_arrays(
        [*sizes, pixels], ["height", "width", "n_channels", "pixels"]
    )


def map_tensors(tensors: pa.Array, kernel: Kernel, result: pa.DataType) -> pa.Array:
    """Apply `kernel` to batches of rows with the same length. Nulls are preserved."""
    lengths = tensors.value_lengths().fill_null(-1).to_numpy()
    groups = [
        np.flatnonzero(lengths == length) for length in np.unique(lengths[lengths >= 0])
    ]
    batches = [tensors] if len(groups) == 1 else [tensors.take(rows) for rows in groups]
    return _restore_row_order(
        groups, [kernel(to_numpy(batch)) for batch in batches], len(tensors), result
    )


def map_images(images: pa.Array, kernel: Kernel, result: pa.DataType) -> pa.Array:
    """Apply `kernel` to batches of images with the same size. Nulls are preserved.

    Struct fields after `pixels` are passed to the kernel as keyword arguments. A column of clips returns one list
    per clip.
    """
    if _is_list(images):
        offsets = np.r_[
            0, images.value_lengths().fill_null(0).to_numpy().cumsum()
        ].astype(np.int32)
        values = map_images(images.flatten(), kernel, result.value_type)
        return pa.ListArray.from_arrays(offsets, values, mask=images.is_null())
    fields = dict(zip(images.type.names, images.flatten()))
    shapes = np.stack(
        [
            fields.pop(name).fill_null(0).to_numpy()
            for name in ("height", "width", "n_channels")
        ],
        axis=1,
    )
    pixel_buffers = fields.pop("pixels").to_numpy(zero_copy_only=False)
    extra_fields = {name: to_numpy(values) for name, values in fields.items()}
    non_null_index = np.cumsum(shapes[:, 0] > 0) - 1
    groups = list(_group_rows_by_shape(shapes))
    outputs = []
    for rows in groups:
        batch = np.frombuffer(b"".join(pixel_buffers[rows]), np.uint8).reshape(
            len(rows), *shapes[rows[0]]
        )
        kwargs = {
            name: values[non_null_index[rows]] for name, values in extra_fields.items()
        }
        outputs.append(kernel(batch.transpose(0, 3, 1, 2), **kwargs))
    return _restore_row_order(groups, outputs, len(images), result)


def _group_rows_by_shape(shapes: np.ndarray) -> Iterator[np.ndarray]:
    keys = shapes @ np.array([1 << 33, 1 << 3, 1])
    for key in np.unique(keys[keys > 0]):
        rows = np.flatnonzero(keys == key)
        batch_size = int(
            np.clip(_MAX_STACK_BYTES // np.prod(shapes[rows[0]]), 1, _MAX_STACK_IMAGES)
        )
        yield from np.split(rows, range(batch_size, len(rows), batch_size))


def _restore_row_order(
    groups: list[np.ndarray],
    outputs: list[np.ndarray | pa.Array],
    n_rows: int,
    result: pa.DataType,
) -> pa.Array:
    """Scatter each group's outputs back to their original row positions. Rows that are in no group become null."""
    if not groups:
        return pa.nulls(n_rows, result)
    rows = np.concatenate(groups)
    take_indexes = np.full(n_rows, -1)
    take_indexes[rows] = np.arange(len(rows))
    if isinstance(outputs[0], pa.Array):
        return pa.concat_arrays(outputs).take(
            pa.array(take_indexes, mask=take_indexes < 0)
        )
    # Reorder in NumPy, which copies wide rows in bulk; Arrow would gather them element by element.
    non_null_offsets = np.r_[0, np.cumsum(take_indexes >= 0)]
    values = outputs[0]
    if len(outputs) > 1:
        values = np.empty((len(rows), *values.shape[1:]), values.dtype)
        for group, output in zip(groups, outputs):
            values[non_null_offsets[group]] = output
    lists = to_lists(values)
    return pa.ListArray.from_arrays(
        lists.offsets.to_numpy()[non_null_offsets],
        lists.values,
        mask=pa.array(take_indexes < 0),
    )


def _is_list(array: pa.Array) -> bool:
    return pa.types.is_list(array.type) or pa.types.is_large_list(array.type)
