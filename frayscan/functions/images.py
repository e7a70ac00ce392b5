"""Image processing functions for image struct columns. A null image produces a null result.

Functions with a `clip` flag also accept an array of images and return an array of results, so the frames
sampled from a video stay in a single row and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from frayscan.functions.pictures import IMAGE_SCHEMA
from frayscan.functions.udfs import apply_to_images
from frayscan.functions.vectors import checksums
from frayscan.kernels import hog, mp4, pixels, png
from frayscan.kernels.arrays import to_images
from frayscan.models import layers

FeatureExtractor = Callable[[Column], Column]

# Height and width of the image network's input, in pixels.
NETWORK_INPUT_SIZE = 112


def swap_red_blue(image: Column) -> Column:
    """Convert between RGB and BGR. Greyscale images are unchanged, and any alpha channel is dropped."""

    def swap(batch: np.ndarray) -> pa.Array:
        return to_images(batch[:, 2::-1])

    return apply_to_images(swap, image, IMAGE_SCHEMA)


def resized(image: Column, height: int, width: int, grey: bool = False) -> Column:
    """Resize the image to `height` x `width`, ignoring aspect ratio. If `grey` is set, convert to greyscale first."""

    def resize(batch: np.ndarray) -> pa.Array:
        return to_images(
            pixels.resize(pixels.to_grey(batch) if grey else batch, height, width)
        )

    return apply_to_images(resize, image, IMAGE_SCHEMA)


def hog_descriptor(image: Column, clip: bool = False) -> Column:
    """Compute the 1,764-dimensional histogram of oriented gradients (HOG) of the image at 64x64 greyscale."""

    def compute_hog(batch: np.ndarray) -> np.ndarray:
        return hog.compute_descriptors(
            pixels.resize(pixels.to_grey(batch), hog.IMAGE_SIZE, hog.IMAGE_SIZE)[:, 0]
        )

    return apply_to_images(compute_hog, image, "array<float>", clip)


def normalize_image(image: Column) -> Column:
    """Resize and normalize the image to the image network's 3x112x112 input, flattened in CHW order."""

    def normalize(batch: np.ndarray) -> np.ndarray:
        return to_network_input(batch).reshape(len(batch), -1)

    return apply_to_images(normalize, image, "array<float>", slice_size=32)


def normalized_checksums(image: Column) -> Column:
    """Compute `checksums` of `normalize_image`. An offset of 3 makes all weighted-sum terms positive, so none cancel."""
    return checksums(normalize_image(image), lift=3.0)


def embedding(
    image: Column, encoder: Broadcast[layers.Tensors], clip: bool = False
) -> Column:
    """Compute the image embedding, with one value per encoder filter."""

    def embed(batch: np.ndarray) -> np.ndarray:
        w, b = pixels.fold_normalization(
            encoder.value["w"], encoder.value["b"], channels=batch.shape[1]
        )
        centred = pixels.resize(batch, NETWORK_INPUT_SIZE, NETWORK_INPUT_SIZE)
        centred -= pixels.MEAN_PIXEL
        return layers.patch_embedding({"w": w, "b": b}, centred)[0]

    return apply_to_images(embed, image, "array<float>", clip)


def with_augmentation_params(
    image: Column,
    flipped: Column | None = None,
    factors: dict[str, Column] | None = None,
) -> Column:
    """Add the flip flag and colour jitter factors used by `augment_image` to the image struct."""
    if flipped is not None:
        image = image.withField("flipped", flipped)
    if factors is not None:
        image = image.withField("factors", F.array(*factors.values()))
    return image


def augment_image(image_with_params: Column, clip: bool = False) -> Column:
    """Flip and then colour-jitter the image using its augmentation parameters. Jitter always outputs three channels."""

    def augment(
        batch: np.ndarray,
        flipped: np.ndarray | None = None,
        factors: np.ndarray | None = None,
    ) -> pa.Array:
        batch = batch if flipped is None else pixels.flip(batch, flipped)
        return to_images(batch if factors is None else pixels.jitter(batch, factors))

    return apply_to_images(augment, image_with_params, IMAGE_SCHEMA, clip)


def channel_sums(image: Column) -> Column:
    """Sum each of the three channels, in the image's channel order. A greyscale image repeats its sum three times."""

    def sum_channels(batch: np.ndarray) -> np.ndarray:
        sums = np.ascontiguousarray(batch).sum(
            axis=(2, 3), keepdims=True, dtype=np.int64
        )
        return pixels.to_colour(sums).reshape(len(batch), 3)

    return apply_to_images(sum_channels, image, "array<bigint>")


def video_sample(image: Column) -> Column:
    """Encode the image as macroblocks for an MP4 file."""

    def encode_macroblocks(batch: np.ndarray) -> pa.Array:
        return pa.array(mp4.encode_macroblocks(batch), pa.binary())

    return apply_to_images(encode_macroblocks, image, "binary")


def png_picture(image: Column) -> Column:
    """Encode the image as PNG bytes."""

    def encode_png(batch: np.ndarray) -> pa.Array:
        return pa.array(png.encode(batch), pa.binary())

    return apply_to_images(encode_png, image, "binary")


def to_network_input(batch: np.ndarray) -> np.ndarray:
    return pixels.normalize(
        pixels.resize(batch, NETWORK_INPUT_SIZE, NETWORK_INPUT_SIZE)
    )
