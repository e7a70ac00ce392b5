"""Pixel operations on batches of equally sized images, shaped (image, channel, row, column)."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# RGB luma weights in thousandths (ITU-R BT.601).
LUMA_WEIGHTS = np.array([299, 587, 114], dtype=np.float32)

# ImageNet RGB means and standard deviations.
CHANNEL_MEANS = np.array([0.485, 0.456, 0.406])
CHANNEL_STDS = np.array([0.229, 0.224, 0.225])

# Centring pixels on this value keeps them small, which avoids catastrophic cancellation in float32 sums.
MEAN_PIXEL = round(255 * CHANNEL_MEANS.mean())


def luma(images: np.ndarray) -> np.ndarray:
    """Return the unrounded luma of each RGB pixel as a single channel."""
    planes = images.astype(np.float32, order="C", copy=False).reshape(
        len(images), 3, -1
    )
    return (LUMA_WEIGHTS @ planes).reshape(len(images), 1, *images.shape[2:]) / 1000


def to_grey(images: np.ndarray) -> np.ndarray:
    """Convert to single-channel greyscale, rounding half up to integer values."""
    return images if images.shape[1] == 1 else np.floor(luma(images) + 0.5)


def to_colour(images: np.ndarray) -> np.ndarray:
    """Convert to three channels, broadcasting greyscale and dropping any alpha channel."""
    return np.broadcast_to(images[:, :3], (len(images), 3, *images.shape[2:]))


@lru_cache(maxsize=256)
def _bilinear_weights(source: int, target: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the source indexes sampled along one axis and their weights, in units of 1 / (2 * target)."""
    scale = 2 * target
    centres = np.clip(
        (2 * np.arange(target) + 1) * source - target, 0, (source - 1) * scale
    )
    indexes = np.union1d(centres // scale, -(-centres // scale))
    return indexes, np.maximum(scale - np.abs(centres[:, None] - indexes * scale), 0)


def resize(images: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize with bilinear interpolation, rounding once (half up) to integer values.

    The weights are integers and the sums fit in the float type's mantissa, so the result is exact and
    reproducible across machines.
    """
    rows, row_weights = _bilinear_weights(images.shape[2], height)
    columns, column_weights = _bilinear_weights(images.shape[3], width)
    scale = 4 * height * width
    dtype = np.float32 if scale <= 1 << 16 else np.float64
    if (len(rows), len(columns)) != images.shape[2:]:
        images = images.take(rows, axis=2).take(columns, axis=3)
    resized = row_weights.astype(dtype) @ (
        images.astype(dtype, order="C") @ column_weights.T.astype(dtype)
    )
    resized += scale // 2
    resized /= scale
    return np.floor(resized, out=resized)


def normalize(images: np.ndarray) -> np.ndarray:
    """Standardise 0..255 pixels with the ImageNet statistics, giving the three channels the image network expects."""
    normalized = images * (1 / (255 * CHANNEL_STDS)).astype(np.float32)[:, None, None]
    normalized -= (CHANNEL_MEANS / CHANNEL_STDS).astype(np.float32)[:, None, None]
    return normalized


def fold_normalization(
    filters: np.ndarray, biases: np.ndarray, channels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fold input normalisation into the filters and biases, so they apply directly to raw pixels minus `MEAN_PIXEL`.

    For greyscale images the filters are summed into one channel, which reduces the computation to a third.
    """
    scaled_filters = filters / (255 * CHANNEL_STDS)[:, None, None]
    folded_biases = biases + scaled_filters.sum(axis=(2, 3)) @ (
        MEAN_PIXEL - 255 * CHANNEL_MEANS
    )
    folded_filters = (
        scaled_filters.sum(axis=1, keepdims=True) if channels == 1 else scaled_filters
    )
    return folded_filters.astype(np.float32), folded_biases.astype(np.float32)


def flip(images: np.ndarray, flipped: np.ndarray) -> np.ndarray:
    """Horizontally flip the images where `flipped` is true."""
    return np.where(flipped[:, None, None, None], images[..., ::-1], images)


def jitter(images: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Apply colour jitter using each image's row of `factors`: brightness, contrast, saturation, then hue."""
    brightness, contrast, saturation, hue = factors.astype(np.float32).T[
        :, :, None, None, None
    ]
    images = np.clip(to_colour(np.ascontiguousarray(images)) * brightness, 0, 255)
    mean_grey = luma(images).mean(axis=(2, 3), keepdims=True)
    images = np.clip(mean_grey + (images - mean_grey) * contrast, 0, 255)
    grey = luma(images)
    images = np.clip(grey + (images - grey) * saturation, 0, 255)
    return np.rint(_rotate_hue(images, hue))


def _rotate_hue(images: np.ndarray, hue_shift: np.ndarray) -> np.ndarray:
    red, green, blue = np.split(images, 3, axis=1)
    value = images.max(axis=1, keepdims=True)
    chroma = value - images.min(axis=1, keepdims=True)
    hue_numerator = np.where(
        value == red,
        green - blue,
        np.where(value == green, blue - red + 2 * chroma, red - green + 4 * chroma),
    )
    hue_sextants = hue_numerator / np.maximum(chroma, 1e-6) + 6 * hue_shift
    sector = hue_sextants + np.array([5, 3, 1], dtype=np.float32)[:, None, None]
    sector -= 6 * np.floor(sector / 6)
    return value - chroma * np.clip(np.minimum(sector, 4 - sector), 0, 1)
