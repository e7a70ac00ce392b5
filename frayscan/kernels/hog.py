"""Histograms of oriented gradients (Dalal and Triggs, CVPR 2005) for batches of greyscale images.

A pixel's weight in a cell is separable into a row weight and a column weight, so every cell histogram is computed
with two matrix products instead of a loop over blocks.
"""

from __future__ import annotations

from functools import cache

import numpy as np

# Descriptor geometry in pixels, and the number of orientation bins over 180 degrees.
IMAGE_SIZE = 64
BLOCK_SIZE = 16
BLOCK_STRIDE = 8
CELL_SIZE = 8
N_BINS = 9

BLOCKS_PER_AXIS = (IMAGE_SIZE - BLOCK_SIZE) // BLOCK_STRIDE + 1
CELLS_PER_BLOCK_AXIS = BLOCK_SIZE // CELL_SIZE
DESCRIPTOR_WIDTH = (BLOCKS_PER_AXIS * CELLS_PER_BLOCK_AXIS) ** 2 * N_BINS

_GRADIENT_LEVELS = 511
_CACHE_BLOCK_IMAGES = 2


@cache
def _build_vote_lookup() -> np.ndarray:
    """Build a lookup table of magnitude-weighted orientation votes for every possible gradient of 8-bit pixels."""
    dy, dx = np.mgrid[-255:256, -255:256].reshape(2, -1)
    bin_position = np.arctan2(dy, dx) * (N_BINS / np.pi) - 0.5
    lower_bin = np.floor(bin_position).astype(int)
    magnitude = np.hypot(dx, dy)
    votes = np.zeros((len(dx), N_BINS), dtype=np.float32)
    votes[np.arange(len(dx)), lower_bin % N_BINS] = magnitude * (
        1 - (bin_position - lower_bin)
    )
    votes[np.arange(len(dx)), (lower_bin + 1) % N_BINS] = magnitude * (
        bin_position - lower_bin
    )
    return votes


@cache
def _cell_weights() -> np.ndarray:
    """Return the pixel weights along one axis for each cell of each block: a Gaussian times a triangular window."""
    offsets = np.arange(BLOCK_SIZE)
    gaussian = np.exp(-((offsets - BLOCK_SIZE / 2) ** 2) / (2 * (BLOCK_SIZE / 4) ** 2))
    triangular = np.maximum(
        0,
        1
        - np.abs(
            (offsets + 0.5) / CELL_SIZE - 0.5 - np.arange(CELLS_PER_BLOCK_AXIS)[:, None]
        ),
    )
    weights = np.zeros(
        (BLOCKS_PER_AXIS, CELLS_PER_BLOCK_AXIS, IMAGE_SIZE), dtype=np.float32
    )
    for block in range(BLOCKS_PER_AXIS):
        weights[block, :, block * BLOCK_STRIDE : block * BLOCK_STRIDE + BLOCK_SIZE] = (
            gaussian * triangular
        )
    return weights.reshape(-1, IMAGE_SIZE)


def compute_descriptors(images: np.ndarray) -> np.ndarray:
    """Compute HOG descriptors for integer-valued greyscale images shaped (n, 64, 64).

    Features are ordered by block column, block row, cell column, cell row and bin.
    """
    n_images, weights = len(images), _cell_weights()
    cells = np.empty((n_images, len(weights), len(weights), N_BINS), dtype=np.float32)
    for start in range(0, n_images, _CACHE_BLOCK_IMAGES):
        chunk = slice(start, start + _CACHE_BLOCK_IMAGES)
        row_pooled = weights @ _compute_votes(images[chunk]).reshape(
            -1, IMAGE_SIZE, IMAGE_SIZE * N_BINS
        )
        np.matmul(
            weights,
            row_pooled.reshape(-1, len(weights), IMAGE_SIZE, N_BINS),
            out=cells[chunk],
        )
    blocks = cells.reshape(
        n_images,
        BLOCKS_PER_AXIS,
        CELLS_PER_BLOCK_AXIS,
        BLOCKS_PER_AXIS,
        CELLS_PER_BLOCK_AXIS,
        N_BINS,
    ).transpose(0, 3, 1, 4, 2, 5)
    return _l2_hys(
        blocks.reshape(n_images, BLOCKS_PER_AXIS * BLOCKS_PER_AXIS, -1)
    ).reshape(n_images, DESCRIPTOR_WIDTH)


def _compute_votes(images: np.ndarray) -> np.ndarray:
    """Compute per-pixel orientation votes. Gradients are taken on the flattened array, then zeroed at image borders."""
    flat = images.reshape(-1).astype(np.int32)
    dx, dy = np.empty_like(flat), np.empty_like(flat)
    np.subtract(flat[2:], flat[:-2], out=dx[1:-1])
    np.subtract(
        flat[2 * IMAGE_SIZE :], flat[: -2 * IMAGE_SIZE], out=dy[IMAGE_SIZE:-IMAGE_SIZE]
    )
    dx.reshape(images.shape)[:, :, :: IMAGE_SIZE - 1] = dy.reshape(images.shape)[
        :, :: IMAGE_SIZE - 1
    ] = 0
    return _build_vote_lookup().take(
        dy * _GRADIENT_LEVELS + dx + _GRADIENT_LEVELS**2 // 2, axis=0
    )


def _l2_hys(blocks: np.ndarray) -> np.ndarray:
    """L2-normalise each block, clip its values at 0.2 and renormalise."""
    clipped = np.minimum(blocks / (_l2_norms(blocks) + 0.1 * blocks.shape[-1]), 0.2)
    return clipped / (_l2_norms(clipped) + 0.001)


def _l2_norms(blocks: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("nbv,nbv->nb", blocks, blocks))[..., None]
