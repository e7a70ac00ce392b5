"""Encode images as PNG files (ISO/IEC 15948) with lossless zlib compression."""

from __future__ import annotations

import struct
import zlib

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_GREY, _COLOUR = 0, 2
_FILTER_UP = 2


def encode(images: np.ndarray) -> list[bytes]:
    """Encode each image in a batch as a PNG file. Greyscale is preserved and any alpha channel is dropped."""
    pixels = images[:, :3].transpose(0, 2, 3, 1).astype(np.uint8)
    n_images, height, width, channels = pixels.shape
    row_deltas = np.diff(
        pixels.reshape(n_images, height, -1), axis=1, prepend=np.uint8(0)
    )
    filtered = np.insert(row_deltas, 0, _FILTER_UP, axis=2)
    header = _SIGNATURE + _build_chunk(
        b"IHDR",
        struct.pack(">IIBB3x", width, height, 8, _GREY if channels == 1 else _COLOUR),
    )
    return [
        header
        + _build_chunk(b"IDAT", zlib.compress(scanlines.tobytes()))
        + _build_chunk(b"IEND", b"")
        for scanlines in filtered
    ]


def _build_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )
