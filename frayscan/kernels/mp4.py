"""Mux frames into a playable MP4 without a codec library.

Frames are stored as PNG images (ISO/IEC 14496-14) or as uncompressed H.264 pictures (I_PCM macroblocks, ITU-T
H.264 section 7.3) in an ISO base media file (ISO/IEC 14496-12 and -15). Every frame is a key frame, so it can be
encoded once and reused by every clip that contains it.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import numpy as np

from frayscan.kernels.pixels import to_colour

# RGB to studio-range YCbCr (ITU-R BT.601). Values are never 0, so no emulation prevention bytes are needed.
_TO_YCBCR = (
    np.array(
        [
            [65.481, 128.553, 24.966],
            [-37.797, -74.203, 112.0],
            [112.0, -93.786, -18.214],
        ]
    )
    / 255
)
_YCBCR_OFFSETS = np.array([16, 128, 128])

_MACROBLOCK = 16
_I_PCM = 25
_BASELINE_LEVEL_5_1 = bytes([66, 0xC0, 51])
_IDENTITY_MATRIX = struct.pack(">9I", 1 << 16, 0, 0, 0, 1 << 16, 0, 0, 0, 1 << 30)
_TICKS_PER_SECOND = 1000
_LAST_FRAME_MS = 100
_FRAMES_PER_BOX = 256

# The registered object type for PNG, followed by the video stream type with its reserved bit set.
_PNG_VIDEO = bytes([0x6D, 0x11])

# (sample entry builder, frame width, frame height)
_SampleFormat = tuple[Callable[[int, int], bytes], int, int]


def encode_macroblocks(images: np.ndarray) -> list[bytes]:
    """Encode each image in a batch as the 4:2:0 macroblocks of a single slice."""
    n_images, _, height, width = images.shape
    padding = ((0, 0), (0, 0), (0, -height % _MACROBLOCK), (0, -width % _MACROBLOCK))
    ycbcr = (
        np.pad(to_colour(images), padding, mode="edge").transpose(0, 2, 3, 1)
        @ _TO_YCBCR.T
        + _YCBCR_OFFSETS
    )
    mb_rows = ycbcr.shape[1] // _MACROBLOCK
    mb_cols = ycbcr.shape[2] // _MACROBLOCK
    tiles = ycbcr.reshape(
        n_images, mb_rows, _MACROBLOCK, mb_cols, _MACROBLOCK, 3
    ).transpose(0, 1, 3, 5, 2, 4)
    luma = tiles[:, :, :, 0].reshape(n_images, mb_rows * mb_cols, -1)
    chroma = (
        tiles[:, :, :, 1:]
        .reshape(n_images, mb_rows * mb_cols, 16, 2, 8, 2)
        .mean(axis=(3, 5))
    )
    mb_type = np.frombuffer(_bits_to_bytes(_encode_exp_golomb(_I_PCM)), np.uint8)
    mb_types = np.broadcast_to(mb_type, (n_images, mb_rows * mb_cols, len(mb_type)))
    macroblocks = np.rint(
        np.concatenate(
            [mb_types, luma, chroma.reshape(n_images, mb_rows * mb_cols, -1)], axis=2
        )
    )
    # The first macroblock's type is not byte-aligned, so it is written with the slice header instead.
    return [image.tobytes()[len(mb_type) :] for image in macroblocks.astype(np.uint8)]


def encode(frames: Iterable[dict[str, Any]]) -> Iterator[bytes]:
    """Yield the chunks of an MP4 file that plays `frames` according to their timestamps.

    Each frame has `ts_ms`, `height`, `width`, and either `png` or `macroblocks`.
    """
    ftyp = _build_box(b"ftyp", b"isom", bytes(4), b"isomavc1")
    yield ftyp
    offset = len(ftyp)
    samples = []
    frames = iter(frames)
    while batch := list(islice(frames, _FRAMES_PER_BOX)):
        formats, payloads = zip(
            *(
                _encode_sample(frame, index)
                for index, frame in enumerate(batch, len(samples))
            )
        )
        offset += 8
        for frame, sample_format, payload in zip(batch, formats, payloads):
            samples.append((frame["ts_ms"], sample_format, offset, len(payload)))
            offset += len(payload)
        yield _build_box(b"mdat", *payloads)
    yield _build_moov_box(*zip(*samples))


def _encode_sample(
    frame: dict[str, Any], frame_idx: int
) -> tuple[_SampleFormat, bytes]:
    if "png" in frame:
        return (_png_sample_entry, frame["width"], frame["height"]), frame["png"]
    return (_h264_sample_entry, frame["width"], frame["height"]), _encode_h264_picture(
        frame["macroblocks"], frame_idx
    )


def _encode_h264_picture(macroblocks: bytes, frame_idx: int) -> bytes:
    header = (
        _encode_exp_golomb(0, 7, 0)
        + "0000"
        + _encode_exp_golomb(frame_idx % 2)
        + "00"
        + _encode_exp_golomb(0, _I_PCM)
    )
    nal_unit = b"\x65" + _bits_to_bytes(header) + macroblocks + b"\x80"
    return struct.pack(">I", len(nal_unit)) + nal_unit


def _h264_sample_entry(width: int, height: int) -> bytes:
    """Build the H.264 sample entry for one resolution, including its sequence and picture parameter sets."""
    size = _encode_exp_golomb((width - 1) // _MACROBLOCK, (height - 1) // _MACROBLOCK)
    crop = _encode_exp_golomb(
        0, -width % _MACROBLOCK // 2, 0, -height % _MACROBLOCK // 2
    )
    sps = (
        b"\x67"
        + _BASELINE_LEVEL_5_1
        + _bits_to_bytes(f"{_encode_exp_golomb(0, 0, 2, 1)}0{size}111{crop}01")
    )
    pps = b"\x68" + _bits_to_bytes(
        f"{_encode_exp_golomb(0, 0)}00{_encode_exp_golomb(0, 0, 0)}000{_encode_exp_golomb(0, 0, 0)}0001"
    )
    parameter_sets = (
        struct.pack(">BBH", 0xFF, 0xE1, len(sps))
        + sps
        + struct.pack(">BH", 1, len(pps))
        + pps
    )
    entry = _visual_sample_entry(width + width % 2, height + height % 2)
    return _build_box(
        b"avc1",
        entry,
        _build_box(b"avcC", b"\x01", _BASELINE_LEVEL_5_1, parameter_sets),
    )


def _png_sample_entry(width: int, height: int) -> bytes:
    """Build the PNG sample entry for one resolution.

    The elementary stream, decoder config and sync layer config descriptors each start with a tag and a length.
    """
    decoder_config = struct.pack(">BB2s11x", 4, 13, _PNG_VIDEO)
    sl_config = bytes([6, 1, 2])
    es_header = struct.pack(">BB3x", 3, 3 + len(decoder_config) + len(sl_config))
    return _build_box(
        b"mp4v",
        _visual_sample_entry(width, height),
        _build_box(b"esds", bytes(4), es_header, decoder_config, sl_config),
    )


def _visual_sample_entry(width: int, height: int) -> bytes:
    return struct.pack(
        ">6xH16xHHII4xH32xHh", 1, width, height, 72 << 16, 72 << 16, 1, 24, -1
    )


def _build_moov_box(
    timestamps: tuple[int, ...],
    formats: tuple[_SampleFormat, ...],
    offsets: tuple[int, ...],
    lengths: tuple[int, ...],
) -> bytes:
    """Build the movie box, with one sample entry per format. Frames with equal timestamps are spaced one tick apart."""
    durations = [
        max(next_ts - ts, 1) for ts, next_ts in zip(timestamps, timestamps[1:])
    ] + [_LAST_FRAME_MS]
    unique_formats = list(dict.fromkeys(formats))
    stbl = _build_box(
        b"stbl",
        _build_box(
            b"stsd",
            struct.pack(">4xI", len(unique_formats)),
            *(build_entry(*size) for build_entry, *size in unique_formats),
        ),
        _table(b"stts", "II", [(1, duration) for duration in durations]),
        _table(
            b"stsc",
            "III",
            [
                (chunk, 1, unique_formats.index(fmt) + 1)
                for chunk, fmt in enumerate(formats, 1)
            ],
        ),
        _build_box(
            b"stsz", struct.pack(f">8xI{len(lengths)}I", len(lengths), *lengths)
        ),
        _table(b"co64", "Q", [(offset,) for offset in offsets]),
    )
    total_duration, (_, width, height) = sum(durations), formats[0]
    dinf = _build_box(
        b"dinf",
        _build_box(
            b"dref", struct.pack(">4xI", 1), _build_box(b"url ", struct.pack(">I", 1))
        ),
    )
    mdia = _build_box(
        b"mdia",
        _build_box(
            b"mdhd", struct.pack(">12xIIH2x", _TICKS_PER_SECOND, total_duration, 0x55C4)
        ),
        _build_box(b"hdlr", struct.pack(">8x4s13x", b"vide")),
        _build_box(b"minf", _build_box(b"vmhd", struct.pack(">I8x", 1)), dinf, stbl),
    )
    track_header = struct.pack(
        ">I8xI4xI16x36sII",
        3,
        1,
        total_duration,
        _IDENTITY_MATRIX,
        width << 16,
        height << 16,
    )
    movie_header = struct.pack(
        ">12xIIIH10x36s24xI",
        _TICKS_PER_SECOND,
        total_duration,
        1 << 16,
        1 << 8,
        _IDENTITY_MATRIX,
        2,
    )
    return _build_box(
        b"moov",
        _build_box(b"mvhd", movie_header),
        _build_box(b"trak", _build_box(b"tkhd", track_header), mdia),
    )


def _table(box_type: bytes, row_format: str, rows: list[tuple[int, ...]]) -> bytes:
    return _build_box(
        box_type,
        struct.pack(">4xI", len(rows)),
        *(struct.pack(f">{row_format}", *row) for row in rows),
    )


def _build_box(box_type: bytes, *payloads: bytes) -> bytes:
    return b"".join(
        [struct.pack(">I", 8 + sum(map(len, payloads))), box_type, *payloads]
    )


def _encode_exp_golomb(*values: int) -> str:
    """Encode `values` as a bit string of unsigned exponential-Golomb codes."""
    return "".join(
        f"{value + 1:b}".zfill(2 * (value + 1).bit_length() - 1) for value in values
    )


def _bits_to_bytes(bits: str) -> bytes:
    bits += "0" * (-len(bits) % 8)
    return int(bits, 2).to_bytes(len(bits) // 8, "big")
