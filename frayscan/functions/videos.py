"""Raw video format: `RAWV`, a 2-byte frame count, then a 4-byte length and an image per frame (big-endian).

Frame indexes are computed in the JVM from the header, so only the selected frames are extracted from the file.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from frayscan.defaults import FRAME_RATE, SEED
from frayscan.functions.draws import uniform
from frayscan.kernels.pixels import to_colour

# Yields a file's frames as (row, column, channel) byte arrays. Raises ValueError when decoding cannot continue.
FrameReader = Callable[[bytes], Iterable[np.ndarray]]

_MAGIC = b"RAWV"
_HEADER_BYTES = 6
_LENGTH_BYTES = 4

# Caps frame offsets so that an extremely low frame rate cannot overflow a timestamp.
_MAX_RECORDING_MS = 1 << 52


def has_valid_header(video: Column) -> Column:
    return (F.length(video) >= _HEADER_BYTES) & (
        F.substring(video, 1, len(_MAGIC)) == F.lit(_MAGIC)
    )


def frame_count(video: Column) -> Column:
    """Return the frame count from the header (at most 65,535), or 0 if the header is invalid."""
    count = F.conv(F.hex(F.substring(video, len(_MAGIC) + 1, 2)), 16, 10).try_cast(
        "int"
    )
    return F.when(has_valid_header(video), count).otherwise(0)


def frame_rate(fps: Column, default: float = FRAME_RATE) -> Column:
    return F.when((fps > 0) & (fps < float("inf")), fps).otherwise(default)


def frame_offset_ms(frame_idx: Column, fps: Column) -> Column:
    return F.floor(F.least(frame_idx * 1000.0 / fps, F.lit(float(_MAX_RECORDING_MS))))


def all_indexes(n_frames: Column) -> Column:
    return F.when(n_frames > 0, F.sequence(F.lit(0), n_frames - 1)).otherwise(F.array())


def strided_indexes(n_frames: Column, length: int) -> Column:
    """Return up to `length` evenly spaced frame indexes, starting at 0."""
    stride = F.greatest(F.floor(n_frames / length), F.lit(1)).cast("int")
    return F.transform(
        all_indexes(F.least(n_frames, F.lit(length))), lambda pos: pos * stride
    )


def contiguous_indexes(n_frames: Column, start: Column, length: int) -> Column:
    """Return `length` consecutive frame indexes from `start`, padding a short video with its last frame."""
    return F.transform(
        F.sequence(start, start + length - 1),
        lambda index: F.least(index, n_frames - 1),
    )


def random_start(
    n_frames: Column, key: Column, length: int, seed: int = SEED
) -> Column:
    """Sample a start index uniformly from those that leave room for `length` frames."""
    return F.floor(
        uniform("clip start", key, seed=seed)
        * F.greatest(n_frames - length + 1, F.lit(1))
    ).cast("int")


def centred_start(n_frames: Column, length: int) -> Column:
    return F.floor(F.greatest(n_frames - length, F.lit(0)) / 2).cast("int")


def extract_frames(video: Column, indexes: Column) -> Column:
    """Return the bytes of the frames at `indexes`, with null for a missing or truncated frame."""

    def extract_batch(videos: pa.Array, index_lists: pa.Array) -> pa.Array:
        frames = [
            _slice_frames(video.as_py(), indexes)
            for video, indexes in zip(videos, index_lists.to_pylist())
        ]
        return pa.array(frames, pa.list_(pa.binary()))

    # Mark the UDF as nondeterministic; otherwise a filter on the result makes Spark evaluate it twice per video.
    return F.arrow_udf(extract_batch, "array<binary>").asNondeterministic()(
        video, indexes
    )


def to_raw_video(video: Column, read_frames: FrameReader) -> Column:
    """Convert a video to the raw format at its original resolution, stopping at the first corrupt frame.

    Fails if the file has more frames than the raw format supports; split such files first.
    """

    def convert(content: bytes) -> bytes:
        frames = []
        with suppress(ValueError):
            for pixels in read_frames(content):
                [planes] = to_colour(np.atleast_3d(pixels).transpose(2, 0, 1)[None])
                _, height, width = planes.shape
                ppm = (
                    b"P6\n%d %d\n255\n" % (width, height)
                    + planes.transpose(1, 2, 0).astype(np.uint8).tobytes()
                )
                frames.append(len(ppm).to_bytes(_LENGTH_BYTES, "big") + ppm)
        return b"".join([_MAGIC, len(frames).to_bytes(2, "big"), *frames])

    def convert_videos(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for content in batch:
                yield pa.array([convert(content.as_py())])

    return F.arrow_udf(convert_videos, "binary")(video)


def read_frames_with_pyav(content: bytes) -> Iterator[np.ndarray]:
    """Decode AVI, MP4, Matroska and other formats for `to_raw_video`. Requires PyAV on the executors."""
    import av

    with av.open(io.BytesIO(content)) as container:
        for frame in container.decode(video=0):
            yield frame.to_ndarray(format="rgb24")


def _slice_frames(video: bytes, indexes: list[int]) -> list[bytes | None]:
    slices, end = [], _HEADER_BYTES
    for _ in range(max(indexes, default=-1) + 1):
        start = end + _LENGTH_BYTES
        end = start + int.from_bytes(video[end:start], "big")
        if end > len(video):
            break
        slices.append(slice(start, end))
    return [video[slices[index]] if index < len(slices) else None for index in indexes]
