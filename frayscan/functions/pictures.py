"""Decode pictures (encoded bytes) into image structs. Binary PGM and PPM are validated and decoded in the JVM.

An image is `struct<height, width, n_channels, pixels>`: one byte per channel, rows from top to bottom, and either
one greyscale channel or three RGB channels. An unreadable picture decodes to null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Decoder = Callable[[Column], Column]

IMAGE_SCHEMA = "struct<height: int, width: int, n_channels: int, pixels: binary>"

_HEADER_PATTERN = r"^P[56]\n([1-9]\d{0,8}) ([1-9]\d{0,8})\n255\n"
_MAX_HEADER_BYTES = 27


def is_readable(picture: Column) -> Column:
    """Check that the bytes are a PGM or PPM header followed by exactly the declared number of pixels. Never null."""
    return _has_expected_length(picture, *_parse_header(picture))


def decode_picture(picture: Column) -> Column:
    header_length, height, width, channels = header_fields = _parse_header(picture)
    pixels = F.substr(picture, header_length + 1)
    image = F.struct(
        height.alias("height"),
        width.alias("width"),
        channels.alias("n_channels"),
        pixels.alias("pixels"),
    )
    return F.when(_has_expected_length(picture, *header_fields), image)


def decode_error_reason(picture: Column) -> Column:
    """Return the error reason for a picture that failed to decode."""
    return F.when(F.length(picture) > 0, "unreadable").otherwise("missing")


def python_decoder(decode_fn: Callable[[bytes], np.ndarray | None]) -> Decoder:
    """Build a decoder for other formats from a function that returns a uint8 array in HWC order, or None."""

    def to_image(picture: bytes | None) -> tuple[int, int, int, bytes] | None:
        pixels = decode_fn(picture) if picture else None
        return (
            None if pixels is None else (*np.atleast_3d(pixels).shape, pixels.tobytes())
        )

    def decoder(picture: Column) -> Column:
        arrow_type = to_arrow_type(DataType.fromDDL(IMAGE_SCHEMA))

        def decode_pictures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), 16):
                    yield pa.array(
                        map(to_image, batch.slice(start, 16).to_pylist()), arrow_type
                    )

        # Mark the UDF nondeterministic; otherwise a filter on the result makes Spark decode every picture twice.
        return F.arrow_udf(decode_pictures, IMAGE_SCHEMA).asNondeterministic()(picture)

    return decoder


def decode_with_opencv(picture: bytes) -> np.ndarray | None:
    """Decode JPEG, PNG and other formats for use with `python_decoder`. Requires OpenCV on the executors."""
    import cv2

    pixels = cv2.imdecode(np.frombuffer(picture, np.uint8), cv2.IMREAD_COLOR)
    return None if pixels is None else pixels[..., ::-1]


def _parse_header(picture: Column) -> tuple[Column, Column, Column, Column]:
    """Return the header length and the declared height, width and channel count."""
    prefix = F.substring(picture, 1, _MAX_HEADER_BYTES).cast("string")
    header, width, height = (
        F.regexp_extract(prefix, _HEADER_PATTERN, group) for group in range(3)
    )
    channels = F.when(prefix.startswith("P5"), 1).otherwise(3)
    return F.length(header), height.try_cast("int"), width.try_cast("int"), channels


def _has_expected_length(
    picture: Column,
    header_length: Column,
    height: Column,
    width: Column,
    channels: Column,
) -> Column:
    return F.coalesce(
        F.length(picture) == header_length + height.cast("bigint") * width * channels,
        F.lit(False),
    )
