"""Build frame messages from recordings, and parse their keys, headers and images."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frayscan.defaults import FRAME_RATE
from frayscan.functions.pictures import (
    Decoder,
    decode_picture,
    is_readable,
    decode_error_reason,
)
from frayscan.functions.videos import frame_offset_ms, frame_rate
from frayscan.operators.videos import explode_frames

RECORD_ID = ("msg_partition", "msg_offset")
FRAME_ORDER = ("msg_timestamp", *RECORD_ID)
RECORD_COLUMNS = ("msg_key", "msg_value", "msg_headers", *FRAME_ORDER)
TIME_SOURCES = ("record", "capture")


def get_header(name: str) -> Column:
    """Return the binary value of the record's last header whose key exactly matches `name`."""
    matching_headers = F.filter("msg_headers", lambda header: header["key"] == name)
    return F.try_element_at(matching_headers, F.lit(-1))["value"]


def parse_frames(records: DataFrame) -> DataFrame:
    """Add `camera_id`, `ts_ms` (send time), `capture_ms` (capture time) and `frame_id`. No records are dropped."""
    return records.withColumns(_build_parse_expressions())


def decode_frames(records: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Apply `parse_frames` and add `image`, `readable` and, for unreadable records, `error`.

    Without a `decoder`, images must be PGM or PPM, and queries that need no pixels only check the image headers.
    """
    image, readable, error = _build_decode_expressions()
    if decoder:
        image = decoder(F.col("msg_value"))
        readable = F.col("image").isNotNull()
    return (
        parse_frames(records)
        .withColumn("image", image)
        .withColumn("readable", readable)
        .withColumn("error", error)
    )


def unusable_reason() -> Column:
    """Return the reason a decoded record cannot be used as camera footage, or null if it is usable."""
    return F.coalesce("error", F.when(F.col("msg_key").isNull(), "keyless"))


def decode_usable_frames(
    records: DataFrame, decoder: Decoder | None = None
) -> DataFrame:
    """Decode records, keeping only those with a camera key and a readable image."""
    return decode_frames(records.filter(F.col("msg_key").isNotNull()), decoder).filter(
        "readable"
    )


def frame_time_ms(source: str) -> Column:
    """Return a parsed frame's send time ('record'), or its capture time with send time as fallback ('capture')."""
    if source not in TIME_SOURCES:
        raise ValueError(f"the time source must be one of {', '.join(TIME_SOURCES)}")
    return F.coalesce("capture_ms", "ts_ms") if source == "capture" else F.col("ts_ms")


def with_capture_time(frames: DataFrame) -> DataFrame:
    """Set `ts_ms` to the capture time where available, and record which timestamp was used in `time_source`."""
    return frames.withColumns(
        {
            "ts_ms": frame_time_ms("capture"),
            "time_source": F.when(F.col("capture_ms").isNull(), "record").otherwise(
                "header"
            ),
        }
    )


def extract_timestamped_frames(
    recordings: DataFrame, default_rate: float = FRAME_RATE, *extra_cols: str
) -> DataFrame:
    """Explode recordings into readable frames, each with a camera id, a timestamp and a deterministic frame id."""
    camera_id = F.coalesce(
        F.nullif("camera_id", F.lit("")), F.concat(F.lit("rec-"), "recording_id")
    )
    offset_ms = frame_offset_ms(
        F.col("frame_idx"), frame_rate(F.col("fps"), default_rate)
    )
    frames = explode_frames(recordings).filter("readable")
    return frames.select(
        "recording_id",
        "frame_idx",
        camera_id.alias("camera_id"),
        (F.unix_millis("started_at") + offset_ms).alias("ts_ms"),
        F.concat_ws(":", "recording_id", "frame_idx").alias("frame_id"),
        "picture",
        *extra_cols,
    )


def to_frame_messages(frames: DataFrame) -> DataFrame:
    """Convert timestamped frames to messages keyed by camera, with `ts` and `frame_id` headers."""

    def build_header(name: str, column: str) -> Column:
        return F.struct(
            F.lit(name).alias("key"),
            F.col(column).cast("string").cast("binary").alias("value"),
        )

    return frames.select(
        F.col("camera_id").cast("binary").alias("msg_key"),
        F.col("picture").alias("msg_value"),
        F.array(
            build_header("ts", "ts_ms"), build_header("frame_id", "frame_id")
        ).alias("msg_headers"),
        F.timestamp_millis("ts_ms").alias("msg_timestamp"),
    )


@cache
def _build_parse_expressions() -> dict[str, Column]:
    ts_header = get_header("ts").cast("string")
    return {
        "camera_id": F.make_valid_utf8(F.col("msg_key").cast("string")),
        "ts_ms": F.unix_millis("msg_timestamp"),
        "capture_ms": F.when(
            ts_header.rlike(r"^\d{1,18}\z"), ts_header.try_cast("bigint")
        ),
        "frame_id": F.make_valid_utf8(get_header("frame_id").cast("string")),
    }


@cache
def _build_decode_expressions() -> tuple[Column, Column, Column]:
    picture = F.col("msg_value")
    return (
        decode_picture(picture),
        is_readable(picture),
        F.when(~F.col("readable"), decode_error_reason(picture)),
    )
