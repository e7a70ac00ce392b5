"""Export footage to files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frayscan.functions.images import png_picture, video_sample
from frayscan.functions.pictures import Decoder
from frayscan.functions.times import MINUTE_MS
from frayscan.kernels import mp4
from frayscan.operators.archive import prune_to_clips
from frayscan.operators.frames import FRAME_ORDER, decode_usable_frames
from frayscan.operators.highlights import (
    HIGHLIGHT_FOLDER,
    ClipSpan,
    clip_name,
    clip_path,
    deduplicate_clips,
    join_footage,
)
from frayscan.sources.folders import write_excerpts, write_long_files

_INCIDENT_BUCKET_MS = 10_000
_CLIPS_PER_CELL = 8
_CODECS = {"png": ("png", png_picture), "h264": ("macroblocks", video_sample)}

# File systems limit names to 255 bytes; this leaves room for the extension.
_MAX_FILE_NAME_LENGTH = 251


def export_incident_footage(
    incidents: DataFrame,
    records: DataFrame,
    output_dir: str,
    span: ClipSpan = ClipSpan(),
    decoder: Decoder | None = None,
) -> DataFrame:
    """Concatenate each incident's frames into one file, which is a valid image stream for PGM and PPM.

    Returns each incident's `path`, `n_frames`, `n_bytes` and `footage_md5`. Incidents without frames get no file.
    """
    clips = incidents.select(
        "camera_id",
        "first_ms",
        (F.col("first_ms") - span.before_ms).alias("start_ms"),
        (F.col("last_ms") + span.after_ms).alias("end_ms"),
        F.concat(_clip_file_name(F.col("first_ms")), F.lit(".pnm")).alias("path"),
    ).checkpoint()
    frames = decode_usable_frames(prune_to_clips(records, clips), decoder).select(
        "camera_id",
        *FRAME_ORDER,
        F.col("ts_ms").alias("frame_ms"),
        F.col("msg_value").alias("part"),
    )
    footage = join_footage(clips, frames, _INCIDENT_BUCKET_MS, with_pictures=True)
    written_files = write_long_files(
        footage, output_dir, FRAME_ORDER, section=F.floor(F.col("frame_ms") / MINUTE_MS)
    )
    return clips.join(written_files, "path", "left").select(
        "camera_id",
        "first_ms",
        F.when(F.col("md5").isNotNull(), F.col("path")).alias("path"),
        F.coalesce("n_parts", F.lit(0)).alias("n_frames"),
        F.coalesce("n_bytes", F.lit(0)).alias("n_bytes"),
        F.col("md5").alias("footage_md5"),
    )


def export_highlight_videos(
    alerts: DataFrame,
    records: DataFrame,
    output_dir: str,
    span: ClipSpan = ClipSpan(),
    decoder: Decoder | None = None,
    codec: str = "png",
) -> DataFrame:
    """Write the footage around each alert as an MP4 file at its clip path under `output_dir`.

    Returns one row per file. Alerts with the same camera and timestamp share a file; alerts without footage get none.
    `path` differs from `clip_path` only when the latter exceeds the file name length limit.

    The 'png' `codec` uses lossless compression. Web browsers require 'h264', which stores frames uncompressed.
    """
    if codec not in _CODECS:
        raise ValueError(f"codec must be one of {', '.join(_CODECS)}, not {codec!r}")
    field_name, encode_frame = _CODECS[codec]
    path = F.concat(
        F.lit(f"{HIGHLIGHT_FOLDER}/"), _clip_file_name(F.col("ts_ms")), F.lit(".mp4")
    )
    clips = deduplicate_clips(alerts, span).withColumn("path", path).checkpoint()
    sample = F.struct(
        "ts_ms",
        "image.height",
        "image.width",
        encode_frame(F.col("image")).alias(field_name),
    )
    frames = decode_usable_frames(prune_to_clips(records, clips), decoder).select(
        "camera_id",
        *FRAME_ORDER,
        F.col("ts_ms").alias("frame_ms"),
        sample.alias("part"),
    )
    # Bucket clips by start time (`cell`). Only a bucket's leading frames are replicated to the previous bucket.
    bucket_ms = _CLIPS_PER_CELL * span.length_ms
    frame_ms = F.col("frame_ms")
    buckets = F.sequence(
        F.floor((frame_ms - span.length_ms + 1) / bucket_ms),
        F.floor(frame_ms / bucket_ms),
    )
    bucketed_clips = clips.withColumn("cell", F.floor(F.col("start_ms") / bucket_ms))
    bucketed_frames = frames.withColumn("cell", F.explode(buckets))
    written_files = write_excerpts(
        bucketed_clips,
        bucketed_frames,
        ["camera_id", "cell"],
        FRAME_ORDER,
        output_dir,
        mp4.encode,
    )
    return clips.join(written_files, "path").select(
        "camera_id",
        "ts_ms",
        clip_path(F.col("camera_id"), F.col("ts_ms")).alias("clip_path"),
        "path",
        F.col("n_parts").alias("n_frames"),
        "n_bytes",
        F.col("md5").alias("video_md5"),
    )


def _clip_file_name(ts_ms: Column) -> Column:
    """Return the clip's file name, hashing the camera id if the name would be too long."""
    name = clip_name(F.col("camera_id"), ts_ms)
    return F.when(F.length(name) <= _MAX_FILE_NAME_LENGTH, name).otherwise(
        clip_name(F.sha2("camera_id", 256), ts_ms)
    )
