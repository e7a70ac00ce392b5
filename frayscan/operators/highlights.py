"""Build highlights: clips of the footage around each alert."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frayscan.defaults import FRAME_RATE
from frayscan.functions.times import DAY_MS, format_seconds
from frayscan.functions.videos import frame_count, frame_offset_ms, frame_rate
from frayscan.operators.frames import FRAME_ORDER, RECORD_ID
from frayscan.operators.joins import join_intervals
from frayscan.operators.ordering import with_global_index
from frayscan.session import cached

HIGHLIGHT_FOLDER = "highlights"

_FRAMES_PER_BUCKET = 64
_RECORDING_BUCKET_MS = 10_000


@dataclass(frozen=True)
class ClipSpan:
    """Duration of footage before and after an alert. A clip keeps its length even if its start is clamped to 0."""

    before_ms: int = 2_000
    after_ms: int = 2_000

    @property
    def length_ms(self) -> int:
        return self.before_ms + self.after_ms

    def start(self, ts_ms: Column) -> Column:
        return F.greatest(ts_ms - self.before_ms, F.lit(0))

    def bounds(self, ts_ms: Column) -> dict[str, Column]:
        """Return the `start_ms` (inclusive) and `end_ms` (exclusive) columns."""
        return {
            "start_ms": self.start(ts_ms),
            "end_ms": self.start(ts_ms) + self.length_ms,
        }


def clip_name(camera_id: Column, ts_ms: Column) -> Column:
    """Return the clip's file name without an extension. The camera id is URL-encoded to prevent path traversal."""
    return F.concat(F.url_encode(camera_id), F.lit("_"), ts_ms)


def clip_path(camera_id: Column, ts_ms: Column) -> Column:
    return F.concat(
        F.lit(f"{HIGHLIGHT_FOLDER}/"), clip_name(camera_id, ts_ms), F.lit(".mp4")
    )


def deduplicate_clips(alerts: DataFrame, span: ClipSpan) -> DataFrame:
    """Return clip bounds for each distinct camera and timestamp, so that replayed alerts are processed once."""
    return (
        alerts.select("camera_id", "ts_ms")
        .dropna()
        .distinct()
        .withColumns(span.bounds(F.col("ts_ms")))
    )


def join_footage(
    clips: DataFrame, frames: DataFrame, bucket_ms: int, with_pictures: bool = False
) -> DataFrame:
    """Join each clip to the rows from the same camera whose `frame_ms` falls within the clip's bounds."""
    range_cols = ("start_ms", "frame_ms", "end_ms")
    return join_intervals(
        clips, frames, ["camera_id"], range_cols, bucket_ms, heavy_points=with_pictures
    )


class FootageIndex:
    """Index of usable frames, without image data, numbered consecutively by camera and time.

    Each clip maps to a range of frame numbers, so its frames can be counted and ordered without shuffling or
    sorting the clip-frame pairs, of which there are about forty per alert.
    """

    def __init__(self, frames: DataFrame, span: ClipSpan = ClipSpan()) -> None:
        self._span = span
        with cached(frames.select("camera_id", *FRAME_ORDER)) as frame_keys:
            indexed = with_global_index(
                frame_keys, ["camera_id", *FRAME_ORDER], "frame_no"
            )
        self._frames = indexed.withColumn("frame_ms", F.unix_millis("msg_timestamp"))

    def locate(self, alerts: DataFrame) -> DataFrame:
        """Return `clip_path`, `first_no` and `n_frames` for each camera and timestamp in `alerts` that has footage."""
        frame_counts = self._frames.groupBy("camera_id", "frame_ms").agg(
            F.min("frame_no").alias("first_no"), F.count("*").alias("n_frames")
        )
        joined = join_footage(
            deduplicate_clips(alerts, self._span), frame_counts, self._span.length_ms
        )
        located_clips = joined.groupBy("camera_id", "ts_ms").agg(
            F.min("first_no").alias("first_no"), F.sum("n_frames").alias("n_frames")
        )
        return located_clips.withColumn(
            "clip_path", clip_path(F.col("camera_id"), F.col("ts_ms"))
        )

    def frames_of(self, located_clips: DataFrame) -> DataFrame:
        """Return one row per frame of each clip, with `pos`, `frame_ms`, `frame_partition` and `frame_offset`."""
        frames = self._frames.select(
            "frame_no",
            "frame_ms",
            F.col("msg_partition").alias("frame_partition"),
            F.col("msg_offset").alias("frame_offset"),
        )
        ranges = located_clips.withColumn(
            "end_no", F.col("first_no") + F.col("n_frames")
        )
        joined = join_intervals(
            ranges, frames, [], ("first_no", "frame_no", "end_no"), _FRAMES_PER_BUCKET
        )
        return joined.withColumn(
            "pos", (F.col("frame_no") - F.col("first_no")).cast("int")
        )


def build_highlight_documents(alerts: DataFrame, located_clips: DataFrame) -> DataFrame:
    """Build one document per accepted alert. Missing footage is not an error and leaves `clip_path` null."""
    return alerts.join(located_clips, ["camera_id", "ts_ms"], "left").select(
        *RECORD_ID,
        "camera_id",
        F.timestamp_millis("ts_ms").alias("event_time"),
        F.col("ts_ms").alias("timestamp"),
        "label",
        "confidence",
        "clip_path",
        F.coalesce("n_frames", F.lit(0)).alias("n_frames"),
    )


def build_cut_list(
    alerts: DataFrame,
    recordings: DataFrame,
    span: ClipSpan = ClipSpan(),
    default_rate: float = FRAME_RATE,
) -> DataFrame:
    """Return the cut's start offset, duration and frame count for each alert and each recording that covers it."""
    recording_metadata = recordings.select(
        "recording_id",
        "camera_id",
        F.unix_millis("started_at").alias("started_ms"),
        frame_rate(F.col("fps"), default_rate).alias("rate"),
        frame_count(F.col("content")).alias("n_recorded"),
    )
    rate = F.col("rate")
    n_recorded = F.col("n_recorded")
    joined = join_intervals(
        recording_metadata.withColumn(
            "ended_ms", F.col("started_ms") + frame_offset_ms(n_recorded, rate)
        ),
        alerts.select(*RECORD_ID, "camera_id", "ts_ms"),
        ["camera_id"],
        ("started_ms", "ts_ms", "ended_ms"),
        _RECORDING_BUCKET_MS,
        max_buckets=DAY_MS // _RECORDING_BUCKET_MS,
    )

    def count_frames_before(offset_ms: Column) -> Column:
        """Invert `frame_offset_ms`, checking neighbouring frames because floating-point results can be off by one."""
        lower_bound = F.greatest(
            F.floor(F.least(offset_ms * rate / 1000, n_recorded)) - 1, F.lit(0)
        )
        corrections = [
            (frame_offset_ms(lower_bound + step, rate) < offset_ms).cast("int")
            for step in range(3)
        ]
        return F.least(lower_bound + sum(corrections), n_recorded)

    cuts = joined.withColumns(span.bounds(F.col("ts_ms") - F.col("started_ms")))
    return cuts.select(
        *RECORD_ID,
        "recording_id",
        format_seconds(F.col("start_ms")).alias("start_text"),
        F.lit(span.length_ms / 1000).alias("duration_s"),
        (count_frames_before(F.col("end_ms")) - count_frames_before(F.col("start_ms")))
        .cast("int")
        .alias("n_frames"),
        clip_path(F.col("camera_id"), F.col("ts_ms")).alias("clip_path"),
    )
