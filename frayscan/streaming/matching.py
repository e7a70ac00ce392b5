"""Stream-stream join of alerts and frames, regardless of which arrive first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frayscan.functions.pictures import Decoder
from frayscan.functions.times import floor_to
from frayscan.operators.alerts import accepted, parse_alerts
from frayscan.operators.frames import decode_usable_frames
from frayscan.operators.highlights import ClipSpan
from frayscan.sources.endpoints import Sink
from frayscan.streaming.buffers import Buffer, BufferedJob
from frayscan.streaming.runs import Run

MATCHES_SCHEMA = (
    "alert_partition int, alert_offset bigint, camera_id string, ts_ms bigint, "
    "n_frames bigint, n_bytes bigint, first_frame_ms bigint, last_frame_ms bigint"
)

_CELL_KEYS = ["camera_id", "cell_ms"]


def matching_job(
    messages: DataFrame,
    records: DataFrame,
    sink: Sink,
    run: Run,
    span: ClipSpan = ClipSpan(),
    decoder: Decoder | None = None,
) -> BufferedJob:
    """Build a job that writes one row for each alert with matching frames.

    Rows are grouped by camera into time buckets (`cell_ms`) one clip long. An alert is buffered in the bucket where its
    clip starts, and a frame, without its image, in both buckets whose clips can contain it. On a live stream, a bucket
    is joined and evicted once it has been idle for the clip length plus `run.quiet_ms`. On a backlog nothing counts as
    late, so all rows are buffered until the end of the input.
    """
    length_ms, ts_ms = span.length_ms, F.col("ts_ms")
    alerts = accepted(parse_alerts(messages)).select(
        F.col("msg_partition").alias("alert_partition"),
        F.col("msg_offset").alias("alert_offset"),
        "camera_id",
        ts_ms,
        floor_to(span.start(ts_ms), length_ms).alias("cell_ms"),
    )
    frame_bucket = floor_to(ts_ms, length_ms)
    frames = decode_usable_frames(records, decoder).select(
        "camera_id",
        ts_ms.alias("frame_ms"),
        F.length("msg_value").alias("n_bytes"),
        F.explode(F.array(frame_bucket - length_ms, frame_bucket)).alias("cell_ms"),
    )
    combined = alerts.dropna(subset="camera_id").unionByName(
        frames, allowMissingColumns=True
    )
    buffer = Buffer(_CELL_KEYS if run.is_live else (), length_ms + run.quiet_ms)
    return BufferedJob(
        combined,
        buffer,
        run,
        lambda batch, batch_id: sink.write_batch(
            _match_alerts_to_frames(batch, span), batch_id
        ),
    )


def _match_alerts_to_frames(batch: DataFrame, span: ClipSpan) -> DataFrame:
    """Join alerts to frames, first deduplicating alerts and aggregating frames per millisecond to avoid join explosion."""
    alerts = batch.dropna(subset="ts_ms").select(
        "alert_partition", "alert_offset", *_CELL_KEYS, "ts_ms"
    )
    frames_by_ms = batch.dropna(subset="frame_ms").groupBy(*_CELL_KEYS, "frame_ms")
    frame_stats = frames_by_ms.agg(
        F.count("*").alias("n_frames"), F.sum("n_bytes").alias("n_bytes")
    )
    clips = (
        alerts.select(*_CELL_KEYS, "ts_ms")
        .distinct()
        .withColumns(span.bounds(F.col("ts_ms")))
    )
    matched = clips.join(frame_stats, _CELL_KEYS).filter(
        "start_ms <= frame_ms AND frame_ms < end_ms"
    )
    totals = matched.groupBy("camera_id", "ts_ms").agg(
        F.sum("n_frames").alias("n_frames"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("frame_ms").alias("first_frame_ms"),
        F.max("frame_ms").alias("last_frame_ms"),
    )
    return alerts.drop("cell_ms").join(totals, ["camera_id", "ts_ms"])
