"""Count-based sliding windows over a stream of per-frame feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frayscan.defaults import ALLOWED_LATENESS_MS, WINDOW_FRAMES
from frayscan.functions.times import floor_to
from frayscan.operators.windows import (
    FEATURE_ORDER,
    build_sliding_sequences,
    filter_usable_features,
)
from frayscan.sources.backlogs import TIME, StreamInput, with_watermarks
from frayscan.sources.endpoints import Sink
from frayscan.streaming.buffers import BufferedJob
from frayscan.streaming.reordering import (
    LATE,
    ROLE,
    CameraOrder,
    windowable,
    with_roles,
)
from frayscan.streaming.runs import Run, write_all

INTERVAL_MS = 2_000


def build_sequence_job(
    features: DataFrame,
    sink: Sink,
    run: Run,
    length: int = WINDOW_FRAMES,
    lateness_ms: int = ALLOWED_LATENESS_MS,
    late: Sink | None = None,
) -> BufferedJob:
    """Build a job that emits sliding windows over vectors arriving in `seq_no` order, regardless of batch boundaries.

    A frame more than `lateness_ms` behind the latest timestamp previously seen for its camera is written to `late` and
    excluded from all windows.
    """
    buffer = CameraOrder(
        ["seq_no"], length - 1, lateness_ms, run.quiet_ms, arrival="seq_no"
    )
    frames = with_watermarks(
        features,
        lambda df: filter_usable_features(df).withColumn(TIME, F.unix_micros("ts")),
    )

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        windows = build_sliding_sequences(
            windowable(batch), length, order=buffer.window_order
        )
        write_all(batch_id, (sink, windows), (late, _select_late_frames(batch)))

    return BufferedJob(with_roles(frames), buffer, run, handle_batch)


def build_interval_sequence_job(
    features: StreamInput,
    sink: Sink,
    run: Run,
    length: int = WINDOW_FRAMES,
    interval_ms: int = INTERVAL_MS,
    late: Sink | None = None,
) -> BufferedJob:
    """Build a job that emits sliding windows within each camera's interval starting at `batch_ms`, once it is complete."""

    def assign_intervals(df: DataFrame) -> DataFrame:
        start_ms = floor_to(F.unix_millis("ts"), interval_ms)
        return filter_usable_features(df).withColumns(
            {"batch_ms": start_ms, TIME: 1000 * start_ms}
        )

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        windows = build_sliding_sequences(
            windowable(batch, ["seq_no"]), length, keys=("camera_id", "batch_ms")
        )
        write_all(batch_id, (sink, windows), (late, _select_late_frames(batch)))

    lateness_ms = None if run.lateness_ms is None else run.lateness_ms + interval_ms
    buffer = CameraOrder(FEATURE_ORDER, 0, lateness_ms, run.quiet_ms)
    return BufferedJob(
        with_roles(with_watermarks(features, assign_intervals)),
        buffer,
        run,
        handle_batch,
    )


def _select_late_frames(batch: DataFrame) -> DataFrame:
    return batch.filter(F.col(ROLE) == LATE).select(
        "seq_no", "camera_id", "ts", "features"
    )
