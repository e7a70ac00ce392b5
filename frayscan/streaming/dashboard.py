"""Dashboard tables, updated incrementally from the frame and alert streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frayscan.defaults import ALERT_THRESHOLD, STATUS_HOLD_MS
from frayscan.functions.pictures import Decoder
from frayscan.operators import dashboard
from frayscan.operators.alerts import parse_alerts, filter_confident_alerts
from frayscan.operators.frames import decode_frames
from frayscan.session import cached
from frayscan.sources.endpoints import Files, Sink
from frayscan.streaming.runs import Run, fan_out
from frayscan.streaming.tables import SnapshotTable, read_change_log

_COUNTERS_SCHEMA = "n_frames bigint, n_alerts bigint"
_ALERT_LOG_SCHEMA = (
    "row_no int, msg_partition int, msg_offset bigint, "
    "camera_id string, ts_ms bigint, confidence double, conf_text string"
)
_CAMERAS_SCHEMA = (
    f"camera_id string, {_COUNTERS_SCHEMA}, n_recent bigint, "
    "last_alert struct<ts_ms: bigint, confidence: double>, status string, confidence double"
)
_ACTIVITY_SCHEMA = "camera_id string, window_ms bigint, n_frames bigint, n_unreadable bigint, n_alerts bigint"


class Monitor:
    """Maintains the overall counters, per-camera status and alert log as three tables under `folder`."""

    def __init__(self, folder: Files) -> None:
        self._counters = SnapshotTable(folder / "counters")
        self._cameras = SnapshotTable(folder / "cameras")
        self._log = SnapshotTable(folder / "recent_alerts")

    def start(
        self,
        records: DataFrame,
        messages: DataFrame,
        run: Run,
        threshold: float = ALERT_THRESHOLD,
        decoder: Decoder | None = None,
    ) -> StreamingQuery:
        """Start updating the tables, including late rows. Each batch builds on the prior snapshot, so replays are idempotent."""
        camera_events = dashboard.union_camera_events(
            decode_frames(records, decoder),
            filter_confident_alerts(parse_alerts(messages), threshold),
        )
        return run.start(camera_events, self._refresh)

    def counters(self, spark: SparkSession) -> DataFrame:
        return self._counters.read(spark, _COUNTERS_SCHEMA)

    def cameras(self, spark: SparkSession) -> DataFrame:
        return self._cameras.read(spark, _CAMERAS_SCHEMA).drop("last_alert")

    def recent_alerts(self, spark: SparkSession) -> DataFrame:
        return self._log.read(spark, _ALERT_LOG_SCHEMA)

    def _refresh(self, camera_events: DataFrame, batch_id: int) -> None:
        spark = camera_events.sparkSession
        with cached(camera_events):
            alerts = camera_events.filter(F.col("confidence").isNotNull()).select(
                *dashboard.ALERT_LOG_COLUMNS
            )
            candidates = alerts.unionByName(
                self._log.read(spark, _ALERT_LOG_SCHEMA, before=batch_id).select(
                    alerts.columns
                )
            )
            alert_log = self._log.save(dashboard.recent_alerts(candidates), batch_id)
            camera_status = dashboard.update_camera_status(
                self._cameras.read(spark, _CAMERAS_SCHEMA, before=batch_id),
                camera_events,
                alert_log,
            )
            cameras = self._cameras.save(camera_status, batch_id)
        totals = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("n_frames", "n_alerts")
        ]
        self._counters.save(cameras.agg(*totals), batch_id)


def start_activity(
    records: DataFrame,
    messages: DataFrame,
    sink: Sink,
    run: Run,
    misdated_sink: Sink | None = None,
    threshold: float = ALERT_THRESHOLD,
    interval_ms: int = STATUS_HOLD_MS,
    decoder: Decoder | None = None,
) -> StreamingQuery:
    """Count frames and alerts per camera and tumbling window. Each batch writes only the counts it updated.

    With `run.lateness_ms` set, an alert whose event time is more than that ahead of its broker timestamp would advance
    the watermark and make subsequent rows late. Such alerts are windowed by broker timestamp instead, and their counts
    go to `misdated_sink`, which is then required.
    """
    frames = decode_frames(records, decoder)
    alerts = filter_confident_alerts(parse_alerts(messages), threshold)
    is_future_dated = F.lit(False)
    if run.lateness_ms is not None:
        if misdated_sink is None:
            raise ValueError("a run with a lateness needs a sink for misdated alerts")
        is_future_dated = (
            F.col("ts_ms") > F.unix_millis("msg_timestamp") + run.lateness_ms
        )
    adjusted_alerts = alerts.withColumns(
        {
            "is_ahead": is_future_dated,
            "ts_ms": F.when(is_future_dated, F.unix_millis("msg_timestamp")).otherwise(
                F.col("ts_ms")
            ),
        }
    )
    camera_events = (
        dashboard.union_camera_events(frames, adjusted_alerts, "is_ahead")
        .fillna({"is_ahead": False})
        .dropna(subset="camera_id")
    )
    watermarked = run.watermarked(
        camera_events.withColumn("time", F.timestamp_millis("ts_ms")), "time"
    )
    windowed = watermarked.groupBy(
        "camera_id", "is_ahead", F.window("time", f"{interval_ms} milliseconds")
    )
    counts = (
        windowed.agg(*dashboard.counters())
        .withColumn("window_ms", F.unix_millis("window.start"))
        .drop("window")
    )
    if run.lateness_ms is None:
        return run.start(counts.drop("is_ahead"), sink.write_batch, mode="update")
    handler = fan_out(
        (sink, lambda batch: batch.filter("NOT is_ahead").drop("is_ahead")),
        (misdated_sink, lambda batch: batch.filter("is_ahead").drop("is_ahead")),
    )
    return run.start(counts, handler, mode="update")


def read_activity(spark: SparkSession, table: Files) -> DataFrame:
    """Return the latest counts from a table written by `start_activity`."""
    return read_change_log(spark, table, _ACTIVITY_SCHEMA, ["camera_id", "window_ms"])
