"""End-to-end pipelines that chain the publisher, detector and alert consumer."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frayscan.defaults import ALERT_THRESHOLD, FRAME_RATE
from frayscan.functions.pictures import Decoder
from frayscan.jobs.publisher import publish_recordings
from frayscan.operators.highlights import ClipSpan
from frayscan.operators.scoring import Scorer
from frayscan.sources import schemas, storage
from frayscan.sources.endpoints import Files, Source
from frayscan.streaming.detector import Detector, DetectorSinks
from frayscan.streaming.highlights import (
    DOCUMENTS_SCHEMA,
    HighlightSinks,
    consume_alerts,
)
from frayscan.streaming.runs import Run, await_all

OUTCOMES_SCHEMA = "msg_partition int, msg_offset bigint, camera_id string, ts_ms bigint, outcome string, p_fight double"


def frames_to_highlights(
    spark: SparkSession,
    frames: Source,
    scorer: Scorer,
    output_dir: Files,
    runner: Run,
    time_source: str = "record",
    threshold: float = ALERT_THRESHOLD,
    span: ClipSpan = ClipSpan(),
    decoder: Decoder | None = None,
) -> DataFrame:
    """Run the detector and the alert consumer on the same time source and return the highlight documents.

    Sinks are written under `output_dir`. Clips are built from the detector's per-frame `outcomes` table, so no image
    is read twice. On a backlog, the consumer starts once that table is complete. On a live feed, its quiet period
    is doubled to cover the detector's delay.
    """
    alerts = output_dir / "alerts"
    outcomes = output_dir / "outcomes"
    detector_sinks = DetectorSinks(
        alerts,
        output_dir / "events",
        rejected=output_dir / "rejected",
        outcomes=outcomes,
    )
    detector = Detector(scorer, detector_sinks, runner.stage("detector"), threshold)
    feed = detector.run.feed(spark, frames, schemas.FRAME_RECORDS_SCHEMA, spread=True)
    detector_job = detector.on_records(feed, decoder, time_source)

    def read_footage(clips: DataFrame) -> DataFrame:
        start_ms, end_ms = clips.agg(F.min("start_ms"), F.max("end_ms")).first()
        in_range = outcomes.read_written(clips.sparkSession, OUTCOMES_SCHEMA).filter(
            F.col("ts_ms").between(start_ms, end_ms)
        )
        return in_range.filter("outcome IN ('scored', 'no_window')").withColumn(
            "msg_timestamp", F.timestamp_millis("ts_ms")
        )

    storage.make_folder(spark, alerts.path)
    active_queries = [detector_job.start()] if runner.is_live else []
    if not runner.is_live:
        detector_job.run_to_end()
    highlight_sinks = HighlightSinks(
        output_dir / "highlights",
        output_dir / "clip_frames",
        output_dir / "dead_letters",
    )
    consumer_runner = replace(runner.stage("consumer"), quiet_ms=2 * runner.quiet_ms)
    messages = alerts.read_stream(spark, schemas.ALERT_RECORDS_SCHEMA)
    await_all(
        *active_queries,
        consume_alerts(messages, read_footage, highlight_sinks, consumer_runner, span),
    )
    return (output_dir / "highlights").read_written(spark, DOCUMENTS_SCHEMA)


def recordings_to_highlights(
    recordings: DataFrame,
    scorer: Scorer,
    output_dir: Files,
    default_fps: float = FRAME_RATE,
    threshold: float = ALERT_THRESHOLD,
    span: ClipSpan = ClipSpan(),
) -> DataFrame:
    """Publish recorded footage under `output_dir` and run `frames_to_highlights` on it.

    Reruns on the same directory are incremental: only new recordings are processed, as a separate backlog.
    """
    publish_recordings(recordings, output_dir / "frames", default_fps)
    spark = recordings.sparkSession
    runner = Run((output_dir / "checkpoints").path)
    return frames_to_highlights(
        spark,
        output_dir / "frames",
        scorer,
        output_dir,
        runner,
        "record",
        threshold,
        span,
    )
