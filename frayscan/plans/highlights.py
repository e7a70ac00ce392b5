"""Queries that find, list and export the footage around alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frayscan.functions.scores import meets_threshold
from frayscan.jobs import exports, system
from frayscan.operators.alerts import accepted
from frayscan.operators.archive import prune_to_clips
from frayscan.operators.frames import RECORD_ID, decode_usable_frames
from frayscan.operators.highlights import (
    ClipSpan,
    FootageIndex,
    build_cut_list,
    deduplicate_clips,
)
from frayscan.plans.alerts import merge_incidents
from frayscan.plans.tables import TableCatalog, make_available_now_run, create_workspace
from frayscan.streaming import highlights, matching


def store_highlights_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert consumer on the alert topic and write one highlight document per accepted message."""
    workspace = create_workspace(spark, "consumer")
    tables = TableCatalog(spark, data_dir)
    sinks = highlights.HighlightSinks(
        workspace / "documents", workspace / "clip_frames", workspace / "dead_letters"
    )
    messages = tables.alert_stream()
    archive = tables.source("frame_records")
    highlights.start_highlights(
        messages, archive, sinks, make_available_now_run(workspace)
    ).awaitTermination()
    return (
        (workspace / "documents")
        .read_written(spark, highlights.DOCUMENTS_SCHEMA)
        .withColumnRenamed("timestamp", "ts_ms")
    )


def recordings_to_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publisher, detector and alert consumer on the recordings. Returns one row per highlight document."""
    tables = TableCatalog(spark, data_dir)
    documents = system.recordings_to_highlights(
        tables.read("recordings", spread=True),
        tables.scorer("hog_linear"),
        create_workspace(spark, "system"),
    )
    ts_ms = F.col("timestamp").alias("ts_ms")
    return documents.select(
        "camera_id", ts_ms, "label", "confidence", "clip_path", "n_frames"
    )


def capture_time_highlights_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fights and extract highlights using capture time as the event time.

    Returns one row per alert, with the partition and offset of its last frame.
    """
    workspace = create_workspace(spark, "capture-time")
    tables = TableCatalog(spark, data_dir)
    frame_source = tables.replayed("frame_records")
    scorer = tables.scorer("hog_linear")
    documents = system.frames_to_highlights(
        spark,
        frame_source,
        scorer,
        workspace,
        make_available_now_run(workspace),
        time_source="capture",
    )
    clips = documents.select(
        "camera_id", F.col("timestamp").alias("ts_ms"), "clip_path", "n_frames"
    ).distinct()
    alerts = (
        (workspace / "outcomes")
        .read_written(spark, system.OUTCOMES_SCHEMA)
        .filter(meets_threshold(F.col("p_fight")))
    )
    return alerts.join(clips, ["camera_id", "ts_ms"]).select(
        "camera_id",
        "ts_ms",
        F.col("p_fight").alias("confidence"),
        "clip_path",
        "n_frames",
        *RECORD_ID,
    )


def highlight_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived frames from two seconds before to two seconds after each alert, numbered in time order."""
    tables = TableCatalog(spark, data_dir)
    alerts = (
        accepted(tables.alerts())
        .select(
            F.col("msg_partition").alias("alert_partition"),
            F.col("msg_offset").alias("alert_offset"),
            "camera_id",
            "ts_ms",
        )
        .checkpoint()
    )
    index = FootageIndex(
        decode_usable_frames(
            prune_to_clips(
                tables.read("frame_records"), deduplicate_clips(alerts, ClipSpan())
            )
        )
    )
    located_alerts = alerts.join(index.locate(alerts), ["camera_id", "ts_ms"])
    return index.frames_of(located_alerts).select(
        "alert_partition",
        "alert_offset",
        "pos",
        "camera_id",
        "frame_ms",
        "frame_partition",
        "frame_offset",
    )


def highlight_frames_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the alert stream with the frame stream. Returns one row per alert that has matching frames."""
    workspace = create_workspace(spark, "matches")
    tables = TableCatalog(spark, data_dir)
    streams = tables.alert_stream(), tables.stream("frame_records")
    matching.matching_job(
        *streams, workspace / "matches", make_available_now_run(workspace)
    ).run_to_end()
    return (workspace / "matches").read_written(spark, matching.MATCHES_SCHEMA)


def highlight_cut_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the recordings to cut for each alert, with the start offset of each cut."""
    tables = TableCatalog(spark, data_dir)
    cuts = build_cut_list(accepted(tables.alerts()), tables.read("recordings"))
    return cuts.withColumn("duration_s", F.col("duration_s").cast("int"))


def export_incident_footage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each incident's footage as one file, so frames shared by overlapping highlights are stored once."""
    records = TableCatalog(spark, data_dir).read("frame_records")
    output_dir = create_workspace(spark, "incident-footage").path
    return exports.export_incident_footage(
        merge_incidents(spark, data_dir), records, output_dir
    ).drop("path")


def export_highlight_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four seconds around each alert as a playable MP4 at its clip path. Returns one row per file."""
    tables = TableCatalog(spark, data_dir)
    output_dir = create_workspace(spark, "highlight-videos").path
    records = tables.read("frame_records", spread=True)
    files = exports.export_highlight_videos(
        accepted(tables.alerts()), records, output_dir
    )
    return files.withColumn("path", F.concat(F.lit(f"{output_dir}/"), "path"))
