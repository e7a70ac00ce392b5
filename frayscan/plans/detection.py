"""Inference queries that apply a saved model to live and archived frames, feature vectors and whole videos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frayscan.defaults import FIGHT
from frayscan.functions import images
from frayscan.functions.scores import meets_threshold
from frayscan.jobs import backfill
from frayscan.operators import audits, frames, videos
from frayscan.operators.alerts import filter_fight_alerts
from frayscan.operators.clips import filter_valid_clips
from frayscan.operators.frames import RECORD_ID
from frayscan.operators.scoring import screen_videos
from frayscan.operators.windows import FEATURE_ORDER, deduplicate_features
from frayscan.plans.tables import TableCatalog, make_available_now_run, create_workspace
from frayscan.session import cached
from frayscan.sources import schemas
from frayscan.sources.endpoints import Files
from frayscan.streaming.detector import Detector, DetectorSinks

_SCORED_WINDOWS_SCHEMA = "camera_id string, ts_ms bigint, p_fight double, msg_partition int, msg_offset bigint"


def detect_fights_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming detector on the frame topic with the linear HOG model. Returns one row per alert."""
    return _windows_to_alerts(_run_detector(spark, data_dir, "hog_linear"))


def detect_fights_live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming detector on the frame topic, replayed in arrival order.

    Records more than five seconds behind the latest timestamp in their partition are dropped as late.
    """
    workspace = create_workspace(spark, "punctual-detector")
    tables = TableCatalog(spark, data_dir)
    detector = _build_detector(tables, "hog_linear", workspace)
    feed = detector.run.feed(
        spark,
        tables.replayed("frame_records"),
        schemas.FRAME_RECORDS_SCHEMA,
        spread=True,
    )
    detector.on_punctual_records(feed).run_to_end()
    return _windows_to_alerts(_read_scored_windows(spark, workspace))


def score_windows_attention_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming detector with the recurrent attention network. Returns every window, including non-alerts."""
    return _run_detector(spark, data_dir, "served").select(
        "camera_id",
        "event_time",
        "p_fight",
        meets_threshold(F.col("p_fight")).alias("is_alert"),
        *RECORD_ID,
    )


def backfill_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector over the full frame archive as a batch job and write one prediction per window."""
    workspace = create_workspace(spark, "backfill")
    tables = TableCatalog(spark, data_dir)
    archive = tables.read("frame_records", spread=True)
    return backfill.backfill_predictions(
        archive,
        tables.scorer("hog_linear"),
        workspace / "predictions",
        workspace / "rejected",
    )


def detect_by_capture_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts with frames ordered and timestamped by capture time instead of publish time."""
    tables = TableCatalog(spark, data_dir)
    scorer = tables.scorer("hog_linear")
    frames_df = frames.with_capture_time(
        frames.decode_usable_frames(tables.read("frame_records", spread=True))
    )
    order_cols = ("ts_ms", *RECORD_ID)
    with cached(
        frames_df.select(
            "camera_id",
            *order_cols,
            "time_source",
            scorer.project_image(F.col("image")),
        )
    ) as projected:
        alerts = scorer.score_windows(projected, order_cols).filter(
            meets_threshold(scorer.p_fight)
        )
    return alerts.select(
        "camera_id",
        "ts_ms",
        "time_source",
        _confidence_column(scorer.p_fight),
        *RECORD_ID,
    )


def detect_from_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stored feature vectors and return the camera, timestamp and confidence of each alert."""
    tables = TableCatalog(spark, data_dir)
    scorer = tables.scorer("edge_linear")
    features = deduplicate_features(tables.read("frame_features"))
    with cached(
        features.select(
            "camera_id", *FEATURE_ORDER, scorer.project_features(F.col("features"))
        )
    ) as projected:
        alerts = scorer.score_windows(projected, FEATURE_ORDER).filter(
            meets_threshold(scorer.p_fight)
        )
    ts_ms = F.unix_millis("ts").alias("ts_ms")
    return alerts.select(
        "camera_id", "seq_no", ts_ms, scorer.label, _confidence_column(scorer.p_fight)
    )


def score_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each uploaded recording independently and report whether and where it contains a fight."""
    tables = TableCatalog(spark, data_dir)
    return screen_videos(
        tables.read("recordings", spread=True),
        "recording_id",
        tables.scorer("hog_linear"),
    )


def score_feature_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class and confidence of each valid feature clip with the saved linear model."""
    tables = TableCatalog(spark, data_dir)
    scorer = tables.scorer("edge_linear")
    clips = filter_valid_clips(
        tables.read("feature_clips"), scorer.width, scorer.length
    )
    scored = clips.select("clip_id", scorer.score(F.col("seq")))
    return scored.select("clip_id", scorer.p_fight, scorer.label, scorer.confidence)


def score_videos_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify whole videos with the served network, using the HOG descriptors of 16 evenly spaced frames."""
    tables = TableCatalog(spark, data_dir)
    scorer = tables.scorer("served")
    clips = videos.build_strided_clips(
        tables.read("video_files", spread=True), scorer.length
    )
    scored = clips.select(
        "path", scorer.score(images.hog_descriptor(F.col("clip"), clip=True))
    )
    return scored.select("path", scorer.p_fight)


def score_videos_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify videos with the motion model, using the embeddings of their ten middle colour frames."""
    tables = TableCatalog(spark, data_dir)
    scorer = tables.scorer("motion")
    encoder = spark.sparkContext.broadcast(tables.tensors("patch"))
    files = tables.read("video_files", spread=True)
    clips = videos.build_complete_clips(
        files, videos.centre_sampler(scorer.length), scorer.length, repair=True
    )
    scored = clips.select(
        "path",
        "indexes",
        scorer.score(images.embedding(F.col("clip"), encoder, clip=True)),
    )
    return scored.select("path", F.col("indexes")[0].alias("start_idx"), scorer.p_fight)


def confirm_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the footage around each fight alert with the attention network.

    Returns one row per camera and timestamp.
    """
    tables = TableCatalog(spark, data_dir)
    archive = tables.read("frame_records", spread=True)
    return audits.confirm_alerts(
        filter_fight_alerts(tables.alerts()), archive, tables.scorer("served")
    )


def stale_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the detector windows and alerts per camera whose first frame precedes the highlight's time range."""
    tables = TableCatalog(spark, data_dir)
    return audits.count_stale_windows(
        tables.read("frame_records", spread=True), tables.scorer("hog_linear")
    )


def _run_detector(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    workspace = create_workspace(spark, "detector")
    tables = TableCatalog(spark, data_dir)
    _build_detector(tables, model_name, workspace).on_records(
        tables.feed("frame_records", spread=True)
    ).run_to_end()
    return _read_scored_windows(spark, workspace)


def _build_detector(
    tables: TableCatalog, model_name: str, workspace: Files
) -> Detector:
    sinks = DetectorSinks(
        workspace / "alerts",
        workspace / "events",
        workspace / "windows",
        workspace / "rejected",
    )
    return Detector(tables.scorer(model_name), sinks, make_available_now_run(workspace))


def _read_scored_windows(spark: SparkSession, workspace: Files) -> DataFrame:
    return (
        (workspace / "windows")
        .read_written(spark, _SCORED_WINDOWS_SCHEMA)
        .withColumn("event_time", F.timestamp_millis("ts_ms"))
    )


def _windows_to_alerts(windows: DataFrame) -> DataFrame:
    alerts = windows.filter(meets_threshold(F.col("p_fight")))
    label = F.lit(FIGHT).alias("label")
    return alerts.select(
        "camera_id",
        "event_time",
        label,
        _confidence_column(F.col("p_fight")),
        *RECORD_ID,
    )


def _confidence_column(p_fight: Column) -> Column:
    return p_fight.cast("float").alias("confidence")
