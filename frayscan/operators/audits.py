"""Audit alerts against the archived footage that triggered them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frayscan.defaults import ALERT_THRESHOLD
from frayscan.functions.pictures import Decoder
from frayscan.functions.scores import meets_threshold
from frayscan.operators.archive import prune_to_clips
from frayscan.operators.frames import FRAME_ORDER, decode_usable_frames
from frayscan.operators.highlights import ClipSpan, join_footage
from frayscan.operators.scoring import Scorer
from frayscan.session import cached


def confirm_alerts(
    alerts: DataFrame,
    archive: DataFrame,
    scorer: Scorer,
    span: ClipSpan = ClipSpan(),
    threshold: float = ALERT_THRESHOLD,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Rescore each distinct camera and timestamp in `alerts` using the windows fully contained in its highlight.

    `verdict` is 'confirmed' if any window meets the threshold, 'unconfirmed' if none does, and 'no_footage' if there
    are no windows. Only footage near alerts is scored, so this can use a model too expensive for the live feed.
    """
    grouped_alerts = alerts.filter(F.col("camera_id").isNotNull()).groupBy(
        "camera_id", "ts_ms"
    )
    alert_stats = grouped_alerts.agg(
        F.count("*").alias("n_alerts"), F.max("confidence").alias("confidence")
    ).checkpoint()
    clips = alert_stats.select("camera_id", "ts_ms").withColumns(
        span.bounds(F.col("ts_ms"))
    )

    # Pre-aggregate windows with the same time bounds so that a stuck camera clock cannot blow up the join.
    windows = _score_windows_with_time_bounds(
        prune_to_clips(archive, clips), scorer, decoder
    )
    window_stats = windows.groupBy("camera_id", "first_frame_ms", "frame_ms").agg(
        F.count("*").alias("n_windows"), F.max("p_fight").alias("p_fight")
    )
    clip_windows = join_footage(clips, window_stats, span.length_ms).filter(
        F.col("first_frame_ms") >= F.col("start_ms")
    )
    clip_scores = clip_windows.groupBy("camera_id", "ts_ms").agg(
        F.sum("n_windows").alias("n_windows"), F.max("p_fight").alias("max_p_fight")
    )
    max_score = F.col("max_p_fight")
    verdict = (
        F.when(max_score.isNull(), "no_footage")
        .when(meets_threshold(max_score, threshold), "confirmed")
        .otherwise("unconfirmed")
    )
    return (
        alert_stats.join(clip_scores, ["camera_id", "ts_ms"], "left")
        .fillna(0, ["n_windows"])
        .withColumn("verdict", verdict)
    )


def count_stale_windows(
    archive: DataFrame,
    scorer: Scorer,
    stale_threshold_ms: int = ClipSpan.before_ms,
    threshold: float = ALERT_THRESHOLD,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Count windows and alerts per camera, including how many span more than `stale_threshold_ms`.

    Windows slide by frame count, so on a slow feed or after an outage they contain frames far apart in time. An
    alert on such a window may be caused by the discontinuity, and its highlight omits part of the model's input.
    """
    span_ms = F.col("frame_ms") - F.col("first_frame_ms")
    is_stale = span_ms > stale_threshold_ms
    is_alert = meets_threshold(F.col("p_fight"), threshold)
    return (
        _score_windows_with_time_bounds(archive, scorer, decoder)
        .groupBy("camera_id")
        .agg(
            F.count("*").alias("n_windows"),
            F.count_if(is_stale).alias("n_stale_windows"),
            F.count_if(is_alert).alias("n_alerts"),
            F.count_if(is_alert & is_stale).alias("n_stale_alerts"),
            F.max(span_ms).alias("max_span_ms"),
        )
    )


def _score_windows_with_time_bounds(
    records: DataFrame, scorer: Scorer, decoder: Decoder | None
) -> DataFrame:
    """Return each window's camera, `p_fight`, and first (`first_frame_ms`) and last (`frame_ms`) frame timestamps."""
    frames = decode_usable_frames(records, decoder).select(
        "camera_id",
        *FRAME_ORDER,
        F.col("ts_ms").alias("frame_ms"),
        *scorer.lighten(F.col("image")),
    )
    with cached(frames):
        windows = scorer.score_windows(frames, FRAME_ORDER, from_first=["frame_ms"])
    return windows.select("camera_id", "first_frame_ms", "frame_ms", scorer.p_fight)
