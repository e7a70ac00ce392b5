"""Check the inference queries against reference implementations of the saved models."""

import math
from collections import defaultdict
from urllib.parse import quote_plus

import numpy as np
import pytest

from frayscan.functions.times import MAX_EPOCH_MS
from frayscan.plans import alerts_sql, detection, evaluation, frames_sql, highlights
from tests.support import plain
from tests.support.expected import (
    capture_timing,
    labelled_videos,
    published_frames,
    scored_windows,
    strided_descriptors,
)
from tests.support.rows import assert_same_rows, epoch_ms, select_fields

WINDOW_COLUMNS = ("camera_id", "event_time", "msg_partition", "msg_offset")
TOLERANCE = 1e-5


@pytest.mark.parametrize("splits_cameras", [False, True])
def test_streaming_detector(spark, data, monkeypatch, splits_cameras):
    if splits_cameras:
        monkeypatch.setattr("frayscan.operators.windows._LARGEST_WHOLE_BLOCK", 0)
    alerts = [window for window in scored_windows(data) if window["p"] >= 0.6]
    expected = [
        select_fields(alert, *WINDOW_COLUMNS)
        | {"label": "Fight", "confidence": alert["p"]}
        for alert in alerts
    ]
    assert_same_rows(
        detection.detect_fights_stream(spark, data.dir), expected, abs=TOLERANCE
    )


def test_live_detector_drops_late_records_per_partition(spark, data):
    late_keys = {
        (row["msg_partition"], row["msg_offset"])
        for row in data.sql(frames_sql.LATE_FRAMES)
    }
    alerts = [
        window
        for window in scored_windows(data, without=late_keys)
        if window["p"] >= 0.6
    ]
    expected = [
        select_fields(alert, *WINDOW_COLUMNS)
        | {"label": "Fight", "confidence": alert["p"]}
        for alert in alerts
    ]
    assert_same_rows(
        detection.detect_fights_live_stream(spark, data.dir), expected, abs=TOLERANCE
    )


def test_highlights_by_capture_time(spark, data):
    model = data.model("hog_linear")
    frame_times_by_camera = defaultdict(list)
    expected = []
    for record in data.records:
        frame_times_by_camera[record["msg_key"]] += [
            capture_timing(record)["ts_ms"]
        ] * (record["image"] is not None)
    for last_record, clip in data.camera_windows(
        lambda record: capture_timing(record)["ts_ms"]
    ):
        camera, ts_ms = (
            last_record["msg_key"].decode(),
            capture_timing(last_record)["ts_ms"],
        )
        if (p := plain.linear_p(clip, model)) >= 0.6 and ts_ms <= MAX_EPOCH_MS:
            n_frames = sum(
                0 <= frame_ms - max(ts_ms - 2000, 0) < 4000
                for frame_ms in frame_times_by_camera[last_record["msg_key"]]
            )
            clip_path = (
                f"highlights/{quote_plus(camera, safe='*')}_{ts_ms}.mp4".replace(
                    "~", "%7E"
                )
            )
            document = {
                "camera_id": camera,
                "ts_ms": ts_ms,
                "confidence": p,
                "clip_path": clip_path,
                "n_frames": n_frames,
            }
            expected.append(
                document | select_fields(last_record, "msg_partition", "msg_offset")
            )
    assert_same_rows(
        highlights.capture_time_highlights_stream(spark, data.dir),
        expected,
        abs=TOLERANCE,
    )


def test_streaming_detector_with_attention_network(spark, data):
    windows = scored_windows(data, "served", plain.served_p)
    expected = [
        select_fields(w, *WINDOW_COLUMNS)
        | {"p_fight": w["p"], "is_alert": bool(w["p"] >= 0.6)}
        for w in windows
    ]
    assert_same_rows(
        detection.score_windows_attention_stream(spark, data.dir),
        expected,
        abs=TOLERANCE,
    )


def test_backfill(spark, data):
    expected = [
        select_fields(w, *WINDOW_COLUMNS)
        | {
            "event_date": w["event_time"].date(),
            "label": "Fight" if w["p"] > 0.5 else "NonFight",
        }
        | {"confidence": max(w["p"], 1 - w["p"])}
        for w in scored_windows(data)
    ]
    assert_same_rows(
        detection.backfill_predictions(spark, data.dir), expected, abs=TOLERANCE
    )


def test_detection_by_capture_time(spark, data):
    model = data.model("hog_linear")
    expected = [
        {
            "camera_id": last_record["msg_key"].decode(),
            "confidence": p,
            **capture_timing(last_record),
        }
        | select_fields(last_record, "msg_partition", "msg_offset")
        for last_record, clip in data.camera_windows(
            lambda record: capture_timing(record)["ts_ms"]
        )
        if (p := plain.linear_p(clip, model)) >= 0.6
    ]
    assert_same_rows(
        detection.detect_by_capture_time(spark, data.dir), expected, abs=TOLERANCE
    )


def test_alerts_are_confirmed_by_windows_within_their_highlight(spark, data):
    windows = scored_windows(data, "served", plain.served_p)
    expected = []
    for alert in data.sql(f"""
        WITH {alerts_sql.ALERTS_CTE}
        SELECT camera_id, ts_ms, count(*) AS n_alerts, max(confidence) AS confidence
        FROM fights WHERE camera_id IS NOT NULL GROUP BY ALL
    """):
        start_ms = max(0, alert["ts_ms"] - 2000)
        camera_windows = [w for w in windows if w["camera_id"] == alert["camera_id"]]
        probabilities = [
            w["p"]
            for w in camera_windows
            if start_ms <= w["first_ms"] and epoch_ms(w["event_time"]) < start_ms + 4000
        ]
        max_p = max(probabilities, default=None)
        verdict = (
            "no_footage"
            if max_p is None
            else "confirmed" if max_p >= 0.6 else "unconfirmed"
        )
        expected.append(
            alert
            | {
                "n_windows": len(probabilities),
                "max_p_fight": max_p,
                "verdict": verdict,
            }
        )
    assert_same_rows(detection.confirm_alerts(spark, data.dir), expected, abs=TOLERANCE)


def test_stale_windows(spark, data):
    windows_by_camera = defaultdict(list)
    for w in scored_windows(data):
        windows_by_camera[w["camera_id"]].append(
            (epoch_ms(w["event_time"]) - w["first_ms"], bool(w["p"] >= 0.6))
        )
    expected = [
        {
            "camera_id": camera,
            "n_windows": len(windows),
            "n_stale_windows": sum(span > 2000 for span, _ in windows),
            "n_alerts": sum(is_alert for _, is_alert in windows),
            "n_stale_alerts": sum(
                span > 2000 and is_alert for span, is_alert in windows
            ),
            "max_span_ms": max(span for span, _ in windows),
        }
        for camera, windows in windows_by_camera.items()
    ]
    assert_same_rows(detection.stale_windows(spark, data.dir), expected)


def expected_screening_result(frames, model):
    readable_indices = [index for index, image in enumerate(frames) if image]
    probabilities = {
        window[-1]: plain.linear_p(
            plain.descriptor_clip(frames[index] for index in window), model
        )
        for window in plain.windows(readable_indices)
    }
    alert_indices = [index for index, p in probabilities.items() if p >= 0.6]
    counts = {
        "n_readable": len(readable_indices),
        "n_windows": len(probabilities),
        "n_alerts": len(alert_indices),
    }
    return counts | {
        "first_alert_idx": min(alert_indices, default=None),
        "max_p_fight": max(probabilities.values(), default=None),
    }


def test_score_recordings(spark, data):
    model = data.model("hog_linear")
    expected = [
        select_fields(recording, "recording_id")
        | expected_screening_result(plain.decode_video(recording["content"]), model)
        for recording in data.rows("recordings")
    ]
    assert_same_rows(
        detection.score_recordings(spark, data.dir), expected, abs=TOLERANCE
    )


def test_alert_rates_on_labelled_videos(spark, data):
    model = data.model("hog_linear")
    results_by_group = defaultdict(list)
    expected = []
    for _, split, class_name, frames in labelled_videos(data):
        results_by_group[split, class_name].append(
            expected_screening_result(frames, model)
        )
    for (split, class_name), videos in results_by_group.items():
        n_scored = sum(video["n_windows"] > 0 for video in videos)
        first_alert_indices = [
            video["first_alert_idx"] for video in videos if video["n_alerts"]
        ]
        expected.append(
            {
                "split": split,
                "class_name": class_name,
                "n_videos": len(videos),
                "n_scored": n_scored,
            }
            | {
                "n_alerting": len(first_alert_indices),
                "alert_share": (
                    len(first_alert_indices) / n_scored if n_scored else None
                ),
            }
            | {
                "mean_first_alert_idx": (
                    np.mean(first_alert_indices) if first_alert_indices else None
                )
            }
        )
    assert_same_rows(evaluation.evaluate_live_detection(spark, data.dir), expected)


def test_attention_network_on_videos(spark, data):
    model = data.model("served")
    expected = [
        {"path": path, "p_fight": plain.served_p(clip, model)}
        for path, frames in data.videos.items()
        if (clip := strided_descriptors(frames)) is not None
    ]
    assert_same_rows(
        detection.score_videos_attention(spark, data.dir), expected, abs=TOLERANCE
    )


def test_motion_network_on_videos(spark, data):
    patch_params = data.model("patch")
    model = data.model("motion")
    expected = []
    for path, frames in data.videos.items():
        start, clip = max(0, len(frames) - 10) // 2, []
        if frames and frames[start]:
            for step in range(10):
                clip.append(frames[min(start + step, len(frames) - 1)] or clip[-1])
            embeddings = [
                plain.embedding(plain.decode_image(image_bytes), patch_params)
                for image_bytes in clip
            ]
            expected.append(
                {
                    "path": path,
                    "start_idx": start,
                    "p_fight": plain.motion_probability(embeddings, model),
                }
            )
    assert_same_rows(
        detection.score_videos_motion(spark, data.dir), expected, abs=TOLERANCE
    )


def test_evaluate_saved_models(spark, data):
    clips = [
        (class_name == "Fight", clip)
        for _, _, class_name, frames in labelled_videos(data, ["val"])
        if class_name in ("Fight", "NonFight")
        and (clip := strided_descriptors(frames)) is not None
    ]
    expected = []
    for model_name, predict in (
        ("hog_linear", plain.linear_p),
        ("served", plain.served_p),
    ):
        model = data.model(model_name)
        predictions = [(is_fight, predict(clip, model)) for is_fight, clip in clips]
        confusion_counts = np.bincount(
            [2 * is_fight + (p > 0.5) for is_fight, p in predictions], minlength=4
        ).tolist()
        losses = [
            -math.log(max(p if is_fight else 1 - p, 1e-7))
            for is_fight, p in predictions
        ]
        expected.append(
            {"model_name": model_name, "n_clips": len(clips)}
            | dict(
                zip(
                    ("true_neg", "false_pos", "false_neg", "true_pos"), confusion_counts
                )
            )
            | {
                "accuracy": (
                    (confusion_counts[0] + confusion_counts[3]) / len(clips)
                    if clips
                    else None
                )
            }
            | {"log_loss": np.mean(losses) if clips else None}
        )
    assert_same_rows(
        evaluation.evaluate_saved_models(spark, data.dir), expected, abs=TOLERANCE
    )


def test_recordings_to_highlights_end_to_end(spark, data):
    model = data.model("hog_linear")
    frames_by_camera = defaultdict(list)
    expected = []
    for frame in published_frames(data):
        frames_by_camera[frame["camera_id"]].append(frame)
    for camera, frames in frames_by_camera.items():
        escaped_camera = quote_plus(camera, safe="*").replace("~", "%7E")
        for window in plain.windows(frames):
            p, ts_ms = (
                plain.linear_p(
                    plain.descriptor_clip(f["picture"] for f in window), model
                ),
                window[-1]["ts_ms"],
            )
            if p >= 0.6:
                n_frames = sum(
                    0 <= frame["ts_ms"] - max(0, ts_ms - 2000) < 4000
                    for frame in frames
                )
                clip = {
                    "clip_path": f"highlights/{escaped_camera}_{ts_ms}.mp4",
                    "n_frames": n_frames,
                }
                expected.append(
                    {
                        "camera_id": camera,
                        "ts_ms": ts_ms,
                        "label": "Fight",
                        "confidence": p,
                        **clip,
                    }
                )
    assert_same_rows(
        highlights.recordings_to_highlights(spark, data.dir), expected, abs=TOLERANCE
    )
