"""Expected results shared across test modules."""

import math

from tests.support import plain
from tests.support.rows import at, epoch_ms, select_fields


def published_frames(dataset):
    """Return the readable frames of all recordings, sorted by camera and timestamp."""
    frames = []
    for recording in dataset.rows("recordings"):
        fps = recording["fps"]
        effective_fps = fps if fps is not None and 0 < fps < math.inf else 10
        frames += [
            {
                "camera_id": recording["camera_id"]
                or f"rec-{recording['recording_id']}",
                "ts_ms": epoch_ms(recording["started_at"])
                + math.floor(index * 1000 / effective_fps),
                "recording_id": recording["recording_id"],
                "frame_idx": index,
                "picture": picture,
            }
            for index, picture in enumerate(plain.decode_video(recording["content"]))
            if picture
        ]
    return sorted(frames, key=lambda frame: tuple(frame.values()))


def scored_windows(
    dataset, model_name="hog_linear", score_fn=plain.linear_p, without=()
):
    """Return the camera, timestamps, partition, offset and probability `p` for each window of frame records."""
    tensors = dataset.model(model_name)
    return [
        {
            "camera_id": last_record["msg_key"].decode(),
            "event_time": at(epoch_ms(last_record["msg_timestamp"])),
            "first_ms": epoch_ms(last_record["first_time"]),
            **select_fields(last_record, "msg_partition", "msg_offset"),
            "p": score_fn(clip, tensors),
        }
        for last_record, clip in dataset.camera_windows(without=without)
    ]


def capture_timing(record):
    ts_values = [
        header["value"]
        for header in record["msg_headers"] or []
        if header and header["key"] == "ts"
    ]
    if (
        ts_values
        and ts_values[-1]
        and ts_values[-1].isdigit()
        and len(ts_values[-1]) <= 18
    ):
        return {"ts_ms": int(ts_values[-1]), "time_source": "header"}
    return {"ts_ms": epoch_ms(record["msg_timestamp"]), "time_source": "record"}


def is_sound(vector):
    return (
        vector is not None
        and len(vector) == 16
        and all(x is not None and math.isfinite(x) for x in vector)
    )


def valid_clips(dataset):
    return [
        clip
        for clip in dataset.rows("feature_clips")
        if clip["seq"] and all(map(is_sound, clip["seq"]))
    ]


def labelled_clips(dataset):
    return [
        clip
        for clip in valid_clips(dataset)
        if len(clip["seq"]) == 16 and clip["label_idx"] in (0, 1)
    ]


def labelled_videos(
    dataset,
    splits=("train", "val"),
    extensions=(".mp4", ".avi", ".mkv", ".flv", ".webm"),
):
    """Return (path, split, class name, frames) for each video directly under a class directory."""
    return [
        (path, *parts[:2], frames)
        for path, frames in dataset.videos.items()
        if len(parts := path.split("/")) == 3
        and all(parts)
        and parts[0] in splits
        and path.endswith(extensions)
    ]


def descriptor_videos(dataset):
    """Return (path, label, frames) for each video used to train the descriptor models."""
    return [
        (path, ["NonFight", "Fight"].index(class_name), frames)
        for path, _, class_name, frames in labelled_videos(dataset, ["train"], ".avi")
        if class_name in ("NonFight", "Fight")
    ]


def strided_descriptors(frames):
    """Return a video's descriptor clip, or None if fewer than 16 frames can be sampled."""
    indices = plain.strided_indices(frames)
    return (
        plain.descriptor_clip(frames[index] for index in indices)
        if len(indices) == 16
        else None
    )
