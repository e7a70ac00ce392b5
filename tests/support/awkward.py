"""Small edge-case tables. All rows are synthetic, including the corrupt bytes and malformed JSON."""

import json
import struct

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.rows import at

# Ten seconds before midnight UTC.
T0 = 1_741_651_190_000
NAN, INF = float("nan"), float("inf")
HOT_CAMERA = "hot"
CAMERAS = [HOT_CAMERA, "Hot", "hot ", "", "../up/ü ~*#", "門" * 40]


def make_image(rng, height=6, width=8, channels=3):
    header = f"P{5 if channels == 1 else 6}\n{width} {height}\n255\n".encode()
    return (
        header
        + rng.integers(0, 256, height * width * channels, dtype=np.uint8).tobytes()
    )


def make_video(images, count=None):
    frames = b"".join(struct.pack(">I", len(content)) + content for content in images)
    return b"RAWV" + struct.pack(">H", len(images) if count is None else count) + frames


def make_alert(camera_id=HOT_CAMERA, event_time=T0, label="Fight", confidence=0.9):
    return json.dumps(
        {
            "camera_id": camera_id,
            "event_time": event_time,
            "label": label,
            "confidence": confidence,
        }
    )


def write_tables(output_dir, like, empty=False):
    """Write all tables as Parquet, reusing the schemas, model weights and some video frames of the dataset `like`."""
    rng = np.random.default_rng(7)
    valid_videos = {
        path: frames
        for path, frames in like.videos.items()
        if len(frames) > 20 and all(frames)
    }
    fight_videos = [
        valid_videos[path] for path in sorted(valid_videos) if "/Fight/" in path
    ]
    sample_frames = [content for frames in fight_videos[:12] for content in frames]
    tables = {
        "frame_records": _make_frame_records(rng, sample_frames),
        "alert_records": _make_alert_records(rng),
        "stored_events": _make_stored_events(),
        "recordings": _make_recordings(rng, sample_frames),
        "video_files": _make_video_files(rng, sample_frames),
        "jpeg_files": _make_jpeg_files(like),
        "frame_features": _make_frame_features(rng),
        "feature_clips": _make_feature_clips(rng),
        "clip_scores": _make_clip_scores(rng),
    }
    for name, rows in tables.items():
        schema = like.table(name).schema
        shuffled = (
            []
            if empty
            else [
                dict(zip(schema.names, rows[index]))
                for index in rng.permutation(len(rows))
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(shuffled, schema), output_dir / f"{name}.parquet"
        )
    pq.write_table(like.table("model_weights"), output_dir / "model_weights.parquet")
    return output_dir


def _make_edge_case_images(rng):
    valid_image = make_image(rng)
    unreadable = [
        b"",
        b"\xff\xfe",
        valid_image[:-1],
        valid_image + b"\0",
        b"P5\n0 4\n255\n",
        b"P5 2 1 255 ab",
        b"P5\n2 1\n254\nab",
    ]
    readable = [
        make_image(rng, *shape)
        for shape in ((1, 1, 1), (1, 200), (150, 131), (64, 64, 1))
    ]
    return [
        *unreadable,
        b"P6\n999999999 999999999\n255\nab",
        *readable,
        b"P5\n2 2\n255\n\n\n\n\n",
    ]


def _make_frame_records(rng, sample_frames):
    messages = [(HOT_CAMERA, T0 + 100 * n, 0, sample_frames[n]) for n in range(150)]
    messages += [
        (HOT_CAMERA, T0 + 3_000, 0, sample_frames[150 + n % 40]) for n in range(600)
    ]  # Duplicate timestamps from a stuck clock.
    messages += [(HOT_CAMERA, T0 + 3_001, 999 - n, sample_frames[n]) for n in range(5)]
    messages += [
        (HOT_CAMERA, T0 + 60_000 + delta_ms, 0, sample_frames[0])
        for delta_ms in (0, 0, 0, -5_000, -5_001, -4_999, -7_200_000)
    ]
    for camera, count in zip(CAMERAS[1:], (15, 16, 20, 40, 1)):
        messages += [(camera, T0 + 200 * n, 0, sample_frames[n]) for n in range(count)]
    messages += [
        ("odd", T0 + 1_000 * n, 0, content)
        for n, content in enumerate([None, *_make_edge_case_images(rng)] * 4)
    ]
    messages += [(None, T0, 0, sample_frames[0]), (None, T0, 0, None)]
    messages += [("epoch", ms, 0, sample_frames[0]) for ms in (-1, 0, 3_999, 4_000)]

    def make_headers(n, ms):
        default_headers = [
            ("ts", b"%d" % (ms - 40 * (n % 7))),
            ("frame_id", b"id-%d" % (n % 300)),
        ]
        edge_cases = [
            None,
            [],
            [("TS", b"5"), ("frame_id", None)],
            [*default_headers, ("ts", b"12\n")],
            [("ts", b"9" * 18), None],
        ]
        edge_cases += [
            [("ts", b"1" * 19), ("frame_id", b"")],
            [("ts", b"\xff"), *default_headers],
            [*default_headers, ("ts", None)],
        ]
        return edge_cases[n // 11 % len(edge_cases)] if n % 11 == 0 else default_headers

    return [
        (
            None if camera is None else camera.encode(),
            content,
            make_headers(n, ms),
            at(ms, us),
            n % 3,
            10 * n,
        )
        for n, (camera, ms, us, content) in enumerate(messages)
    ] + [
        (
            b"lonely",
            sample_frames[0],
            [("ts", b"987654321987654321")],
            at(T0 + 9**9),
            5,
            0,
        )
    ]


def _make_alert_records(rng):
    event_times = [
        T0 + 0.75,
        str(T0),
        "2025-03-10T23:59:51Z",
        "2025-03-11T06:59:51.123456789+07:00",
    ]
    event_times += [
        "2025-03-10T20:29:51.5-03:30",
        "2025-03-11T22:59:51+23:00",
        "2025-02-30T00:00:00Z",
    ]
    event_times += [
        "2025-03-10 23:59:51Z",
        "2025-03-10T23:59:51",
        "2025-03-10T24:00:00Z",
        "1970-01-01T00:00:00+00:01",
    ]
    event_times += [
        "9999-12-31T23:59:59.999Z\n",
        -1,
        -0.5,
        1e12,
        T0 * 1000,
        "9" * 30,
        "-5",
        "",
        True,
        None,
        [T0],
    ]
    confidences = [0.6, 0.5999999, 0.625, 0.615, 1, 1234.5, -0.1, 0.29, 0.57, 0]
    confidences += ["0.7", ".8", "NaN", "nan", "0,8", "", " 0.9", True, None, [1]]
    payloads = [make_alert(event_time=time) for time in event_times] + [
        make_alert(confidence=value) for value in confidences
    ]
    payloads += [
        make_alert(label=label) for label in ("fight", "Fight ", "NonFight", None)
    ]
    payloads += [None, "", " ", "{}", "[1]", "null", "17", '"ping"', "{bad"]
    payloads += [
        f"[{make_alert()}]",
        make_alert() + "x",
        f"{make_alert()},{make_alert()}",
        make_alert().replace('"', "'"),
        f" \n{make_alert()}\n",
    ]
    payloads += [
        '{"Confidence": 1, "trace": {"confidence": 0.9}}',
        make_alert(event_time="", confidence=""),
    ]
    payloads += [
        make_alert(camera, T0 + 500) for camera in [*CAMERAS, None, "unknown", "odd"]
    ] + [make_alert("epoch", 500)]
    payloads += [make_alert(event_time=T0 + 3_000)] * 40
    payloads += [
        make_alert("chain", T0 + delta_ms)
        for delta_ms in (0, 4_000, 8_000, 12_000, 16_001, 20_001, 20_002)
    ]
    payloads += [
        make_alert("long", T0 + 3_900 * n, confidence=round(rng.uniform(0.6, 1), 1))
        for n in range(1_000)
    ]
    return [
        ("key", payload, at(T0 + 100 * (n // 2)), n % 2, n)
        for n, payload in enumerate(payloads)
    ]


def _make_stored_events():
    return [
        *[
            ("chain", at(T0 + delta_ms), confidence)
            for delta_ms, confidence in ((0, 0.9), (4_000, 0.8), (8_000, None))
        ],
        ("chain", at(T0 + 12_000, 1), 0.9),
        *[(HOT_CAMERA, at(T0 + 3_000), 0.9)] * 2,
        ("old", at(-1, 500), 0.1),
        *[
            ("old", at(ms), confidence)
            for ms, confidence in ((5, 0.7), (5, None), (5, 0.8), (6, None))
        ],
        *[(None, at(T0), 0.9), (HOT_CAMERA, None, 0.9)],
    ]


def _make_edge_case_videos(rng, sample_frames):
    valid_video = make_video(sample_frames[:20])
    return [
        *[
            b"",
            b"RAWV\0",
            b"JUNK" + valid_video[4:],
            make_video([]),
            make_video([], count=3),
            make_video(sample_frames[:1]),
            make_video(sample_frames[:15]),
        ],
        *[
            valid_video[:-1],
            valid_video + b"later",
            make_video(sample_frames[:20], count=300),
            make_video([b"bad", *sample_frames[:8]]),
        ],
        make_video([*sample_frames[:7], b"", b"bad", *sample_frames[7:31]]),
        make_video(
            [
                *sample_frames[:3],
                *_make_edge_case_images(rng)[::-1],
                *sample_frames[:12],
            ]
        ),
        make_video([*_make_edge_case_images(rng)[-5:], *sample_frames[:12]]),
        make_video(sample_frames[:2], count=4)
        + struct.pack(">I", len(sample_frames[0]) + 1)
        + sample_frames[0],
        make_video(sample_frames[:150]),
    ]


def _make_recordings(rng, sample_frames):
    frame_rates = [None, 0.0, -1.0, NAN, INF, 29.97, 12.5, 2_000.0, 1e-6]
    cameras = [HOT_CAMERA, HOT_CAMERA, None, "", "../up/ü ~*#"]
    rows = [
        (cameras[n % 5], at(T0 + 700 * (n % 3), 999), frame_rates[n % 7], content)
        for n, content in enumerate(_make_edge_case_videos(rng, sample_frames))
    ]
    rows += [
        (HOT_CAMERA, at(T0 - 100), fps, make_video(sample_frames[:130]))
        for fps in frame_rates[5:]
    ]
    return [(recording_id, *row) for recording_id, row in enumerate(rows, -2)]


def _make_video_files(rng, sample_frames):
    splits = ("train", "val")
    edge_cases = _make_edge_case_videos(rng, sample_frames)
    rows = [
        (f"{split}/Fight/odd {n}.avi", content)
        for n, content in enumerate(edge_cases)
        for split in splits
    ]
    rows += [
        (f"{split}/NonFight/{n}.avi", make_video([make_image(rng)] * 17))
        for n in range(6)
        for split in splits
    ]
    paths = [
        "top.avi",
        "train/loose.avi",
        "train//a.avi",
        "train/Deep/er/a.avi",
        "train/Fight/a.AVI",
    ]
    paths += [
        "train/Fight/avi",
        "train/Fight/.avi",
        "train/Fight/_50% ü+[1]:#.webm",
        "train/fight /a.mkv",
    ]
    paths += ["train/Ärger/a.mp4", "train/Notes/a.txt", "val/Unseen/a.flv"]
    paths += [
        "Train/Fight/a.avi",
        "test/Fight/a.avi",
        "val/Ärger/a.mp4",
        "train/Fight/a.avi\n",
    ]
    rows += [(path, make_video(sample_frames[:16])) for path in paths]
    return [(path, at(T0), content) for path, content in rows]


def _make_jpeg_files(like):
    jpegs = [row["content"] for row in like.rows("jpeg_files")[:60]]
    names = [
        "_first.jpg",
        ".hidden.jpg",
        "50% ü+[1]:#.jpg",
        *(f"still_{n}.jpg" for n in range(60)),
    ]
    contents = [*jpegs, b"", b"no picture", jpegs[0][:20]]
    return [
        (name, None if n == 9 else HOT_CAMERA, at(T0 + 100 * (n // 2)), content)
        for n, (name, content) in enumerate(zip(names, contents))
    ]


def _make_vector(rng, width=16):
    return rng.uniform(0, 4, width).tolist()


def _make_frame_features(rng):
    frames = [
        (
            HOT_CAMERA,
            at(T0 + 50 * n - int(rng.integers(0, 6_000)) * (n % 9 == 0), n % 1000),
        )
        for n in range(700)
    ]
    frames += [(HOT_CAMERA, at(T0 + 40_000))] * 600
    frames += [
        (HOT_CAMERA, at(T0 + 35_000)),
        (HOT_CAMERA, at(T0 + 35_000, -1)),
        (HOT_CAMERA, at(T0 - 10**8)),
    ]
    for camera, count in zip([*CAMERAS[1:], None], (15, 16, 20, 40, 1, 20)):
        frames += [(camera, at(T0 + 100 * n)) for n in range(count)]
    frames += [("epoch", at(100 * n - 2_000, 500)) for n in range(40)]
    invalid_vectors = [
        None,
        [],
        _make_vector(rng, 12),
        _make_vector(rng, 20),
        [None] * 16,
        [NAN] * 16,
        [-INF] * 16,
    ]
    rows = [
        (
            3 * n - 9,
            *frame,
            invalid_vectors[n // 97 % 7] if n % 97 == 50 else _make_vector(rng),
        )
        for n, frame in enumerate(frames)
    ]
    return rows + rows[::13] + rows[5:6] * 300


def _make_feature_clips(rng):
    def make_clip(steps=16, width=16):
        return [_make_vector(rng, width) for _ in range(steps)]

    edge_cases = [
        None,
        [],
        [None],
        [[]],
        [[]] * 16,
        make_clip(1),
        make_clip(15),
        make_clip(150),
        make_clip(width=3),
        make_clip(3, 4),
        make_clip(width=18),
    ]
    for invalid_vector in (
        None,
        _make_vector(rng, 12),
        [None] * 16,
        [NAN] * 16,
        [INF] * 16,
    ):
        edge_cases += [
            [invalid_vector, *make_clip(15)],
            [*make_clip(7), invalid_vector, invalid_vector, *make_clip(7)],
        ]
    rows = [(n % 2, seq) for n, seq in enumerate(edge_cases)] + [
        (label, make_clip()) for label in (None, -1, 2)
    ]
    rows += [
        (n % 2, (np.array(make_clip()) * (0.8 + 0.2 * (n % 2))).tolist())
        for n in range(100)
    ]
    return [(clip_id, *row) for clip_id, row in enumerate(rows, -5)]


def _make_clip_scores(rng):
    def make_epoch_scores(class_separation):
        labels = np.arange(40) % 2
        probabilities = np.clip(
            0.5 + class_separation * (labels - 0.5) + rng.normal(0, 0.2, 40), 0, 1
        ).round(1)
        return [(int(label), [1 - p, p]) for label, p in zip(labels, probabilities)]

    edge_cases = [
        (None, [0.2, 0.8]),
        (-1, [0.2, 0.8]),
        (2, [0.2, 0.8]),
        (1, None),
        (1, [1.0]),
        (1, [0.1, 0.2, 0.7]),
    ]
    edge_cases += [
        (0, [None, 1.0]),
        (0, [NAN, 0.5]),
        (1, [0.0, INF]),
        (1, [0.5, 0.5]),
        (1, [1.0, 0.0]),
        (0, [0.9, 0.7]),
    ]
    edge_cases += [(1, [-2.0, 3.0]), (0, [1.0, -0.0])]
    plateau_scores = make_epoch_scores(0.3)
    runs = {
        "odd": [edge_cases],
        "Odd": [[(0, [0.1, 0.9])]],
        "flat": [plateau_scores] * 12,
        "late bloomer": [
            make_epoch_scores(0.5),
            *(make_epoch_scores(0.0) for _ in range(10)),
            make_epoch_scores(2.0),
        ],
        "big": [[(int(rng.random() < p), [1 - p, p]) for p in rng.random(900)]],
    }
    rows = [
        (clip_id, run, 2 * epoch_idx + 1, *score)
        for run, epochs in runs.items()
        for epoch_idx, scores in enumerate(epochs)
        for clip_id, score in enumerate(scores)
    ]
    return rows + rows[::7]
