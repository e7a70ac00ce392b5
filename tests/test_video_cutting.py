"""Tests for frame extraction from corrupt and very long videos."""

from pyspark.sql import functions as F

from frayscan.functions import videos as raw
from tests.support.awkward import make_video


def test_extracts_only_complete_frames_from_truncated_video(spark):
    # The frames and the corruption are synthetic test data.
    video = make_video([b"abc", b"", b"de"])
    frame_ends = {0: (13, b"abc"), 1: (17, b""), 2: (23, b"de")}
    files = [(size, video[:size]) for size in range(len(video) + 1)] + [
        (13, video[:13] + b"\xff" * 9)
    ]
    frame_indexes = [2, 0, 1, 1, 3, 600]
    frames_col = raw.extract_frames(F.col("content"), F.lit(frame_indexes))
    for size, frames in (
        spark.createDataFrame(files, "size int, content binary")
        .select("size", frames_col)
        .collect()
    ):
        assert frames == [
            frame_ends[n][1] if n in frame_ends and frame_ends[n][0] <= size else None
            for n in frame_indexes
        ]


def test_extracts_all_frames_up_to_max_frame_count(spark):
    frames = [b"%d" % n for n in range(65_535)]
    frame_counts = [0, 1, 255, 256, 257, 512, 65_535]
    videos_df = spark.createDataFrame(
        [(n, make_video(frames[:n])) for n in frame_counts], "n int, content binary"
    )
    extracted_df = videos_df.select(
        "n",
        raw.extract_frames(
            F.col("content"), raw.all_indexes(raw.frame_count(F.col("content")))
        ),
    )
    assert dict(extracted_df.collect()) == {n: frames[:n] for n in frame_counts}
