"""Archive jobs read only the images they need, and this pruning does not change their results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from frayscan.functions.pictures import python_decoder
from frayscan.functions.times import DAY_MS
from frayscan.jobs.backfill import backfill_predictions
from frayscan.operators.archive import prune_to_clips, get_latest_usable_frames
from frayscan.operators.frames import decode_usable_frames
from frayscan.operators.highlights import join_footage
from frayscan.plans.tables import TableCatalog
from frayscan.sources import schemas
from tests.support.expected import scored_windows
from tests.support.rows import assert_same_rows, at, select_fields, collect_rows

SAMPLE_IMAGE = b"P5\n1 1\n255\n\x07"
CLIPS_SCHEMA = "camera_id string, start_ms bigint, end_ms bigint"


def make_archive(spark, frames):
    """Build frame records from (camera, ms, image bytes) tuples, assigning offsets in input order."""
    rows = [
        (camera and camera.encode(), value, [], at(ms), 0, offset)
        for offset, (camera, ms, value) in enumerate(frames)
    ]
    return spark.createDataFrame(rows, schemas.FRAME_RECORDS_SCHEMA)


@pytest.mark.parametrize(
    ("n_days", "max_cells"), [(0, 1000), (2, 1000), (2, 1), (70, 1000), (70, 1)]
)
def test_pruning_keeps_all_matching_frames_for_any_clip_count(spark, n_days, max_cells):
    boundaries_ms = (-2_001, -2_000, -1, 0, 4_999, 5_000, 5_001, 60_000)
    frames = [
        (camera, day * DAY_MS + ms, SAMPLE_IMAGE)
        for camera in ("a", "A", None)
        for day in range(70)
        for ms in boundaries_ms
    ]
    clips = [
        ("a", day * DAY_MS - 2_000, day * DAY_MS + 5_001) for day in range(n_days)
    ] + [("A", 0, 0)]
    clips_df = spark.createDataFrame(clips, CLIPS_SCHEMA)
    pruned_df = decode_usable_frames(
        prune_to_clips(make_archive(spark, frames), clips_df, max_cells)
    )
    joined_df = join_footage(
        clips_df, pruned_df.withColumn("frame_ms", F.col("ts_ms")), 4_000
    )
    expected = [
        {"start_ms": start, "msg_offset": offset}
        for offset, (camera, ms, _) in enumerate(frames)
        for clip_camera, start, end in clips
        if camera == clip_camera and start <= ms < end
    ]
    assert_same_rows(joined_df.select("start_ms", "msg_offset"), expected)


def test_images_outside_clips_are_not_decoded(spark):
    def decode(image_bytes):
        assert image_bytes == b"wanted"

    # The image bytes are synthetic test data.
    frames = [
        ("a", 1_000, b"wanted"),
        ("b", 1_000, b"other"),
        ("a", 30_000, b"between"),
        ("a", 61_000, b"wanted"),
    ]
    clips_df = spark.createDataFrame(
        [("a", 0, 4_000), ("a", 60_000, 64_000)], CLIPS_SCHEMA
    )
    pruned_df = prune_to_clips(make_archive(spark, frames), clips_df)
    assert collect_rows(decode_usable_frames(pruned_df, python_decoder(decode))) == []
    assert_same_rows(
        pruned_df.select("msg_offset"), [{"msg_offset": 0}, {"msg_offset": 3}]
    )


def test_latest_usable_frames_skip_any_number_of_unreadable_frames(spark):
    images_by_camera = {
        "sound": [SAMPLE_IMAGE] * 50,
        "patchy": [SAMPLE_IMAGE, None] * 25,
        "broken": [SAMPLE_IMAGE] * 5 + [None] * 200 + [SAMPLE_IMAGE],
        "new": [SAMPLE_IMAGE],
        "dead": [None] * 50,
        None: [SAMPLE_IMAGE] * 5,
    }
    frames = [
        (camera, i // 2 * DAY_MS, value)
        for camera in images_by_camera
        for i, value in enumerate(images_by_camera[camera])
    ]
    expected = [
        {"msg_offset": offset}
        for camera in filter(None, images_by_camera)
        for offset in [
            i
            for i, (frame_camera, _, value) in enumerate(frames)
            if frame_camera == camera and value
        ][-3:]
    ]
    assert_same_rows(
        get_latest_usable_frames(make_archive(spark, frames), 3).select("msg_offset"),
        expected,
    )


def test_daily_backfill_keeps_windows_spanning_midnight(spark, awkward_tables, out):
    catalog = TableCatalog(spark, awkward_tables.dir)
    archive_df = catalog.read("frame_records")
    scorer = catalog.scorer("hog_linear")
    windows = scored_windows(awkward_tables)
    for day in (date(2025, 3, 11), date(2025, 3, 10)):
        predictions_df = backfill_predictions(
            archive_df,
            scorer,
            out / "predictions",
            out / "rejected",
            since=day,
            until=day,
        )
        expected = [
            select_fields(w, "msg_partition", "msg_offset")
            | {"confidence": max(w["p"], 1 - w["p"])}
            for w in windows
            if w["event_time"].date() >= day
        ]
        assert expected
        assert_same_rows(
            predictions_df.select("msg_partition", "msg_offset", "confidence"),
            expected,
            abs=1e-5,
        )
