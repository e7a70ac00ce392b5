"""Prune the frame archive to the records that a job needs, before any image is decoded or sorted."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frayscan.functions.pictures import Decoder
from frayscan.functions.times import floor_to, utc_date
from frayscan.operators.frames import (
    FRAME_ORDER,
    RECORD_ID,
    parse_frames,
    decode_usable_frames,
)
from frayscan.operators.joins import broadcast_if_small
from frayscan.operators.ordering import get_last_n_per_key

TIME_BUCKET_MS = 5_000

# Each bucket is two longs, so this caps the broadcast at 16 MB of raw values.
_MAX_BROADCAST_BUCKETS = 1_000_000
_MAX_FILTERED_DAYS = 64


def prune_to_clips(
    archive: DataFrame, clips: DataFrame, max_buckets: int = _MAX_BROADCAST_BUCKETS
) -> DataFrame:
    """Return the `archive` records that may fall between `start_ms` and `end_ms` of a clip from the same camera.

    A predicate on each day's range of clip times is pushed down to the scan to prune partitions and row groups. A
    broadcast semi-join on (camera, five-second bucket) then drops other cameras without shuffling image data. Either
    step is skipped if the clips exceed its limit. That only affects performance, because the downstream join with
    the clips determines the final result.
    """
    start, end = F.col("start_ms"), F.col("end_ms")
    bucket_starts = F.sequence(
        floor_to(start, TIME_BUCKET_MS),
        floor_to(end - 1, TIME_BUCKET_MS),
        F.lit(TIME_BUCKET_MS),
    )
    camera_hash = F.xxhash64("camera_id")
    buckets = (
        clips.filter(start < end)
        .select(
            camera_hash.alias("camera_hash"), F.explode(bucket_starts).alias("cell_ms")
        )
        .distinct()
    )

    by_day = buckets.groupBy(utc_date(F.col("cell_ms"))).agg(
        F.min("cell_ms").alias("start_ms"),
        (F.max("cell_ms") + TIME_BUCKET_MS).alias("end_ms"),
        F.count("*").alias("n_cells"),
    )
    daily_ranges = by_day.take(_MAX_FILTERED_DAYS + 1)
    if len(daily_ranges) <= _MAX_FILTERED_DAYS:
        predicates = (
            _time_range_predicate(archive, day.start_ms, day.end_ms)
            for day in daily_ranges
        )
        archive = archive.filter(reduce(operator.or_, predicates, F.lit(False)))
        n_buckets = sum(day.n_cells for day in daily_ranges)
    else:
        n_buckets = buckets.count()
    if n_buckets > max_buckets:
        return archive
    join_condition = (camera_hash == F.col("camera_hash")) & (
        floor_to(F.col("ts_ms"), TIME_BUCKET_MS) == F.col("cell_ms")
    )
    return (
        parse_frames(archive)
        .join(F.broadcast(buckets), join_condition, "left_semi")
        .select(archive.columns)
    )


def prune_to_records(archive: DataFrame, records: DataFrame) -> DataFrame:
    """Apply `prune_to_clips` to individual records, given their `camera_id` and `ts_ms`."""
    return prune_to_clips(
        archive,
        records.withColumns({"start_ms": F.col("ts_ms"), "end_ms": F.col("ts_ms") + 1}),
    )


def between(archive: DataFrame, start_ms: int | None, end_ms: int | None) -> DataFrame:
    """Return the records with a message timestamp in [`start_ms`, `end_ms`); None leaves that side unbounded."""
    return archive.filter(_time_range_predicate(archive, start_ms, end_ms))


def get_latest_usable_frames(
    archive: DataFrame, n_frames: int, decoder: Decoder | None = None
) -> DataFrame:
    """Return the camera, timestamp and position of the latest `n_frames` usable frames for each camera.

    These are almost always among a camera's most recent records, which can be found without reading image data. The
    full archive scan is only a fallback for cameras where too many of those records are unreadable.
    """
    columns = ["camera_id", *FRAME_ORDER, "ts_ms"]
    lookback = 2 * n_frames
    frames = parse_frames(archive).filter(F.col("camera_id").isNotNull())
    recent = get_last_n_per_key(
        frames.select(columns), ["camera_id"], FRAME_ORDER, lookback
    ).checkpoint()
    decoded = decode_usable_frames(prune_to_records(archive, recent), decoder).select(
        *RECORD_ID, "readable"
    )
    candidates = recent.join(decoded, list(RECORD_ID), "left").checkpoint()

    needs_scan = (F.count("*") == lookback) & (F.count("readable") < n_frames)
    fallback_cameras = (
        candidates.groupBy("camera_id")
        .agg(needs_scan.alias("is_short"))
        .filter("is_short")
        .select("camera_id")
    )
    usable = candidates.filter("readable").select(columns)
    if not fallback_cameras.isEmpty():
        fallback_frames = frames.join(
            broadcast_if_small(fallback_cameras), "camera_id", "left_semi"
        )
        usable = usable.join(fallback_cameras, "camera_id", "left_anti").union(
            decode_usable_frames(fallback_frames, decoder).select(columns)
        )
    return get_last_n_per_key(usable, ["camera_id"], FRAME_ORDER, n_frames).checkpoint()


def _time_range_predicate(
    archive: DataFrame, start_ms: int | None, end_ms: int | None
) -> Column:
    """Build a time filter on stored columns only, so it is pushed down to the scan and prunes any date partitions."""
    msg_timestamp = F.col("msg_timestamp")
    frame_date = F.col("frame_date")
    time_filter = date_filter = F.lit(True)
    if start_ms is not None:
        time_filter &= msg_timestamp >= F.timestamp_millis(F.lit(start_ms))
        date_filter &= frame_date >= utc_date(F.lit(start_ms))
    if end_ms is not None:
        time_filter &= msg_timestamp < F.timestamp_millis(F.lit(end_ms))
        date_filter &= frame_date <= utc_date(F.lit(end_ms - 1))
    return time_filter & date_filter if "frame_date" in archive.columns else time_filter
