"""Frame archive maintenance: small-file compaction and expiry of old footage that no clip references."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frayscan.functions.pictures import Decoder
from frayscan.operators.archive import prune_to_clips, between
from frayscan.operators.frames import RECORD_ID, decode_usable_frames
from frayscan.operators.highlights import ClipSpan, deduplicate_clips, join_footage
from frayscan.operators.joins import broadcast_if_small
from frayscan.operators.sizes import estimate_num_partitions
from frayscan.session import cached
from frayscan.sources import schemas, storage
from frayscan.sources.archives import Archive

TARGET_FILE_BYTES = 128 << 20


def compact_archive(
    spark: SparkSession,
    archive: Archive,
    target_bytes: int = TARGET_FILE_BYTES,
    sweep: bool = True,
) -> None:
    """Compact each date partition's small files into time-sorted files of about `target_bytes`.

    Leading segments whose files average at least half that size are skipped, so frequent compaction is cheap.
    If `sweep` is false, the replaced files remain until `Archive.sweep` is called.
    """
    for segments in archive.days(spark).values():
        sizes_by_segment = [
            [
                size
                for size in storage.iter_file_sizes(spark, archive.folder_of(s))
                if size
            ]
            for s in segments
        ]
        first_small = next(
            (
                i
                for i, sizes in enumerate(sizes_by_segment)
                if 2 * sum(sizes) < target_bytes * len(sizes)
            ),
            len(sizes_by_segment),
        )
        input_sizes = [
            size for sizes in sizes_by_segment[first_small:] for size in sizes
        ]
        if (n_files := ceil(sum(input_sizes) / target_bytes)) < len(input_sizes):
            records = archive.read_segments(spark, segments[first_small:])
            archive.replace(
                segments[first_small:],
                _sort_into_files(records, archive.order, n_files),
            )
    if sweep:
        archive.sweep(spark)


def expire_archive(
    archive: Archive,
    alerts: DataFrame,
    cutoff_ms: int,
    span: ClipSpan = ClipSpan(),
    decoder: Decoder | None = None,
) -> None:
    """Delete records sent before `cutoff_ms` unless they belong to a clip of the accepted `alerts`.

    Only date partitions with records to delete are rewritten, one at a time.
    """
    spark = alerts.sparkSession
    if not (segments_by_date := archive.days(spark)):
        return
    expired = between(
        archive.read(spark, schemas.FRAME_RECORDS_SCHEMA), None, cutoff_ms
    )
    clips = (
        deduplicate_clips(alerts, span)
        .filter(F.col("start_ms") < cutoff_ms)
        .checkpoint()
    )
    referenced = _get_records_in_clips(
        prune_to_clips(expired, clips), clips, span, decoder
    )
    frame_date = F.col("frame_date").cast("string")
    expired_counts, referenced_counts = (
        dict(df.groupBy(frame_date).count().collect()) for df in (expired, referenced)
    )  # One row per date.

    for date in sorted(
        date
        for date in expired_counts
        if expired_counts[date] > referenced_counts.get(date, 0)
    ):
        records = archive.read_segments(spark, segments_by_date[date])
        referenced_ids = broadcast_if_small(
            referenced.filter(frame_date == date).select(*RECORD_ID)
        )
        retained = between(records, cutoff_ms, None).unionByName(
            records.join(referenced_ids, list(RECORD_ID), "left_semi")
        )
        archive.replace(segments_by_date[date], retained.hint("rebalance"))
        archive.sweep(spark)


def _sort_into_files(
    records: DataFrame, sort_columns: Sequence[str], n_files: int
) -> DataFrame:
    """Sort `records` into `n_files` range partitions.

    If a file's uncompressed data is too large for one task to sort, smaller runs are sorted in parallel and coalesced.
    """
    n_runs = n_files * ceil(estimate_num_partitions(records) / n_files)
    sorted_runs = records.repartitionByRange(
        n_runs, *sort_columns
    ).sortWithinPartitions(*sort_columns)
    return (
        sorted_runs if n_runs == n_files else sorted_runs.checkpoint().coalesce(n_files)
    )


def _get_records_in_clips(
    records: DataFrame, clips: DataFrame, span: ClipSpan, decoder: Decoder | None
) -> DataFrame:
    join_keys = ["camera_id", "frame_ms"]
    decoded = decode_usable_frames(records, decoder).withColumnRenamed(
        "ts_ms", "frame_ms"
    )
    with cached(decoded.select("frame_date", *RECORD_ID, *join_keys)) as frames:
        matched_keys = (
            join_footage(clips, frames.select(join_keys).distinct(), span.length_ms)
            .select(join_keys)
            .distinct()
        )
        return (
            frames.join(matched_keys, join_keys, "left_semi")
            .select("frame_date", *RECORD_ID)
            .checkpoint()
        )
