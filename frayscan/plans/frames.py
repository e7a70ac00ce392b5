"""Queries on the frame topic: publishing, archiving and per-frame transformations."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frayscan.functions import images
from frayscan.functions.times import midnight_ms
from frayscan.functions.vectors import checksums
from frayscan.jobs import publisher, upkeep
from frayscan.jobs.frames import store_per_frame
from frayscan.kernels import hog
from frayscan.operators import frames
from frayscan.operators.alerts import accepted
from frayscan.operators.frames import RECORD_ID
from frayscan.plans.tables import TableCatalog, make_available_now_run, create_workspace
from frayscan.sources import schemas
from frayscan.sources.archives import Archive
from frayscan.streaming import frames as frame_streams

RETENTION_START_DATE = date(2025, 3, 12)

_RECORD_ID_SCHEMA = "msg_partition int, msg_offset bigint"
_ARCHIVED_FRAME_SCHEMA = (
    f"{_RECORD_ID_SCHEMA}, camera_id string, ts_ms bigint, frame_date date"
)


def publish_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each readable frame of the recordings as a keyed, timestamped message. Returns one row per message."""
    topic = create_workspace(spark, "frame-topic")
    publisher.publish_recordings(
        TableCatalog(spark, data_dir).read("recordings", spread=True), topic
    )
    messages = frames.parse_frames(
        topic.read_written(spark, schemas.FRAME_RECORDS_SCHEMA)
    )
    return messages.select(
        F.substring_index("frame_id", ":", 1).cast("bigint").alias("recording_id"),
        F.substring_index("frame_id", ":", -1).cast("int").alias("frame_idx"),
        "camera_id",
        "ts_ms",
        frames.get_header("ts").cast("string").alias("ts_header"),
        "frame_id",
        F.md5("msg_value").alias("value_md5"),
    )


def archive_frames_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the frame stream to a date-partitioned archive for highlights and rescoring.

    Returns one row per archived record.
    """
    archive = _write_archive(TableCatalog(spark, data_dir).stream("frame_records"))
    records = archive.read_written(
        spark,
        f"{_ARCHIVED_FRAME_SCHEMA}, capture_ms bigint, frame_id string, msg_value binary",
    )
    return records.withColumn("n_bytes", F.length("msg_value").cast("bigint")).drop(
        "msg_value"
    )


def compact_frame_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the frame stream in micro-batches, then compact the small files.

    Returns per-date totals and the file counts before and after compaction.
    """
    archive = _write_archive(
        TableCatalog(spark, data_dir)
        .replayed("frame_records")
        .read_stream(spark, schemas.FRAME_RECORDS_SCHEMA)
    )

    def read_archive() -> DataFrame:
        return archive.read_written(
            spark, f"{_ARCHIVED_FRAME_SCHEMA}, msg_value binary"
        )

    def count_files(count_col: str) -> DataFrame:
        files = read_archive().select("frame_date", F.input_file_name()).distinct()
        return (
            files.groupBy("frame_date").agg(F.count("*").alias(count_col)).checkpoint()
        )

    file_counts_before = count_files("n_files_before")
    upkeep.compact_archive(spark, archive)
    checksum = F.conv(F.substring(F.md5("msg_value"), 1, 6), 16, 10).cast("bigint")
    totals = (
        read_archive()
        .groupBy("frame_date")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("camera_id").alias("n_cameras"),
            F.sum(F.coalesce(F.length("msg_value"), F.lit(0))).alias("n_bytes"),
            F.sum(F.coalesce(checksum, F.lit(0))).alias("value_checksum"),
        )
    )
    return totals.join(file_counts_before, "frame_date").join(
        count_files("n_files_after"), "frame_date"
    )


def expire_frame_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the frames, then delete those before `RETENTION_START_DATE` that are not part of a highlight.

    Returns one row per retained record.
    """
    tables = TableCatalog(spark, data_dir)
    cutoff_ms = midnight_ms(RETENTION_START_DATE)
    archive = _write_archive(tables.stream("frame_records"))
    upkeep.expire_archive(archive, accepted(tables.alerts()), cutoff_ms)
    retention_reason = (
        F.when(F.col("ts_ms") < cutoff_ms, "highlight")
        .otherwise("recent")
        .alias("kept_as")
    )
    retained = archive.read_written(
        spark, f"{_ARCHIVED_FRAME_SCHEMA}, msg_value binary"
    )
    return retained.select(
        *RECORD_ID,
        "camera_id",
        "ts_ms",
        F.md5("msg_value").alias("value_md5"),
        retention_reason,
    )


def dedupe_frames_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the frame stream. Returns one row per camera and frame ID."""
    workspace = create_workspace(spark, "dedupe")
    source = (
        TableCatalog(spark, data_dir).source("frame_records").in_small_batches(spark)
    )
    records = source.read_stream(spark, schemas.FRAME_RECORDS_SCHEMA)
    frame_streams.start_deduplication(
        records,
        workspace / "kept",
        workspace / "unidentified",
        make_available_now_run(workspace),
    ).awaitTermination()
    return (workspace / "kept").read_written(
        spark, f"camera_id string, frame_id string, {_RECORD_ID_SCHEMA}, ts_ms bigint"
    )


def late_frames_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the frame stream into on-time and late records, and return the late ones.

    A record is late if it is more than five seconds behind the latest timestamp in its partition.
    """
    workspace = create_workspace(spark, "lateness")
    records = (
        TableCatalog(spark, data_dir)
        .replayed("frame_records")
        .read_stream(spark, schemas.FRAME_RECORDS_SCHEMA)
    )
    frame_streams.start_lateness_split(
        records,
        workspace / "on_time",
        workspace / "late",
        make_available_now_run(workspace),
    ).awaitTermination()
    return (workspace / "late").read_written(
        spark, f"{_RECORD_ID_SCHEMA}, camera_id string, ts_ms bigint, behind_ms bigint"
    )


def latest_frame_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each camera's latest readable frame for the live view. Returns one row per camera."""
    workspace = create_workspace(spark, "live-view")
    records = TableCatalog(spark, data_dir).stream("frame_records")
    frame_streams.start_live_view(
        records, workspace / "latest", make_available_now_run(workspace)
    ).awaitTermination()
    schema = f"camera_id string, ts_ms bigint, {_RECORD_ID_SCHEMA}, height int, width int, picture binary"
    return (
        (workspace / "latest")
        .read_written(spark, schema)
        .withColumn("picture_md5", F.md5("picture"))
        .drop("picture")
    )


def decode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and store each record as a BGR image, quarantining unreadable ones. Returns one row per record."""
    stored = store_per_frame(
        _read_frame_records(spark, data_dir),
        create_workspace(spark, "images"),
        image=images.swap_red_blue,
    )
    pixels_md5 = F.md5("image.pixels").alias("pixels_md5")
    return stored.select(
        *RECORD_ID,
        "image.height",
        "image.width",
        "image.n_channels",
        pixels_md5,
        "error",
    )


def grey_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each readable frame as the detector's 64x64 greyscale input and return its checksums."""
    to_greyscale = partial(
        images.resized, height=hog.IMAGE_SIZE, width=hog.IMAGE_SIZE, grey=True
    )
    stored = store_per_frame(
        _read_frame_records(spark, data_dir),
        create_workspace(spark, "grey-images"),
        image=to_greyscale,
    )
    return stored.filter("readable").select(
        *RECORD_ID,
        F.md5("image.pixels").alias("pixels_md5"),
        images.channel_sums(F.col("image"))[0].alias("pixel_sum"),
    )


def hog_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the histogram of oriented gradients (HOG) of each readable frame and return its checksums."""
    table = create_workspace(spark, "descriptors")
    stored = store_per_frame(
        _read_frame_records(spark, data_dir), table, descriptor=images.hog_descriptor
    )
    return _compute_checksums(stored, "descriptor")


def normalize_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each readable frame to the image encoder's input format and return its checksums."""
    readable = frames.decode_frames(_read_frame_records(spark, data_dir)).filter(
        "readable"
    )
    checksums_df = readable.select(
        *RECORD_ID, images.normalized_checksums(F.col("image")).alias("sums")
    )
    return checksums_df.select(
        *RECORD_ID, "sums.n_values", "sums.square_sum", "sums.weighted_sum"
    )


def embed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each readable frame with the saved image encoder, store the embedding and return its checksums."""
    embed = partial(
        images.embedding,
        encoder=spark.sparkContext.broadcast(
            TableCatalog(spark, data_dir).tensors("patch")
        ),
    )
    stored = store_per_frame(
        _read_frame_records(spark, data_dir),
        create_workspace(spark, "embeddings"),
        embedding=embed,
    )
    return _compute_checksums(stored, "embedding")


def _write_archive(records: DataFrame) -> Archive:
    workspace = create_workspace(records.sparkSession, "archive")
    archive = Archive((workspace / "frames").path)
    frame_streams.start_archive(
        records, archive, make_available_now_run(workspace)
    ).awaitTermination()
    return archive


def _read_frame_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableCatalog(spark, data_dir).read("frame_records", spread=True)


def _compute_checksums(df: DataFrame, column: str) -> DataFrame:
    checksums_df = df.filter("readable").select(
        *RECORD_ID, checksums(F.col(column)).alias("sums")
    )
    return checksums_df.select(
        *RECORD_ID, "sums.n_values", "sums.value_sum", "sums.weighted_sum"
    )
