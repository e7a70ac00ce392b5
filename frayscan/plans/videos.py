"""Queries on the labeled video dataset: frame extraction, augmentation, sampling and training clips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frayscan.defaults import WINDOW_FRAMES
from frayscan.functions import draws, images
from frayscan.functions.pictures import decode_picture
from frayscan.functions.vectors import checksums
from frayscan.jobs import datasets
from frayscan.operators import labels, videos
from frayscan.plans.tables import TableCatalog, create_workspace


def explode_video_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the frames of every video that can be opened and return one row per declared frame, readable or not."""
    workspace = create_workspace(spark, "video-frames")
    files_df = TableCatalog(spark, data_dir).read("video_files", spread=True)
    frames_df = datasets.store_video_frames(
        files_df, workspace / "frames", workspace / "unopened"
    )
    return frames_df.withColumn("image", decode_picture(F.col("picture"))).select(
        "path",
        "frame_idx",
        "n_frames",
        "readable",
        "image.height",
        "image.width",
        "image.n_channels",
        _picture_md5(),
    )


def flip_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly flip training frames, returning two rows per frame: one sampled per frame and one per video."""
    flipped_by_scope = F.create_map(
        F.lit("frame"),
        draws.is_flipped("path", "frame_idx"),
        F.lit("video"),
        draws.is_flipped("path"),
    )
    frames_df = _load_training_frames(spark, data_dir).select(
        "path",
        "frame_idx",
        F.md5("image.pixels").alias("plain"),
        F.md5(
            images.augment_image(
                images.with_augmentation_params(F.col("image"), flipped=F.lit(True))
            )["pixels"]
        ).alias("mirrored"),
    )
    exploded_df = frames_df.select(
        "*", F.explode(flipped_by_scope).alias("scope", "flipped")
    )
    pixels_md5 = F.when(F.col("flipped"), F.col("mirrored")).otherwise(F.col("plain"))
    return exploded_df.select(
        "path", "frame_idx", "scope", "flipped", pixels_md5.alias("pixels_md5")
    )


def jitter_frame_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply random color jitter to training frames and return each frame's jitter factors and channel means."""
    frames_df = _load_training_frames(spark, data_dir).withColumns(
        {
            "jittered": draws.is_jittered("path", "frame_idx"),
            **draws.colour_factors("path", "frame_idx"),
        }
    )
    factors = {name: F.col(name) for name in draws.NEUTRAL_COLOUR}
    sums = images.channel_sums(
        images.augment_image(
            images.with_augmentation_params(F.col("image"), factors=factors)
        )
    )
    n_pixels = F.col("image.height") * F.col("image.width")
    means = [
        (F.col("sums")[i] / n_pixels).alias(f"mean_{name}")
        for i, name in enumerate(("red", "green", "blue"))
    ]
    return frames_df.withColumn("sums", sums).select(
        "path", "frame_idx", "jittered", *factors, *means
    )


def fill_unreadable_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each unreadable frame with the last readable frame of the same video."""
    frames_df = videos.explode_frames(_read_videos(spark, data_dir)).withColumn(
        "picture_md5", _picture_md5()
    )
    is_filled = F.coalesce(F.col("source_idx") != F.col("frame_idx"), F.lit(False))
    filled_df = videos.forward_fill_unreadable(frames_df, "picture_md5")
    return filled_df.select(
        "path", "frame_idx", "source_idx", is_filled.alias("filled"), "picture_md5"
    )


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labeled video's class index in the sorted training directories and in the detector's fixed list."""
    files_df = TableCatalog(spark, data_dir).read("video_files")
    classes_df = datasets.store_class_list(files_df, create_workspace(spark, "classes"))
    indexed_df = labels.index_labels(labels.labeled_videos(files_df), classes_df)
    return indexed_df.select("path", "split", "class_name", "sorted_idx", "listed_idx")


def sample_strided_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 16 evenly spaced frames per video, stopping at the first sampled frame that is unreadable."""
    frames_df = videos.explode_until_unreadable(
        _read_videos(spark, data_dir), videos.strided_sampler()
    )
    return frames_df.select("path", "pos", "frame_idx", _picture_md5())


def sample_contiguous_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10 consecutive frames per video from a random offset, padding short videos with their last frame."""
    frames_df = videos.explode_frames(
        _read_videos(spark, data_dir), videos.random_start_sampler()
    )
    return frames_df.select("path", "pos", "n_frames", "frame_idx", _picture_md5())


def build_descriptor_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the descriptor clips used to train the served models and return each clip's shape and checksums."""
    labeled_df = labels.descriptor_training_videos(_read_videos(spark, data_dir))
    clips_df = datasets.store_descriptor_clips(
        labeled_df, create_workspace(spark, "descriptor-clips")
    )
    return clips_df.withColumn("sums", checksums(F.col("seq"))).select(
        "path",
        "label_idx",
        F.array_size("seq").alias("n_steps"),
        F.array_size(F.col("seq")[0]).alias("width"),
        "sums.value_sum",
        "sums.weighted_sum",
    )


def build_pixel_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build normalized 10-frame color clips from the training and validation videos and return per-frame checksums."""
    classes_df = datasets.store_class_list(
        TableCatalog(spark, data_dir).read("video_files"),
        create_workspace(spark, "classes"),
    )
    labeled_df = labels.labeled_videos(_read_videos(spark, data_dir)).join(
        classes_df, "class_name"
    )
    clips_df = datasets.pixel_clips(
        labeled_df.select(
            "path", "split", F.col("sorted_idx").alias("label_idx"), "content"
        ),
        images.normalized_checksums,
    )
    metadata_cols = (
        "path",
        "pos",
        "split",
        "label_idx",
        "frame_idx",
        "source_idx",
        "is_complete",
    )
    return clips_df.select(*metadata_cols, "pixels.square_sum", "pixels.weighted_sum")


def build_window_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training clips of 16 consecutive frames, matching the live detector, and return per-clip checksums.

    Clip checksums can be derived from frame checksums, so only the frame checksums are windowed.
    """
    labeled_df = labels.descriptor_training_videos(_read_videos(spark, data_dir))
    clips_df = datasets.window_clips(
        labeled_df, lambda image: checksums(images.hog_descriptor(image))
    )
    frame_checksums = [F.col("window")[step] for step in range(WINDOW_FRAMES)]
    return clips_df.select(
        "path",
        "last_idx",
        "first_idx",
        "label_idx",
        sum(sums["value_sum"] for sums in frame_checksums).alias("value_sum"),
        sum(
            weight * sums["weighted_sum"]
            for weight, sums in enumerate(frame_checksums, 1)
        ).alias("weighted_sum"),
    )


def _read_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        TableCatalog(spark, data_dir)
        .read("video_files", spread=True)
        .select("path", "content")
    )


def _load_training_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = labels.labeled_videos(
        _read_videos(spark, data_dir), [labels.TRAIN]
    ).select("path", "content")
    return (
        videos.explode_frames(train_df)
        .filter("readable")
        .withColumn("image", decode_picture(F.col("picture")))
    )


def _picture_md5() -> Column:
    return F.when(F.col("readable"), F.md5("picture")).alias("picture_md5")
