"""Extract frames and clips from a DataFrame of video files whose bytes are in `content`.

A file has at most 65,535 frames, so window partitions over a single file's frames are bounded in size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frayscan.defaults import COLOUR_CLIP_FRAMES, SEED, WINDOW_FRAMES
from frayscan.functions import draws
from frayscan.functions import videos as raw
from frayscan.functions.images import with_augmentation_params
from frayscan.functions.pictures import decode_picture, is_readable
from frayscan.functions.vectors import fill_forward

Sampler = Callable[[Column], Column]


def strided_sampler(length: int = WINDOW_FRAMES) -> Sampler:
    """Sample frames spaced evenly over the whole video."""
    return lambda n_frames: raw.strided_indexes(n_frames, length)


def random_start_sampler(length: int = COLOUR_CLIP_FRAMES, seed: int = SEED) -> Sampler:
    """Sample consecutive frames from a random start index, seeded per `path`."""
    return lambda n_frames: raw.contiguous_indexes(
        n_frames, raw.random_start(n_frames, F.col("path"), length, seed), length
    )


def centre_sampler(length: int = COLOUR_CLIP_FRAMES) -> Sampler:
    """Sample consecutive frames from the middle of the video."""
    return lambda n_frames: raw.contiguous_indexes(
        n_frames, raw.centred_start(n_frames, length), length
    )


def explode_frames(videos: DataFrame, sampler: Sampler = raw.all_indexes) -> DataFrame:
    """Return one row per sampled frame, with `n_frames`, `pos` in the sample, `frame_idx`, `picture` and `readable`."""
    return _explode_sampled_frames(_sample_frames(videos, sampler))


def explode_until_unreadable(videos: DataFrame, sampler: Sampler) -> DataFrame:
    """Like `explode_frames`, but truncate each video before its first unreadable sampled frame."""
    first_unreadable_pos = F.array_position(F.transform("pictures", is_readable), False)
    frames = _explode_sampled_frames(
        _sample_frames(videos, sampler).withColumn("_gap", first_unreadable_pos)
    )
    return frames.filter(
        (F.col("_gap") == 0) | (F.col("pos") < F.col("_gap") - 1)
    ).drop("_gap")


def forward_fill_unreadable(
    frames: DataFrame, column: str, key: str = "path"
) -> DataFrame:
    """Forward-fill `column` of unreadable frames from the last readable frame, recording its index in `source_idx`."""
    window_spec = Window.partitionBy(key).orderBy("pos")
    last_readable = F.last(
        F.when(F.col("readable"), F.struct("frame_idx", column)), ignorenulls=True
    ).over(window_spec)
    filled_cols = {
        "source_idx": F.col("_source.frame_idx"),
        column: F.col("_source")[column],
    }
    return (
        frames.withColumn("_source", last_readable)
        .withColumns(filled_cols)
        .drop("_source")
    )


def build_complete_clips(
    videos: DataFrame, sampler: Sampler, length: int, repair: bool = False
) -> DataFrame:
    """Return one row per video that yields `length` images, with the images in `clip` and frame numbers in `indexes`.

    With `repair`, unreadable frames are forward-filled, and only an unreadable first frame causes a video to be dropped.
    """
    sampled = _sample_frames(videos, sampler).filter(F.array_size("indexes") == length)
    required_pictures = F.slice("pictures", 1, 1 if repair else length)
    complete = sampled.filter(F.forall(required_pictures, is_readable))
    decoded = complete.withColumn("clip", F.transform("pictures", decode_picture)).drop(
        "pictures"
    )
    return (
        decoded.withColumn("clip", fill_forward(F.col("clip"))) if repair else decoded
    )


def repair_videos(videos: DataFrame) -> DataFrame:
    """Like `build_complete_clips` with `repair`, but `clip` holds every image from the first readable frame onward."""
    images = F.array_compact(fill_forward(F.transform("pictures", decode_picture)))
    readable = _sample_frames(videos, raw.all_indexes).filter(
        F.exists("pictures", is_readable)
    )
    return readable.withColumn("clip", images).drop("pictures")


def build_strided_clips(videos: DataFrame, length: int = WINDOW_FRAMES) -> DataFrame:
    """Build the clips of evenly spaced frames that the descriptor models use."""
    return build_complete_clips(videos, strided_sampler(length), length)


def with_frame_windows(
    frames: DataFrame, key: str, column: str, length: int = WINDOW_FRAMES
) -> DataFrame:
    """Replace `column` with `window`, its trailing `length` values in the file, starting at frame `first_idx`.

    Both columns are null for the first `length - 1` frames of a file.
    """
    window_spec = Window.partitionBy(key).orderBy("frame_idx")
    first_idx = F.lag("frame_idx", length - 1).over(window_spec)
    window = F.collect_list(column).over(window_spec.rowsBetween(1 - length, 0))
    return frames.withColumns(
        {"first_idx": first_idx, "window": F.when(first_idx.isNotNull(), window)}
    ).drop(column)


def clip_with_augmentation_params(
    enabled: Column, per_frame: bool = True, seed: int = SEED
) -> Column:
    """Attach random flip and colour jitter parameters to the `clip` from `build_complete_clips`, for `augment_image`.

    The parameters are neutral unless `enabled`. Sampling them per frame can flip a clip partway through; without
    `per_frame`, all frames of a `path` share the same parameters.
    """

    def attach_params(image: Column, frame_idx: Column) -> Column:
        keys = ("path", frame_idx) if per_frame else ("path",)
        factors = draws.colour_factors(*keys, seed=seed)
        return with_augmentation_params(
            image,
            enabled & draws.is_flipped(*keys, seed=seed),
            {
                name: F.when(enabled, factors[name]).otherwise(neutral)
                for name, neutral in draws.NEUTRAL_COLOUR.items()
            },
        )

    return F.zip_with("clip", "indexes", attach_params)


def _sample_frames(videos: DataFrame, sampler: Sampler) -> DataFrame:
    non_empty = videos.withColumn("n_frames", raw.frame_count(F.col("content"))).filter(
        F.col("n_frames") > 0
    )
    sampled = non_empty.withColumn("indexes", sampler(F.col("n_frames")))
    return sampled.withColumn(
        "pictures", raw.extract_frames(F.col("content"), F.col("indexes"))
    ).drop("content")


def _explode_sampled_frames(sampled: DataFrame) -> DataFrame:
    passthrough_cols = [
        name for name in sampled.columns if name not in ("indexes", "pictures")
    ]
    frames = sampled.select(
        *passthrough_cols,
        F.posexplode(F.arrays_zip("indexes", "pictures")).alias("pos", "frame"),
    )
    return frames.select(
        *passthrough_cols,
        "pos",
        F.col("frame.indexes").alias("frame_idx"),
        F.col("frame.pictures").alias("picture"),
        is_readable(F.col("frame.pictures")).alias("readable"),
    )
