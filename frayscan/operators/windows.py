"""Count-based sliding windows over each camera's frames, regardless of time gaps."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frayscan.defaults import WINDOW_FRAMES
from frayscan.functions.vectors import is_finite
from frayscan.operators.joins import broadcast_if_small
from frayscan.operators.ordering import sort_and_index, with_global_index
from frayscan.operators.sizes import estimate_num_partitions

BLOCK_COL = "_block"
POSITION_COL = "_position"
FEATURE_ORDER = ("ts", "seq_no")

_BLOCK_ROWS = 512
_LARGEST_WHOLE_BLOCK = 4_096


def split_into_overlapping_blocks(
    frames: DataFrame, order: Sequence[str], length: int
) -> DataFrame:
    """Split the sorted frames into fixed-size blocks, each prefixed with a copy of the preceding `length - 1` frames.

    Every window of `length` consecutive frames is then fully contained in exactly one block. Block size does not
    depend on how frames are distributed over cameras and time, so a busy camera does not cause task skew.
    """
    block_size = max(_BLOCK_ROWS, 8 * length)
    position = F.col(POSITION_COL)
    block_ids = F.sequence(
        F.floor(position / block_size), F.floor((position + length - 1) / block_size)
    )
    return with_global_index(frames, order, POSITION_COL).withColumn(
        BLOCK_COL, F.explode(block_ids)
    )


def split_into_segments_and_boundaries(
    frames: DataFrame, order: Sequence[str], length: int
) -> tuple[DataFrame, DataFrame | None]:
    """Sort frames into balanced segments, one per partition, and copy those around each boundary into a small block.

    Every window of `length` consecutive frames is then fully contained in one segment or in exactly one boundary
    block. The boundary blocks are None if no window can cross a boundary. Larger inputs produce more segments
    rather than larger ones.
    """
    segments, segment_offsets = sort_and_index(
        frames, order, POSITION_COL, fewest=estimate_num_partitions(frames)
    )
    boundaries = sorted(set(segment_offsets) - {0})
    overlap = length - 1
    if not boundaries or not overlap:
        return segments.drop(POSITION_COL), None
    bounds = frames.sparkSession.createDataFrame(
        pa.table(
            {
                BLOCK_COL: boundaries,
                "next_cut": [*boundaries[1:], boundaries[-1] + overlap],
            }
        )
    )
    position_range = F.sequence(
        F.col(BLOCK_COL) - overlap, F.least(F.col(BLOCK_COL) + overlap, "next_cut") - 1
    )
    boundary_positions = broadcast_if_small(
        bounds.select(BLOCK_COL, F.explode(position_range).alias(POSITION_COL))
    )
    return segments.drop(POSITION_COL), segments.join(
        boundary_positions, POSITION_COL
    ).drop(POSITION_COL)


def try_partition_by_camera(frames: DataFrame) -> DataFrame | None:
    """Hash-partition frames into blocks by camera, or return None if a row count shows any block would be too large.

    This avoids a global sort, which accounts for much of a live micro-batch's run time.
    """
    n_blocks = 2 * frames.sparkSession.sparkContext.defaultParallelism
    blocks = frames.withColumn(
        BLOCK_COL, F.pmod(F.xxhash64("camera_id"), F.lit(n_blocks))
    )
    block_sizes = blocks.groupBy(BLOCK_COL).count().collect()  # Two rows per core.
    return (
        blocks if all(size <= _LARGEST_WHOLE_BLOCK for _, size in block_sizes) else None
    )


def filter_usable_features(features: DataFrame) -> DataFrame:
    """Keep the frames that have a camera ID and a finite feature vector of any width."""
    return features.filter(
        F.col("camera_id").isNotNull() & is_finite(F.col("features"))
    )


def deduplicate_features(features: DataFrame) -> DataFrame:
    """Apply `filter_usable_features` and deduplicate on `seq_no`."""
    return filter_usable_features(features).dropDuplicates(["seq_no"])


def build_sliding_sequences(
    frames: DataFrame,
    length: int = WINDOW_FRAMES,
    keys: Sequence[str] = ("camera_id",),
    order: Sequence[str] = FEATURE_ORDER,
) -> DataFrame:
    """Return one row per frame that ends a complete window for its key, with the `length` feature vectors in `seq`."""
    window_spec = Window.partitionBy(BLOCK_COL, *keys).orderBy(POSITION_COL)
    windows = split_into_overlapping_blocks(frames, [*keys, *order], length).select(
        *keys,
        "seq_no",
        F.lag("seq_no", length - 1).over(window_spec).alias("first_seq_no"),
        F.unix_millis("ts").alias("ts_ms"),
        F.collect_list("features")
        .over(window_spec.rowsBetween(1 - length, 0))
        .alias("seq"),
    )
    return windows.filter(F.col("first_seq_no").isNotNull())
