"""Operators on feature clips, stored one per row in `seq`. Per-clip operations are row-local and need no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frayscan.defaults import CLASSES, EDGE_WIDTH, WINDOW_FRAMES
from frayscan.functions import vectors
from frayscan.functions.scores import class_name
from frayscan.models.layers import Tensors

UNLABELLED = "unlabelled"
ALL_CLIPS = "all"


def validate_shapes(clips: DataFrame, length: int = WINDOW_FRAMES) -> DataFrame:
    """Add `is_valid`, the failure `reason` for invalid clips, and the vector `width` for valid clips."""
    validated = clips.withColumn("reason", vectors.shape_error(F.col("seq"), length))
    is_valid = F.col("reason").isNull()
    return validated.withColumns(
        {"is_valid": is_valid, "width": F.when(is_valid, F.array_size(F.get("seq", 0)))}
    )


def filter_valid_clips(
    clips: DataFrame, width: int | None = EDGE_WIDTH, length: int | None = None
) -> DataFrame:
    """Keep clips with `length` finite vectors of size `width`. None allows any uniform width, or any length."""
    return clips.filter(vectors.is_valid_clip(F.col("seq"), width, length))


def filter_training_clips(
    clips: DataFrame,
    classes: Sequence[str] = CLASSES,
    width: int = EDGE_WIDTH,
    length: int = WINDOW_FRAMES,
) -> DataFrame:
    """Keep valid, full-length clips that have a known label."""
    return filter_valid_clips(
        clips.filter(F.col("label_idx").between(0, len(classes) - 1)), width, length
    )


def encode_motion(
    clips: DataFrame, gate_weights: Tensors, pool_weights: Tensors
) -> DataFrame:
    """Replace `seq` with a single motion-aware vector, `encoded`.

    Forward-fills invalid vectors, then applies channel shifting, motion gating and attention pooling. Clips that
    do not start with a valid vector cannot be forward-filled and are dropped.
    """
    width = len(pool_weights["w"])
    masked_seq = F.transform(
        "seq", lambda vector: F.when(vectors.is_valid_vector(vector, width), vector)
    )
    masked = clips.filter(vectors.is_valid_vector(F.get("seq", 0), width)).withColumn(
        "seq", masked_seq
    )
    filled = masked.withColumns(
        {
            "n_steps": F.array_size("seq"),
            "n_filled": F.array_size("seq") - F.array_size(F.array_compact("seq")),
            "seq": vectors.fill_forward(F.col("seq")),
        }
    )
    gated = vectors.apply_motion_gate(
        vectors.shift_channels(F.col("seq")),
        clips.sparkSession.sparkContext.broadcast(gate_weights),
    )
    return filled.withColumn(
        "encoded", vectors.attention_pool(gated, pool_weights)["pooled"]
    ).drop("seq")


def summarize_clips(
    clips: DataFrame, classes: Sequence[str] = CLASSES, length: int = WINDOW_FRAMES
) -> DataFrame:
    """Return counts and shape statistics per class, for unlabelled clips and overall, including empty groups."""
    seq = F.col("seq")
    group = F.coalesce(class_name(F.col("label_idx"), classes), F.lit(UNLABELLED))
    shapes = clips.select(
        vectors.shape_error(seq, length).isNull().alias("is_valid"),
        F.array_size(seq).alias("steps"),
        F.array_min(vectors.vector_widths(seq)).alias("min_width"),
        F.array_max(vectors.vector_widths(seq)).alias("max_width"),
        F.array(group, F.lit(ALL_CLIPS)).alias("groups"),
    )
    all_groups = clips.sparkSession.range(1, numPartitions=1).select(
        F.lit([*classes, UNLABELLED, ALL_CLIPS]).alias("groups")
    )
    exploded = shapes.unionByName(all_groups, allowMissingColumns=True).withColumn(
        "class_name", F.explode("groups")
    )
    return exploded.groupBy("class_name").agg(
        F.count("is_valid").alias("n_clips"),
        F.count_if("is_valid").alias("n_valid"),
        F.min("steps").alias("min_steps"),
        F.max("steps").alias("max_steps"),
        F.min("min_width").alias("min_width"),
        F.max("max_width").alias("max_width"),
    )
