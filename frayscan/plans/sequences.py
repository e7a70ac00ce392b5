"""Queries on feature vectors: per-camera sliding windows and transformations of stored clips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frayscan.functions import vectors
from frayscan.jobs.datasets import quarantine_malformed
from frayscan.operators import clips, windows
from frayscan.plans.tables import TableCatalog, make_available_now_run, create_workspace
from frayscan.sources import schemas
from frayscan.streaming.sequences import build_interval_sequence_job, build_sequence_job

_WINDOW_SCHEMA = "camera_id string, seq_no bigint, first_seq_no bigint, ts_ms bigint, seq array<array<float>>"


def sliding_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding windows of 16 consecutive feature vectors per camera, each ordered oldest first."""
    return windows.build_sliding_sequences(
        windows.deduplicate_features(
            TableCatalog(spark, data_dir).read("frame_features")
        )
    )


def sliding_sequences_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same windows as `sliding_sequences` from a stream.

    Frames more than five seconds behind their camera's latest timestamp are excluded as late.
    """
    workspace = create_workspace(spark, "sequences")
    features = (
        TableCatalog(spark, data_dir)
        .replayed("frame_features")
        .read_stream(spark, schemas.FRAME_FEATURES_SCHEMA)
    )
    build_sequence_job(
        features,
        workspace / "windows",
        make_available_now_run(workspace),
        late=workspace / "late",
    ).run_to_end()
    return (workspace / "windows").read_written(spark, _WINDOW_SCHEMA)


def per_batch_sequences_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build only the windows that fit within one two-second interval, as a stateless detector would."""
    workspace = create_workspace(spark, "interval-sequences")
    build_interval_sequence_job(
        TableCatalog(spark, data_dir).feed("frame_features"),
        workspace / "windows",
        make_available_now_run(workspace),
    ).run_to_end()
    return (workspace / "windows").read_written(
        spark, f"{_WINDOW_SCHEMA}, batch_ms bigint"
    )


def validate_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the shape of each clip and quarantine the malformed ones. Returns one row per clip."""
    workspace = create_workspace(spark, "validation")
    validated = quarantine_malformed(
        TableCatalog(spark, data_dir).read("feature_clips"),
        workspace / "valid",
        workspace / "rejected",
    )
    return validated.select("clip_id", "is_valid", "reason", "width")


def temporal_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift a quarter of each clip's channels one time step forward and another quarter one step back."""
    valid_clips = clips.filter_valid_clips(
        TableCatalog(spark, data_dir).read("feature_clips", spread=True), width=None
    )
    return valid_clips.select(
        "clip_id",
        F.posexplode(vectors.shift_channels(F.col("seq"))).alias("pos", "features"),
    )


def motion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each vector by the saved motion gate's mask, computed from its forward and backward differences."""
    tables = TableCatalog(spark, data_dir)
    gated_seq = vectors.apply_motion_gate(
        F.col("seq"), spark.sparkContext.broadcast(tables.tensors("gate"))
    )
    gated_clips = clips.filter_valid_clips(
        tables.read("feature_clips", spread=True)
    ).select("clip_id", gated_seq.alias("seq"))
    # Clips are never empty, but plain posexplode would make Spark evaluate the gate again to filter out empty arrays.
    return gated_clips.select(
        "clip_id", F.posexplode_outer("seq").alias("pos", "features")
    )


def pool_clips_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool each clip's feature vectors over time."""
    valid_clips = clips.filter_valid_clips(
        TableCatalog(spark, data_dir).read("feature_clips", spread=True), width=None
    )
    return valid_clips.select(
        "clip_id",
        "label_idx",
        F.array_size("seq").alias("n_steps"),
        vectors.mean_vector(F.col("seq")).alias("pooled"),
    )


def pool_clips_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each clip into one vector, weighting its frames with the saved attention model."""
    tables = TableCatalog(spark, data_dir)
    pooling = vectors.attention_pool(F.col("seq"), tables.tensors("pool"))
    valid_clips = clips.filter_valid_clips(tables.read("feature_clips", spread=True))
    return valid_clips.withColumn("pooling", pooling).select("clip_id", "pooling.*")


def encode_motion_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and store each clip as one motion-aware vector, using gap filling, temporal shift, gating and pooling."""
    tables = TableCatalog(spark, data_dir)
    feature_clips = tables.read("feature_clips", spread=True)
    encoded = clips.encode_motion(
        feature_clips, tables.tensors("gate"), tables.tensors("pool")
    )
    return create_workspace(spark, "encoded-clips").create(encoded)
