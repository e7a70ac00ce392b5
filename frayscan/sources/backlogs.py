"""Replay stored tables as streams in arrival order, with per-camera watermarks computed by reading ahead."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frayscan.operators.joins import with_lookup_join_hint, broadcast_if_small
from frayscan.operators.sizes import range_partition_by_size
from frayscan.session import default_settings
from frayscan.sources import storage
from frayscan.sources.endpoints import Files, Schema

FILE, TIME, HORIZON = "_file", "_time", "_horizon"

# Sentinel watermarks for a camera with no remaining input and for one whose watermark is unknown.
NO_MORE, UNKNOWN = (1 << 63) - 1, -(1 << 63)

_FEWEST_REPLAY_BATCHES = 3

# Maximum rows per camera that may be buffered until the watermark passes them, since a single task holds them all.
_MAX_PENDING_ROWS = 20_000


@dataclass(frozen=True)
class Backlog:
    """A fixed set of files, exposed both as a `stream` of bounded micro-batches and as a static `table`."""

    stream: DataFrame
    table: DataFrame

    @classmethod
    def of(
        cls, spark: SparkSession, source: Files, schema: Schema, spread: bool = False
    ) -> Backlog:
        file_metadata = F.struct(
            F.col("_metadata.file_modification_time").alias("written"),
            "_metadata.file_path",
        )
        stream_df = source.read_stream(spark, schema).withColumn(FILE, file_metadata)
        static_df = (
            source.with_options(recursiveFileLookup="true")
            .read(spark, schema)
            .withColumn(FILE, file_metadata)
        )
        return cls(source.spread(stream_df) if spread else stream_df, static_df)


StreamInput = DataFrame | Backlog


def with_watermarks(
    source: StreamInput, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` and add `HORIZON`, a per-camera watermark: a lower bound on `TIME` in all later batches.

    `transform` must preserve `FILE` and produce `camera_id` and `TIME`. Only the data needed for those columns is read
    ahead from a backlog, whose files stream in modification time order. The watermark is `UNKNOWN` for any other
    source. It is also `UNKNOWN` for a high-volume camera whose files overlap in time: its rows are then buffered until
    the end of the input, distributed across all tasks.
    """
    if not isinstance(source, Backlog):
        return (
            transform(source.withColumn(FILE, F.lit(None)))
            .drop(FILE)
            .withColumn(HORIZON, F.lit(UNKNOWN))
        )
    if (
        len(source.table.inputFiles()) == 1
    ):  # A single file has no later batches, so skip the read-ahead.
        return transform(source.stream).drop(FILE).withColumn(HORIZON, F.lit(NO_MORE))

    mtime = F.col(FILE)["written"]
    per_file_df = (
        transform(source.table)
        .groupBy("camera_id", FILE)
        .agg(F.min(TIME).alias("earliest"))
    )
    per_mtime_df = per_file_df.groupBy("camera_id", mtime.alias(FILE)).agg(
        F.min("earliest").alias("earliest"), F.count("*").alias("n_files")
    )
    later_files_window = (
        Window.partitionBy("camera_id")
        .orderBy(F.desc(FILE))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Files with the same modification time may arrive in any order.
    earliest_if_tied = F.when(F.col("n_files") > 1, F.col("earliest"))
    watermark = F.least(
        F.min("earliest").over(later_files_window), earliest_if_tied, F.lit(NO_MORE)
    )
    watermarks_df = per_mtime_df.select(
        "camera_id", FILE, watermark.alias(HORIZON)
    ).checkpoint()
    join_keys = ["camera_id", FILE]
    lookahead_df = (
        transform(source.table)
        .withColumn(FILE, mtime)
        .join(with_lookup_join_hint(watermarks_df, join_keys), join_keys)
    )
    pending_counts_df = (
        lookahead_df.filter(F.col(TIME) >= F.col(HORIZON)).groupBy("camera_id").count()
    )
    skewed_cameras_df = pending_counts_df.filter(F.col("count") > _MAX_PENDING_ROWS)
    usable_watermarks_df = broadcast_if_small(
        watermarks_df.join(skewed_cameras_df, "camera_id", "left_anti").checkpoint()
    )
    joined_df = (
        transform(source.stream)
        .withColumn(FILE, mtime)
        .join(usable_watermarks_df, join_keys, "left")
    )
    return joined_df.drop(FILE).withColumn(HORIZON, F.coalesce(HORIZON, F.lit(UNKNOWN)))


def create_replay_source(
    spark: SparkSession,
    source: Files,
    schema: Schema,
    order_by: Sequence[str],
    target: Files,
) -> Files:
    """Copy `source` to the new table `target`, sorted so it streams in `order_by` order over several bounded batches."""
    sorted_df, n_files = range_partition_by_size(
        source.read(spark, schema), order_by, _FEWEST_REPLAY_BATCHES
    )
    cores = spark.sparkContext.defaultParallelism
    # A task that shuffles into hundreds of partitions buffers its whole input uncompressed, but scans are split by
    # on-disk size. Use at least as many input splits as sort partitions, however small that makes them on disk.
    scan_settings = {
        "spark.sql.files.minPartitionNum": str(max(n_files, cores)),
        "spark.sql.files.openCostInBytes": "1",
    }
    with default_settings(spark, scan_settings):
        target.with_options(compression="zstd").create(sorted_df)
    storage.set_mtimes_in_name_order(spark, target.path)
    files_per_batch = min(max(n_files // _FEWEST_REPLAY_BATCHES, 1), 2 * cores)
    return target.with_options(maxFilesPerTrigger=str(files_per_batch))
