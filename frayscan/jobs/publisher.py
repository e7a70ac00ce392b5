"""Publish recorded camera files as frame messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frayscan.defaults import FRAME_RATE
from frayscan.functions.videos import frame_count
from frayscan.operators.frames import (
    parse_frames,
    extract_timestamped_frames,
    to_frame_messages,
)
from frayscan.operators.joins import broadcast_if_small
from frayscan.operators.ordering import row_index_in_partition
from frayscan.session import new_scratch_path
from frayscan.sources import schemas, storage
from frayscan.sources.endpoints import Files, Source, Topic

_SORT_COLUMNS = ("camera_id", "ts_ms", "recording_id", "frame_idx")


def publish_recordings(
    recordings: DataFrame, sink: Source, default_fps: float = FRAME_RATE
) -> None:
    """Publish each readable frame to `sink`, compressed and in timestamp order per camera.

    Frames whose id is already in the sink are skipped, so retries are idempotent.
    """
    published = parse_frames(
        sink.read_written(recordings.sparkSession, schemas.FRAME_RECORDS_SCHEMA)
    )
    frames = get_unpublished_frames(recordings, published, default_fps)
    # Range-partition by the sort key; a high-volume camera spans consecutive partitions.
    messages = to_frame_messages(
        frames.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(*_SORT_COLUMNS)
    )
    messages = messages.withColumns(
        {
            "msg_partition": F.spark_partition_id(),
            "msg_offset": row_index_in_partition(),
        }
    )
    if isinstance(sink, Topic):
        _send_partitions_in_order(messages, sink)
    else:
        offset = F.col("msg_offset") + (
            published.agg(F.max("msg_offset") + 1).first()[0] or 0
        )
        sink.with_options(compression="zstd").append(
            messages.withColumn("msg_offset", offset)
        )


def get_unpublished_frames(
    recordings: DataFrame, published: DataFrame, default_fps: float = FRAME_RATE
) -> DataFrame:
    """Return the timestamped frames whose id is not in `published`. Fully published recordings skip extraction."""
    if published.isEmpty():
        return extract_timestamped_frames(recordings, default_fps)
    id_parts = F.split("frame_id", ":")
    published_ids = published.select(
        id_parts[0].try_cast("bigint").alias("recording_id"),
        F.get(id_parts, 1).alias("index"),
    )
    sent_indexes = F.collect_set("index")
    progress = (
        published_ids.join(
            recordings.select("recording_id"), "recording_id", "left_semi"
        )
        .groupBy("recording_id")
        .agg(
            F.size(sent_indexes).alias("n_sent"),
            F.array_join(sent_indexes, ",").alias("sent"),
        )
    )
    with_progress = recordings.join(
        broadcast_if_small(progress.checkpoint()), "recording_id", "left"
    )
    pending = with_progress.filter(
        F.isnull("n_sent") | (F.col("n_sent") < frame_count(F.col("content")))
    )
    frames = extract_timestamped_frames(pending, default_fps, "sent")
    return frames.filter(
        "sent IS NULL OR find_in_set(string(frame_idx), sent) = 0"
    ).drop("sent")


def _send_partitions_in_order(messages: DataFrame, topic: Topic) -> None:
    """Send each camera's partitions sequentially, since Kafka preserves per-key order only for a single producer."""
    spark = messages.sparkSession
    outbox = Files(new_scratch_path(spark, "outbox"), options={"compression": "zstd"})
    staged = outbox.create(messages, partition_by=["msg_partition"])
    partition_ranges = staged.groupBy("msg_key").agg(
        F.min("msg_partition").alias("first"), F.max("msg_partition").alias("last")
    )
    split_cameras = partition_ranges.filter(
        "first < last"
    ).collect()  # At most one camera per partition.

    def send(batch: DataFrame) -> None:
        topic.append(
            batch.repartition("msg_partition").sortWithinPartitions(
                "msg_partition", "msg_offset"
            )
        )

    key = F.col("msg_key")
    partition = F.col("msg_partition")
    send(staged.filter(~key.isin([camera.msg_key for camera in split_cameras])))
    for step in range(
        max((camera.last - camera.first + 1 for camera in split_cameras), default=0)
    ):
        batch_keys = [
            (camera.msg_key, camera.first + step)
            for camera in split_cameras
            if camera.first + step <= camera.last
        ]
        keys_df = F.broadcast(
            spark.createDataFrame(batch_keys, "msg_key binary, msg_partition int")
        )
        send(
            staged.filter(
                partition.isin([partition_id for _, partition_id in batch_keys])
            ).join(keys_df, keys_df.columns, "left_semi")
        )
    storage.remove(spark, outbox.path)
