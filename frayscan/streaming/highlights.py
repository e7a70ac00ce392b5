"""Alert consumer that builds a highlight document for every alert from the footage in the frame archive."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frayscan.functions.pictures import Decoder
from frayscan.operators.alerts import accepted, dead_letters, parse_alerts
from frayscan.operators.archive import prune_to_clips
from frayscan.operators.frames import decode_usable_frames
from frayscan.operators.highlights import (
    ClipSpan,
    FootageIndex,
    deduplicate_clips,
    build_highlight_documents,
)
from frayscan.session import cached
from frayscan.sources import schemas
from frayscan.sources.endpoints import Files, Sink
from frayscan.streaming.buffers import Buffer, BufferedJob
from frayscan.streaming.runs import Run, write_all

DOCUMENTS_SCHEMA = (
    "msg_partition int, msg_offset bigint, camera_id string, event_time timestamp, timestamp bigint, "
    "label string, confidence double, clip_path string, n_frames bigint"
)

_CLIP_FRAME_COLUMNS = (
    "clip_path",
    "pos",
    "frame_ms",
    "frame_partition",
    "frame_offset",
)


@dataclass(frozen=True)
class HighlightSinks:
    """Each message is written to `documents` or `dead_letters`; `clip_frames` lists the frames of each clip path."""

    documents: Sink
    clip_frames: Sink
    dead_letters: Sink


def start_highlights(
    messages: DataFrame,
    archive: Files,
    sinks: HighlightSinks,
    run: Run,
    span: ClipSpan = ClipSpan(),
    decoder: Decoder | None = None,
) -> StreamingQuery:
    """Run `consume_alerts` with frames read from `archive`."""

    def load_frames(clips: DataFrame) -> DataFrame:
        return decode_usable_frames(
            prune_to_clips(
                archive.read(clips.sparkSession, schemas.FRAME_RECORDS_SCHEMA), clips
            ),
            decoder,
        )

    return consume_alerts(messages, load_frames, sinks, run, span)


def consume_alerts(
    messages: DataFrame,
    load_frames: Callable[[DataFrame], DataFrame],
    sinks: HighlightSinks,
    run: Run,
    span: ClipSpan,
) -> StreamingQuery:
    """Write a document for each alert. `load_frames` must return at least the usable frames of the given clips.

    On a live stream, each message is first buffered until the rest of its clip has been recorded, plus `run.quiet_ms`.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        alerts = accepted(batch)
        index = FootageIndex(load_frames(deduplicate_clips(alerts, span)), span)
        located_clips = index.locate(alerts).checkpoint()
        write_all(
            batch_id,
            (sinks.documents, build_highlight_documents(alerts, located_clips)),
            (
                sinks.clip_frames,
                index.frames_of(located_clips).select(*_CLIP_FRAME_COLUMNS),
            ),
            (sinks.dead_letters, dead_letters(batch)),
        )

    def cache_and_write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            write_batch(batch, batch_id)

    if run.is_live:
        return BufferedJob(
            parse_alerts(messages),
            Buffer((), span.after_ms + run.quiet_ms),
            run,
            write_batch,
        ).start()
    return run.start(parse_alerts(messages), cache_and_write_batch)


def get_consumer_progress(
    spark: SparkSession, documents: Files, dead_letter_table: Files
) -> DataFrame:
    """Return the consumer's output counts and next offset for each partition of the alert topic."""
    written_documents = documents.read_written(spark, DOCUMENTS_SCHEMA).withColumn(
        "has_clip", F.col("clip_path").isNotNull()
    )
    processed = written_documents.unionByName(
        dead_letter_table.read_written(spark, schemas.ALERT_RECORDS_SCHEMA),
        allowMissingColumns=True,
    )
    return processed.groupBy("msg_partition").agg(
        F.count("has_clip").alias("n_documents"),
        F.count_if(~F.col("has_clip")).alias("n_without_clip"),
        F.count_if(F.col("has_clip").isNull()).alias("n_dead_letters"),
        (F.max("msg_offset") + 1).alias("next_offset"),
    )
