"""Run configuration for streaming queries, and shared helpers for processing micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from frayscan.defaults import ALLOWED_LATENESS_MS, TRIGGER_INTERVAL
from frayscan.session import cached, default_settings, run_concurrently
from frayscan.sources import storage
from frayscan.sources.backlogs import Backlog, StreamInput
from frayscan.sources.endpoints import (
    Database,
    Files,
    DeduplicatingSink,
    Schema,
    Sink,
    Source,
    Topic,
)
from frayscan.streaming.tables import SnapshotTable

BatchHandler = Callable[[DataFrame, int], None]
Route = tuple[Sink, Callable[[DataFrame], DataFrame]]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.ui.explainMode": "simple",
}


@dataclass(frozen=True)
class Run:
    """Starts streaming queries with a given checkpoint location, trigger and allowed lateness.

    By default it runs in backlog mode: it processes all available data, treats nothing as late, and stops. That marks
    the end of the input, so later data starts from empty buffers, unless `expects_more` is set, in which case pending
    rows stay buffered. With a `trigger` it runs live, and buffered rows are flushed once their camera has been idle for
    `quiet_ms`. Restarting with the same `checkpoint` resumes where the last run ended.
    """

    checkpoint: str
    trigger: str | None = None
    lateness_ms: int | None = None
    quiet_ms: int = ALLOWED_LATENESS_MS
    expects_more: bool = False

    @classmethod
    def live(
        cls,
        checkpoint: str,
        trigger: str = TRIGGER_INTERVAL,
        lateness_ms: int = ALLOWED_LATENESS_MS,
    ) -> Run:
        return cls(checkpoint, trigger, lateness_ms, quiet_ms=lateness_ms)

    @property
    def is_live(self) -> bool:
        return self.trigger is not None

    def feed(
        self, spark: SparkSession, source: Source, schema: Schema, spread: bool = False
    ) -> StreamInput:
        """Read `source` as a stream, or as a `Backlog` with lookahead if all of its data is available up front."""
        incremental_marker_path = f"{self.checkpoint}/in-parts"
        if self.expects_more:
            storage.make_folder(spark, incremental_marker_path)
        if (
            self.is_live
            or isinstance(source, Topic)
            or storage.exists(spark, incremental_marker_path)
        ):
            return source.read_stream(spark, schema, spread)
        return Backlog.of(spark, source, schema, spread)

    def stage(self, name: str) -> Run:
        """Return a copy of this runner for one of several queries, each of which needs its own checkpoint."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def carried(self, name: str) -> SnapshotTable:
        """Return a table, stored under the checkpoint, for passing state from one micro-batch to the next."""
        return SnapshotTable(Files(self.checkpoint) / "carried" / name)

    def receipted(self, sink: Sink, name: str) -> Sink:
        """Guard `sink` against batch replays using commit markers under the checkpoint. File sinks are already idempotent."""
        return (
            DeduplicatingSink(sink, f"{self.checkpoint}/receipts/{name}")
            if isinstance(sink, Topic | Database)
            else sink
        )

    def start(
        self, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        session_aqe_setting = stream.sparkSession.conf.get(_AQE_ENABLED_KEY)

        def handle_with_aqe(batch: DataFrame, batch_id: int) -> None:
            # Spark disables AQE for stateful streams, but batch jobs downstream of the stateful operator can use it.
            conf = batch.sparkSession.conf
            stream_aqe_setting = conf.get(_AQE_ENABLED_KEY)
            conf.set(_AQE_ENABLED_KEY, session_aqe_setting)
            try:
                handler(batch, batch_id)
            finally:
                conf.set(_AQE_ENABLED_KEY, stream_aqe_setting)

        writer = stream.writeStream.outputMode(mode).foreachBatch(handle_with_aqe)
        return self.start_writer(stream.sparkSession, writer)

    def start_writer(
        self, spark: SparkSession, writer: DataStreamWriter
    ) -> StreamingQuery:
        triggered_writer = (
            writer.trigger(processingTime=self.trigger)
            if self.trigger
            else writer.trigger(availableNow=True)
        )
        # The checkpoint fixes the number of state partitions permanently, and each one adds overhead to every batch.
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        with default_settings(spark, _STREAM_SETTINGS | shuffle_settings):
            return triggered_writer.option(
                "checkpointLocation", self.checkpoint
            ).start()

    def watermarked(self, stream: DataFrame, time_column: str) -> DataFrame:
        if self.lateness_ms is None:
            return stream
        return stream.withWatermark(time_column, f"{self.lateness_ms} milliseconds")


def await_all(*queries: StreamingQuery) -> None:
    """Wait for interdependent queries to terminate. If one fails, stop the others."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def write_all(batch_id: int, *outputs: tuple[Sink | None, DataFrame]) -> None:
    """Write several outputs of a micro-batch concurrently, skipping those that have no sink."""
    writes = [
        partial(sink.write_batch, df, batch_id)
        for sink, df in outputs
        if sink is not None
    ]
    run_concurrently(outputs[0][1].sparkSession, *writes)


def fan_out(*routes: Route) -> BatchHandler:
    """Return a handler that computes a micro-batch once, then applies each route's transform and writes to its sink."""

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch, at_once=True):
            write_all(
                batch_id, *((sink, transform(batch)) for sink, transform in routes)
            )

    return handle_batch


def pre_deduplicate(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch, as a map-side step before `dropDuplicates`.

    Streaming `dropDuplicates` shuffles every row, so a message that is resent indefinitely would overload one task.
    """

    def is_first_occurrence(key_structs: pa.Array) -> pa.Array:
        indexed = pa.Table.from_struct_array(key_structs).append_column(
            "_row", pa.array(np.arange(len(key_structs)))
        )
        first_rows = indexed.group_by(list(keys), use_threads=False).aggregate(
            [("_row", "min")]
        )
        return pa.array(
            np.isin(np.arange(len(key_structs)), first_rows["_row_min"].to_numpy())
        )

    return stream.filter(
        F.arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(
            F.struct(*keys)
        )
    )
