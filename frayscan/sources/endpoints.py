"""Sources and sinks: file-based tables, Kafka topics, and databases accessed through a Spark connector.

Messages use the same `msg_...` columns in files and in Kafka, so a job runs unchanged on either.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from math import ceil

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from frayscan.session import force_evaluation
from frayscan.sources import storage

Schema = str | StructType

# Default micro-batch size limits for file and Kafka sources. Source options override them.
_BATCH_BYTES_PER_CORE = 256 << 20
_BATCH_MESSAGES_PER_CORE = 5_000

# Lower limit for jobs that shuffle full images, which can decompress to 20x their on-disk size.
_SHUFFLED_BYTES_PER_CORE = 8 << 20

# Spark's minimum input split size, and the smallest input worth a task (about 1,000 small compressed images).
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10

# Spark replays only a stream's last micro-batch, so a few commit markers are enough.
_COMMIT_MARKERS_TO_RETAIN = 3

# Producer settings: acknowledged by all replicas, idempotent, in order, compressed and batched.
_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.max.in.flight.requests.per.connection": "1",
    "kafka.compression.type": "zstd",
    "kafka.linger.ms": "30",
    "kafka.batch.size": "262144",
}


@dataclass(frozen=True)
class Files:
    """A table stored as a single file or a directory of files."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __truediv__(self, name: str) -> Files:
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    def with_options(self, **options: str) -> Files:
        return replace(self, options={**options, **self.options})

    def read(
        self, spark: SparkSession, schema: Schema, spread: bool = False
    ) -> DataFrame:
        """Read the table. Set `spread` to repartition small inputs before expensive per-row processing."""
        df = (
            spark.read.format(self.format)
            .options(**self.options)
            .schema(schema)
            .load(self.path)
        )
        return self.spread(df) if spread else df

    def read_written(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read exactly the columns in `schema`, returning an empty DataFrame if the table does not exist yet."""
        if not storage.exists(spark, self.path):
            return empty_dataframe(spark, schema)
        return self.read(spark, schema).select(_as_struct(schema).names)

    def read_stream(
        self, spark: SparkSession, schema: Schema, spread: bool = False
    ) -> DataFrame:
        """Stream the table's files as they arrive, oldest first, in micro-batches of bounded size."""
        reader = spark.readStream.format(self.format).option(
            "recursiveFileLookup", "true"
        )
        if "maxFilesPerTrigger" not in self.options:
            reader = reader.option(
                "maxBytesPerTrigger",
                _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
            )
        df = reader.options(**self.options).schema(schema).load(_as_glob(self.path))
        return self.spread(df) if spread else df

    def in_small_batches(self, spark: SparkSession) -> Files:
        """Lower the micro-batch size limit for streams that shuffle full images, unless the options already set one."""
        if "maxFilesPerTrigger" in self.options:
            return self
        max_bytes = _SHUFFLED_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        return self.with_options(maxBytesPerTrigger=str(max_bytes))

    def create(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write `df` as a new table and read it back. Fails if the path already exists."""
        self._writer(df).partitionBy(list(partition_by)).save(self.path)
        return self.read(df.sparkSession, df.schema).select(
            [f"`{c.replace('`', '``')}`" for c in df.columns]
        )

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").save(self.path)

    def replace_partitions(self, df: DataFrame, partition_col: str) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        writer = self._writer(df.hint("rebalance", partition_col)).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(partition_col).mode("overwrite").save(self.path)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch exactly once to its own directory, skipping the write if it is already committed."""
        batch_path = (self / f"batch_id={batch_id}").path
        if storage.is_committed(df.sparkSession, batch_path):
            force_evaluation(
                df
            )  # Upstream stateful operators commit their state only when the batch is consumed.
        else:
            self._writer(df).mode("overwrite").save(batch_path)

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition `df` only if the table has fewer input splits than cores and enough data to justify more tasks."""
        cores = df.sparkSession.sparkContext.defaultParallelism
        n_splits = total_bytes = 0
        for size in storage.iter_file_sizes(df.sparkSession, self.path):
            n_splits = n_splits + ceil(size / _MIN_SPLIT_BYTES)
            total_bytes = total_bytes + size
            if n_splits >= cores:
                return df
        n_partitions = min(ceil(total_bytes / _MIN_BYTES_PER_TASK), cores)
        key_cols = [
            column.name
            for column in df.schema
            if isinstance(column.dataType, (IntegralType, StringType))
        ]
        return (
            df.repartition(n_partitions, *key_cols) if n_partitions > n_splits else df
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.format).options(**self.options)
        return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


@dataclass(frozen=True)
class Topic:
    """A Kafka topic. Requires Spark's Kafka connector. Writes are at-least-once: a replayed micro-batch is resent."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def with_options(self, **options: str) -> Topic:
        return replace(self, options={**options, **self.options})

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read the messages currently retained in the topic."""
        return from_kafka(
            spark.read.format("kafka").options(**self._reader_options()).load(), schema
        )

    read_written = read

    def read_stream(
        self, spark: SparkSession, schema: Schema, spread: bool = False
    ) -> DataFrame:
        """Stream bounded batches from the earliest offset unless `options` override it. `spread` splits large partitions."""
        cores = spark.sparkContext.defaultParallelism
        reader = spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", _BATCH_MESSAGES_PER_CORE * cores
        )
        if spread:
            reader = reader.option("minPartitions", cores)
        return from_kafka(reader.options(**self._reader_options()).load(), schema)

    def in_small_batches(self, spark: SparkSession) -> Topic:
        """Return the topic unchanged. Batches are capped by message count, so they are small at any compression ratio."""
        return self

    def append(self, df: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **_PRODUCER_OPTIONS,
        }
        to_kafka(df).write.format("kafka").options(**{**options, **self.options}).save()

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        self.append(df)

    def _reader_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }


@dataclass(frozen=True)
class Database:
    """A table or collection written via a connector such as `jdbc` or `mongodb`. Replayed batches are appended again."""

    format: str
    options: Mapping[str, str] = field(repr=False)

    def append(self, df: DataFrame) -> None:
        df.write.format(self.format).options(**self.options).mode("append").save()

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        self.append(df)


class DeduplicatingSink:
    """A wrapper for a Kafka or database sink that skips micro-batches it has already fully written.

    While one of a job's sinks is down, every restart replays the same batch, which would duplicate it in the other
    sinks. A commit marker in `folder` prevents this. Only a crash during the write itself can still produce duplicates.
    """

    def __init__(self, sink: Topic | Database, folder: str) -> None:
        self._sink, self._folder = sink, folder
        self._issued: deque[str] = deque()

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write the batch unless its commit marker exists, then prune old markers created by this run."""
        spark = df.sparkSession
        marker_path = f"{self._folder}/{batch_id}"
        if storage.exists(spark, marker_path):
            force_evaluation(df)
            return
        self._sink.write_batch(df, batch_id)
        storage.write_bytes(spark, marker_path, b"")
        self._issued.append(marker_path)
        while len(self._issued) > _COMMIT_MARKERS_TO_RETAIN:
            storage.remove(spark, self._issued.popleft())


Source = Files | Topic
Sink = Files | Topic | Database | DeduplicatingSink


def from_kafka(df: DataFrame, schema: Schema) -> DataFrame:
    """Rename and cast the Kafka connector's columns to the `msg_...` columns of `schema`."""
    fields = _as_struct(schema).fields
    return df.select(
        [
            F.col(f.name.removeprefix("msg_")).cast(f.dataType).alias(f.name)
            for f in fields
        ]
    )


def to_kafka(df: DataFrame) -> DataFrame:
    """Map `msg_...` columns to the Kafka sink's columns, or serialize rows as JSON if there is no `msg_value`.

    The timestamp is omitted because the connector sets it.
    """
    if "msg_value" not in df.columns:
        return df.select(F.to_json(F.struct("*")).alias("value"))
    message_cols = [
        name for name in ("msg_key", "msg_value", "msg_headers") if name in df.columns
    ]
    return df.select(
        [F.col(name).alias(name.removeprefix("msg_")) for name in message_cols]
    )


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    null_cols = [
        F.lit(None).cast(f.dataType.simpleString()).alias(f.name)
        for f in _as_struct(schema).fields
    ]
    return spark.range(0).select(null_cols).limit(0)


def _as_struct(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _as_glob(path: str) -> str:
    """Return a glob that matches only `path`. File stream sources accept a directory or glob, but not a plain file."""
    parent, slash, name = re.sub(
        r"([\\*?\[\]{},])", r"\\\1", path.rstrip("/")
    ).rpartition("/")
    return f"{parent}{slash}{{{name}}}"
