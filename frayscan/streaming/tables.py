"""Strategies for updating a Parquet table from micro-batches, all idempotent under batch replay."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from frayscan.jobs.upkeep import compact_archive
from frayscan.operators.ordering import get_last_n_per_key
from frayscan.session import cached
from frayscan.sources import storage
from frayscan.sources.archives import Archive
from frayscan.sources.endpoints import Files, Schema, empty_dataframe

_VERSIONS_TO_RETAIN = 3

# With two-second batches, compact every ten minutes and start a new series every day. The grace period is how long
# readers may keep using files that have been replaced.
BATCHES_PER_COMPACTION = 300
_BATCHES_PER_SERIES = 43_200
READER_GRACE_PERIOD_SECONDS = 60


class Compacting:
    """Appends batches to an archive and compacts it every `interval` batches to limit the number of small files."""

    def __init__(
        self,
        archive: Archive,
        interval: int = BATCHES_PER_COMPACTION,
        grace_seconds: float = READER_GRACE_PERIOD_SECONDS,
    ) -> None:
        self.archive = archive
        self._interval = interval
        self._grace_seconds = grace_seconds

    @classmethod
    def at(cls, path: str, **settings: float) -> Compacting:
        """Create a sink for rows of any schema, tagged with their `batch_id`.

        Do not use its output as a streaming source: the stream would reprocess compacted files.
        """
        return cls(Archive(path, column="series", order=["batch_id"]), **settings)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        if self.archive.column not in df.columns:
            series = F.lit(batch_id // _BATCHES_PER_SERIES)
            df = df.withColumns(
                {
                    "batch_id": F.lit(batch_id).cast("bigint"),
                    self.archive.column: series,
                }
            )
        self.archive.write_batch(df, batch_id)
        if (batch_id + 1) % self._interval == 0:
            compact_archive(df.sparkSession, self.archive, sweep=False)
        self.archive.sweep(df.sparkSession, self._grace_seconds)


class SnapshotTable:
    """A table that every batch rewrites in full, suitable when nearly all rows change in each batch.

    Readers see the latest committed version, and a replayed batch restarts from the version preceding its own.
    """

    def __init__(self, folder: Files) -> None:
        self._folder = folder
        self._written: deque[int] = deque()

    def latest_id(self, spark: SparkSession, before: int | None = None) -> int | None:
        names = storage.list_child_names(spark, self._folder.path)
        batch_ids = [
            int(name.removeprefix("batch_id="))
            for name in names
            if name.startswith("batch_id=")
        ]
        candidates = sorted(
            (batch_id for batch_id in batch_ids if before is None or batch_id < before),
            reverse=True,
        )
        return next(
            (
                batch_id
                for batch_id in candidates
                if storage.is_committed(spark, self._version(batch_id).path)
            ),
            None,
        )

    def read(
        self, spark: SparkSession, schema: Schema, before: int | None = None
    ) -> DataFrame:
        """Read the latest version, or the latest one preceding batch `before`. Return an empty DataFrame if none exists."""
        batch_id = self.latest_id(spark, before)
        return (
            empty_dataframe(spark, schema)
            if batch_id is None
            else self._version(batch_id).read(spark, schema)
        )

    def save(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's version and return it as read from storage. Old versions written by this run are deleted."""
        spark = df.sparkSession
        version = self._version(batch_id)
        if not storage.is_committed(spark, version.path):
            self._written.append(batch_id)
        self._folder.write_batch(df, batch_id)
        while len(self._written) > _VERSIONS_TO_RETAIN:
            storage.remove(spark, self._version(self._written.popleft()).path)
        return version.read(spark, df.schema)

    def _version(self, batch_id: int) -> Files:
        return self._folder / f"batch_id={batch_id}"


class UpsertTable:
    """A partitioned table with one row per key, where each batch rewrites only the affected partitions.

    `merge` reduces any mix of existing and new rows to one per key, and `partition` must depend only on the key.
    Merged partitions are staged first, so a crash while they are being swapped in loses no data.
    """

    def __init__(
        self,
        table: Files,
        staging: SnapshotTable,
        merge: Callable[[DataFrame], DataFrame],
        **partition: Column,
    ) -> None:
        self._table = table
        self._staging = staging
        self._merge = merge
        [(self._column, self._partition)] = partition.items()

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        with cached(self._merged(df)) as changes:
            affected_partitions = [
                value for [value] in changes.select(self._column).distinct().collect()
            ]  # One row per partition.
            existing = self._table.read_written(df.sparkSession, changes.schema)
            combined = (
                existing.filter(F.col(self._column).isin(affected_partitions))
                .unionByName(changes)
                .drop(self._column)
            )
            staged = self._staging.save(self._merged(combined), batch_id)
        self._table.replace_partitions(staged, self._column)

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._merge(df).withColumn(self._column, self._partition)


class MergeOnReadTable:
    """Wraps `UpsertTable` for many small batches: each appends to `log`, which is merged in every `interval` batches.

    Readers merge the base table with the log, so `merge` must be idempotent: it may see the same row twice.
    """

    def __init__(self, table: UpsertTable, log: Files, interval: int) -> None:
        self._table = table
        self._log = log
        self._interval = interval
        self._logged: list[str] = []

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch to the log or merge it into the table. Log entries written by this run are deleted once merged."""
        spark = df.sparkSession
        entry_path = (self._log / f"batch_id={batch_id}").path
        if (batch_id + 1) % self._interval:
            self._logged += [] if storage.exists(spark, entry_path) else [entry_path]
            self._log.write_batch(df, batch_id)
            return
        logged_changes = self._log.read_written(
            spark, StructType([*df.schema.fields, StructField("batch_id", LongType())])
        )
        recent_changes = logged_changes.filter(
            F.col("batch_id") > batch_id - self._interval
        ).drop("batch_id")
        self._table.write_batch(df.unionByName(recent_changes), batch_id)
        while self._logged:
            storage.remove(spark, self._logged.pop())


def read_change_log(
    spark: SparkSession, log: Files, schema: str, keys: Sequence[str]
) -> DataFrame:
    """Return the latest row per key from an append-only log of each batch's changes, the cheapest layout to write."""
    return get_last_n_per_key(
        log.read_written(spark, f"{schema}, batch_id bigint"), keys, ["batch_id"]
    ).drop("batch_id")
