"""The frame archive: a date-partitioned Parquet table that can be rewritten while a stream appends to it.

Each date partition contains `segment=<first>-<last>-<generation>g` directories. A micro-batch writes generation 0 under
its batch ID. A rewrite creates a new segment with a higher generation which, once committed, supersedes all older
segments in its batch ID range. Readers that use `Archive.read` never see missing or duplicate records.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frayscan.operators.frames import FRAME_ORDER
from frayscan.sources import storage
from frayscan.sources.endpoints import Files, Schema

_SEGMENT_COLUMN = "segment"


class Segment(NamedTuple):
    day: str
    first: int
    last: int
    generation: int

    @property
    def name(self) -> str:
        return f"{self.first}-{self.last}-{self.generation}g"

    def replaces(self, other: Segment) -> bool:
        covers_range = (
            self.day == other.day
            and self.first <= other.first
            and other.last <= self.last
        )
        return covers_range and self.generation > other.generation


@dataclass(frozen=True)
class Archive(Files):
    """A segmented, date-partitioned table. Also reads unsegmented tables of frame records.

    Override `column` (the partition column) and `order` (the sort order of compacted files) for other record types.
    An instance deletes only the directories it wrote itself. Superseded directories from earlier runs stay on disk
    and are ignored on read; `obsolete_folders` lists them for external cleanup.
    """

    column: str = "frame_date"
    order: Sequence[str] = FRAME_ORDER
    _written: set[Segment] = field(default_factory=set, repr=False, compare=False)
    _replaced_at: dict[Segment, float] = field(
        default_factory=dict, repr=False, compare=False
    )

    def read(
        self, spark: SparkSession, schema: Schema, spread: bool = False
    ) -> DataFrame:
        df = super().read(spark, schema)
        if _SEGMENT_COLUMN in df.columns:
            obsolete_keys = [
                f"{segment.day}/{segment.name}" for segment in self._inventory(spark)[1]
            ]
            df = df.filter(
                ~F.concat_ws("/", self.column, _SEGMENT_COLUMN).isin(obsolete_keys)
            ).drop(_SEGMENT_COLUMN)
        return self.spread(df) if spread else df

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch partitioned by `column`. Each date commits atomically; a replay writes only missing dates."""
        spark = df.sparkSession
        segment = Segment("", batch_id, batch_id, 0)
        may_be_replay = not any(s.last < batch_id for s in self._written)
        committed_days = (
            [s.day for s in self._inventory(spark)[0] if s.first <= batch_id <= s.last]
            if may_be_replay
            else []
        )
        committed_days += [s.day for s in self._written if s.last == batch_id]
        pending_df = df.filter(
            ~F.col(self.column).cast("string").isin(committed_days)
        ).withColumn(_SEGMENT_COLUMN, F.lit(segment.name))
        writer = self.with_options(
            compression="zstd", partitionOverwriteMode="dynamic"
        )._writer(pending_df)
        writer.partitionBy(self.column, _SEGMENT_COLUMN).mode("overwrite").save(
            self.path
        )
        candidates = (
            segment._replace(day=day)
            for day in self._days(spark)
            if day not in committed_days
        )
        self._written.update(
            s for s in candidates if storage.exists(spark, self.folder_of(s))
        )

    def days(self, spark: SparkSession) -> dict[str, list[Segment]]:
        """Return the active segments for each date, oldest first."""
        return {
            day: list(group)
            for day, group in groupby(
                self._inventory(spark)[0], lambda segment: segment.day
            )
        }

    def folder_of(self, segment: Segment) -> str:
        return (
            f"{self.path}/{self.column}={segment.day}/{_SEGMENT_COLUMN}={segment.name}"
        )

    def read_segments(
        self, spark: SparkSession, segments: Sequence[Segment]
    ) -> DataFrame:
        return spark.read.parquet(*map(self.folder_of, segments))

    def replace(self, segments: Sequence[Segment], df: DataFrame) -> None:
        """Replace consecutive `segments` of a single date with a new segment containing `df`."""
        spark, day = df.sparkSession, segments[0].day
        generation = (
            max(segment.generation for segment in self._segments(spark, day)) + 1
        )
        new_segment = Segment(day, segments[0].first, segments[-1].last, generation)
        Files(self.folder_of(new_segment)).with_options(compression="zstd").create(df)
        self._written.add(new_segment)
        self._replaced_at.update(
            dict.fromkeys(self._written.intersection(segments), time.monotonic())
        )
        self._written.difference_update(segments)

    def sweep(self, spark: SparkSession, grace_seconds: float = 0) -> None:
        """Delete superseded segments written by this instance. The grace period lets in-flight reads finish."""
        for segment, replaced_at in list(self._replaced_at.items()):
            if time.monotonic() >= replaced_at + grace_seconds:
                storage.remove(spark, self.folder_of(segment))
                del self._replaced_at[segment]

    def obsolete_folders(self, spark: SparkSession) -> list[str]:
        """List superseded and uncommitted segment directories. They are safe to delete while no rewrite is running."""
        return list(map(self.folder_of, self._inventory(spark)[1]))

    def _inventory(self, spark: SparkSession) -> tuple[list[Segment], list[Segment]]:
        """Return the active segments and the obsolete (superseded or uncommitted) segments."""
        all_segments = sorted(
            segment
            for day in self._days(spark)
            for segment in self._segments(spark, day)
        )
        rewrites = [
            s
            for s in all_segments
            if s.generation and storage.is_committed(spark, self.folder_of(s))
        ]
        committed = (
            segment
            for segment in all_segments
            if not segment.generation or segment in rewrites
        )
        active = {
            segment
            for segment in committed
            if not any(rewrite.replaces(segment) for rewrite in rewrites)
        }
        return sorted(active), [
            segment for segment in all_segments if segment not in active
        ]

    def _days(self, spark: SparkSession) -> list[str]:
        return _list_partition_values(spark, self.path, self.column)

    def _segments(self, spark: SparkSession, day: str) -> list[Segment]:
        names = _list_partition_values(
            spark, f"{self.path}/{self.column}={day}", _SEGMENT_COLUMN
        )
        return [
            Segment(day, *map(int, name.removesuffix("g").split("-"))) for name in names
        ]


def _list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    return [
        name.partition("=")[2]
        for name in storage.list_child_names(spark, path)
        if name.startswith(f"{column}=")
    ]
