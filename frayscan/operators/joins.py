"""Range joins, which Spark has no dedicated strategy for, and join hints based on measured size."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKET_COL = "_bucket"
_OVERSIZED_BUCKET = -(1 << 62)
_MAX_BROADCAST_BYTES = 32 << 20


def join_intervals(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    range_cols: tuple[str, str, str],
    bucket_size: int,
    max_buckets: int | None = None,
    heavy_points: bool = False,
) -> DataFrame:
    """Join rows on equal `keys` and `start <= point < end`; `range_cols` names those three columns in that order.

    Each interval is replicated to every bucket of `bucket_size` that it overlaps, which makes this an equi-join
    and spreads a hot key across buckets. With `max_buckets`, longer intervals go to a single overflow bucket that
    every point also joins to, so that an invalid length cannot explode the row count. With `heavy_points`, the
    replicated intervals are measured first and broadcast if small enough, which avoids shuffling the points.
    """
    start, point, end = map(F.col, range_cols)
    first_bucket = F.floor(start / bucket_size)
    last_bucket = F.floor((end - 1) / bucket_size)
    point_bucket = F.floor(point / bucket_size)
    interval_buckets = F.sequence(first_bucket, last_bucket)
    if max_buckets is not None:
        interval_buckets = F.when(
            last_bucket - first_bucket < max_buckets, interval_buckets
        ).otherwise(F.array(F.lit(_OVERSIZED_BUCKET)))
        point_bucket = F.explode(F.array(point_bucket, F.lit(_OVERSIZED_BUCKET)))
    bucketed_intervals = intervals.filter(start < end).withColumn(
        _BUCKET_COL, F.explode(interval_buckets)
    )
    bucketed_intervals = (
        broadcast_if_small(bucketed_intervals)
        if heavy_points
        else bucketed_intervals.hint("merge")
    )
    joined = bucketed_intervals.join(
        points.withColumn(_BUCKET_COL, point_bucket), [*keys, _BUCKET_COL]
    )
    return joined.filter((start <= point) & (point < end)).drop(_BUCKET_COL)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the measured size of `df` allows it, otherwise a sort-merge join.

    `df` should be materialized and contain only numeric and string columns. Spark's own choice is based on file
    sizes, and images compress about 20:1, so it would broadcast the image side instead.
    """
    return df.hint(
        "broadcast" if _measure_size_bytes(df) <= _MAX_BROADCAST_BYTES else "merge"
    )


def with_lookup_join_hint(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `broadcast_if_small`, for a join on mostly unique `keys` whose other side is too wide to sort.

    If `df` is too large to broadcast, use a shuffle hash join with enough partitions to keep each one within the
    broadcast size limit.
    """
    n_partitions = ceil(_measure_size_bytes(df) / _MAX_BROADCAST_BYTES)
    if n_partitions <= 1:
        return df.hint("broadcast")
    return df.repartition(
        max(n_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    ).hint("shuffle_hash")


def _measure_size_bytes(df: DataFrame) -> int:
    string_sizes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return df.agg(F.sum(sum(string_sizes, F.lit(16 * len(df.columns))))).first()[0] or 0
