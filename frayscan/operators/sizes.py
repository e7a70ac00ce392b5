"""Estimate in-memory row sizes and partition by them.

File sizes are a poor proxy: images may compress 20:1 or not at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    NumericType,
    StringType,
    StructType,
)

from frayscan.operators.ordering import sort_and_index

TASK_BYTES = 128 << 20

_FIELD_OVERHEAD_BYTES = 8
_BYTES, _SEGMENT = "_bytes", "_segment"


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the number of partitions needed to keep each within about `TASK_BYTES`. Scans `df` once."""
    n_bytes = (
        df.agg(F.sum(_estimate_value_bytes(F.struct("*"), df.schema))).first()[0] or 0
    )
    return max(ceil(n_bytes / TASK_BYTES), 1)


def range_partition_by_size(
    df: DataFrame, order: Sequence[str], multiple: int = 1
) -> tuple[DataFrame, int]:
    """Sort `df` into range partitions of equal byte size, at most about `TASK_BYTES` each.

    `repartitionByRange` balances row counts, so a run of large images would all land in one task.
    Returns the sorted DataFrame and its partition count, which is divisible by `multiple` given enough rows.
    Eagerly scans `df` once.
    """
    row_sizes = df.select(
        *order, _estimate_value_bytes(F.struct("*"), df.schema).alias(_BYTES)
    ).checkpoint()
    segments, _ = sort_and_index(
        row_sizes, order, "_position", fewest=estimate_num_partitions(row_sizes)
    )
    boundaries = (
        _find_partition_boundaries(segments.select(*order, _BYTES), multiple)
        .select(*order)
        .collect()
    )  # One row per partition.
    partitioned = df.repartitionById(
        len(boundaries) + 1, _find_partition_index(boundaries, df.select(*order).schema)
    )
    return partitioned.sortWithinPartitions(*order), len(boundaries) + 1


def _find_partition_boundaries(row_sizes: DataFrame, multiple: int) -> DataFrame:
    """Return the last row of each target partition except the final one.

    `row_sizes` must be sorted and materialized, with each row's size in `_BYTES`.
    """
    segments = row_sizes.withColumn(_SEGMENT, F.spark_partition_id())
    segment_bytes = dict(
        sorted(segments.groupBy(_SEGMENT).sum(_BYTES).collect())
    )  # One row per partition.
    segment_offsets = dict(
        zip(segment_bytes, accumulate(segment_bytes.values(), initial=0))
    )
    n_bytes = sum(segment_bytes.values()) or 1
    target_bytes = ceil(n_bytes / (multiple * ceil(n_bytes / (multiple * TASK_BYTES))))

    def filter_boundary_rows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bytes_seen = 0
        for batch in filter(len, batches):
            row_bytes = batch[_BYTES].to_numpy()
            end_offsets = (
                segment_offsets[batch[_SEGMENT][0].as_py()]
                + bytes_seen
                + row_bytes.cumsum()
            )
            bytes_seen += row_bytes.sum()
            yield batch.filter(
                (
                    end_offsets // target_bytes
                    > (end_offsets - row_bytes) // target_bytes
                )
                & (end_offsets < n_bytes)
            )

    return segments.mapInArrow(filter_boundary_rows, segments.schema)


def _find_partition_index(boundaries: Sequence[Row], key_schema: StructType) -> Column:
    """Count the sorted `boundaries` that are less than a row's sort key, using binary search."""
    if not boundaries:
        return F.lit(0)
    bounds = F.array(
        *(
            F.struct(
                *(
                    F.lit(v).cast(f.dataType).alias(f.name)
                    for v, f in zip(row, key_schema)
                )
            )
            for row in boundaries
        )
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(bounds, index + step) < F.struct(*key_schema.names),
            index + step,
        ).otherwise(index)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))]),
        F.lit(0),
        advance,
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    data_bytes = F.lit(0)
    if isinstance(data_type, StructType):
        data_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            data_bytes,
        )
    elif isinstance(data_type, StringType | BinaryType):
        data_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        data_bytes = F.array_size(value) * (
            4 if isinstance(data_type.elementType, FloatType) else _FIELD_OVERHEAD_BYTES
        )
    elif isinstance(data_type, ArrayType):
        data_bytes = F.aggregate(
            value,
            data_bytes.cast("long"),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    return F.coalesce(data_bytes.cast("long"), F.lit(0)) + _FIELD_OVERHEAD_BYTES
