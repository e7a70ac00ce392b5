"""Order-dependent operations that tolerate data skew, such as one key holding a third of all rows.

`Window.partitionBy(key).orderBy(...)` sends all of a key's rows to one task. Here rows are range-partitioned on
the key and the sort columns together, which splits a hot key into evenly sized segments, even if its timestamps
are all equal. Each segment is processed independently, and only its totals are propagated to later segments.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]
RunningAggregate = tuple[Callable[[str], Column], Column]

_SEGMENT_COL = "_segment"
_ROW_INDEX_COL = "_row"


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return F.monotonically_increasing_id() % (1 << 33)


def with_global_index(df: DataFrame, order_by: SortOrder, index_col: str) -> DataFrame:
    """Add a zero-based global row index sorted by `order_by`, which must have no ties. Eagerly reads `df` twice."""
    return sort_and_index(df, order_by, index_col)[0]


def sort_and_index(
    df: DataFrame, order_by: SortOrder, index_col: str, fewest: int = 1
) -> tuple[DataFrame, list[int]]:
    """Like `with_global_index`, but also return the start index of each partition.

    The partitions are consecutive sorted segments. For wide rows, `fewest` sets a minimum number of segments,
    which applies even if the session has fewer shuffle partitions.
    """
    sorted_df, has_multiple_segments = _sort_into_segments(df, order_by, fewest)
    sizes = (
        dict(sorted_df.groupBy(_SEGMENT_COL).count().collect())
        if has_multiple_segments
        else {}
    )  # One row per partition.
    offsets = list(
        accumulate(
            (sizes.get(segment, 0) for segment in range(max(sizes, default=0))),
            initial=0,
        )
    )
    segment_offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        F.col(_SEGMENT_COL)
    ]
    return (
        sorted_df.withColumn(index_col, segment_offset + F.col(_ROW_INDEX_COL)).drop(
            _SEGMENT_COL, _ROW_INDEX_COL
        ),
        offsets,
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same key. They are null for each key's first row.

    Each aggregate is a pair of `F.sum`, `F.min` or `F.max` and the column to aggregate. Eagerly reads `df` twice.
    """
    sorted_df, has_multiple_segments = _sort_into_segments(df, [*keys, *order_by])
    values = sorted_df.withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )

    def aggregate_preceding(window: Window) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding_window)
            for name, (agg_fn, _) in aggregates.items()
        }

    if has_multiple_segments:
        totals = values.groupBy(*keys, _SEGMENT_COL).agg(
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
        )
        # Seed each segment with a row that aggregates all earlier segments. Its row index is null, so it sorts first.
        seed_rows = totals.withColumns(
            aggregate_preceding(Window.partitionBy(*keys).orderBy(_SEGMENT_COL))
        )
        values = values.unionByName(seed_rows, allowMissingColumns=True)
    aggregated = values.withColumns(
        aggregate_preceding(
            Window.partitionBy(*keys, _SEGMENT_COL).orderBy(_ROW_INDEX_COL)
        )
    )
    return aggregated.filter(F.col(_ROW_INDEX_COL).isNotNull()).drop(
        _SEGMENT_COL, _ROW_INDEX_COL
    )


def get_last_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the last `n` rows per key. Spark also applies the limit before the shuffle, so hot keys cause no skew."""
    descending_window = Window.partitionBy(*keys).orderBy(
        *(F.desc(column) for column in order_by)
    )
    return (
        df.withColumn(_ROW_INDEX_COL, F.row_number().over(descending_window))
        .filter(F.col(_ROW_INDEX_COL) <= n)
        .drop(_ROW_INDEX_COL)
    )


def _sort_into_segments(
    df: DataFrame, order_by: SortOrder, fewest: int = 1
) -> tuple[DataFrame, bool]:
    """Return the range-partitioned, sorted DataFrame and whether Spark split it into more than one segment.

    Range boundaries are sampled, so the result is checkpointed to ensure every later read sees the same segments.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    partition_count_args = [n_cores * ceil(fewest / n_cores)] if fewest > 1 else []
    sorted_df = df.repartitionByRange(
        *partition_count_args, *order_by
    ).sortWithinPartitions(*order_by)
    checkpointed = sorted_df.withColumns(
        {_SEGMENT_COL: F.spark_partition_id(), _ROW_INDEX_COL: row_index_in_partition()}
    ).checkpoint()
    if checkpointed.rdd.getNumPartitions() > 1:
        return checkpointed, True
    return (
        checkpointed.coalesce(1),
        False,
    )  # Spark skips later shuffles once it knows there is a single partition.
