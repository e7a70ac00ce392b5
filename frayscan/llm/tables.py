"""DataFrame utilities shared by the operators: document keys, intermediate tables, sampling and join size checks."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frayscan.session import configure_session, new_scratch_path
from frayscan.sources import storage

MAX_BROADCAST_BYTES = 32 << 20

_ROW_OVERHEAD_BYTES = 32

# Each Arrow batch sent to Python has several off-heap copies, and text batches reach Spark's default limit of 64 MB.
_ARROW_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def configure_text_session(spark: SparkSession) -> SparkSession:
    """Apply `configure_session` and use small Arrow batches, unless the session already sets a batch size limit."""
    if spark.conf.get(_ARROW_BATCH_LIMIT[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_LIMIT)
    return configure_session(spark)


class ScratchStore:
    """Context manager for intermediate tables in the shared checkpoint directory, where they survive executor loss.

    The tables are deleted on exit, so any result needed afterwards must be checkpointed inside the `with` block.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = configure_text_session(spark)
        self._folder = new_scratch_path(spark, purpose)
        self._numbers = count()

    def __enter__(self) -> ScratchStore:
        return self

    def __exit__(self, *_: object) -> None:
        storage.remove(self._spark, self._folder)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` to Parquet and read it back, truncating its lineage."""
        path = f"{self._folder}/{next(self._numbers)}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def document_key() -> Column:
    """Return a key that identifies a document and sorts by id. It is never null, so it is safe to use as a join key."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def get_unused_column_name(*dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_helper{suffix}") not in existing_names
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column."""
    temp_name = get_unused_column_name(docs)
    return _flatten_struct(docs.withColumn(temp_name, struct_col), temp_name)


def join_document_results(
    docs: DataFrame,
    results_df: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join the materialized `results_df`, which must have at most one row per document `key`, onto `docs`."""
    temp_name = get_unused_column_name(docs, results_df)
    nested_df = results_df.select(F.struct("*").alias(temp_name)).hint(
        choose_join_strategy(results_df, max_broadcast_bytes)
    )
    joined_df = docs.join(nested_df, document_key() == F.col(temp_name)["key"], "left")
    return _flatten_struct(
        joined_df.withColumn(temp_name, F.col(temp_name).dropFields("key")), temp_name
    )


def with_group_aggregate(df: DataFrame, key: str, aggregate: Column) -> DataFrame:
    """Add a per-group aggregate to every row using a join, since a window would send a skewed key to a single task."""
    # Spark only splits skewed join keys if neither side is still being aggregated in the same stage as the join.
    return df.join(df.groupBy(key).agg(aggregate).hint("rebalance"), key)


def choose_join_strategy(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> str:
    """Return the join hint for a materialized `df` of any schema: broadcast if its measured size fits, else sort-merge."""
    overhead_bytes = df.count() * _ROW_OVERHEAD_BYTES
    if overhead_bytes > max_bytes:
        return "merge"
    data_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return "broadcast" if overhead_bytes + data_bytes <= max_bytes else "merge"


def with_join_hint(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    return df.hint(choose_join_strategy(df, max_bytes))


def sample_texts(docs: DataFrame, size: int) -> DataFrame:
    """Sample about `size` distinct documents (all, if fewer) as `draw` and `text`, independently of partitioning."""
    hash_range = 1 << 62
    cutoff = min(hash_range * size // max(docs.count(), 1), hash_range)
    hashed_df = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(hash_range)).alias("draw"), "text"
    )
    return hashed_df.filter(F.col("draw") < cutoff).distinct()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would otherwise recompute it per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def remove_ranges(items: Column, ranges: Column) -> Column:
    """Remove the index ranges [`start`, `end`) from the array `items`. Ranges may overlap, but both bounds must ascend."""

    def slice_between_ranges(array: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), ranges["end"])
        ends = F.concat(ranges["start"], F.array(F.size(array)))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.slice(
                array, start + 1, F.greatest(end - start, F.lit(0))
            ),
        )

    return F.flatten(let(items, slice_between_ranges))


def count_covered_indexes(ranges: Column) -> Column:
    """Count the distinct indexes covered by `ranges`, which must be ordered as for `remove_ranges`."""
    non_overlapping_lengths = F.transform(
        ranges,
        lambda r, i: r["end"] - F.greatest(r["start"], F.get(ranges, i - 1)["end"]),
    )
    return F.aggregate(
        non_overlapping_lengths,
        F.lit(0).cast("long"),
        lambda total, length: total + length,
    )


def _flatten_struct(df: DataFrame, name: str) -> DataFrame:
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)
