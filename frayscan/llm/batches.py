"""Arrow batch helpers for applying Python functions to text in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from frayscan.llm.tables import configure_text_session, with_struct_fields

# Keep chunks small: processing text uses many times its size in memory.
_CHUNK_BYTES = 1 << 20


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def map_texts(
    docs: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema_ddl: str,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns declared in `schema_ddl` to `docs` without a shuffle.

    `func` maps a list of UTF-8 texts to one tuple per text. It also receives the corresponding rows of each column in
    `extra_cols` as Arrow arrays.
    """
    configure_text_session(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def apply(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for chunk_slice in _iter_chunk_slices(texts):
            results = func(
                texts[chunk_slice].to_pylist(),
                *(array[chunk_slice] for array in extra_arrays),
            )
            chunks.append(pa.array(list(results), arrow_type))
        return pa.concat_arrays(chunks)

    # Mark as nondeterministic: Spark evaluates a deterministic UDF twice if its result is both filtered and selected.
    return with_struct_fields(
        docs, F.arrow_udf(apply, schema).asNondeterministic()(text_bytes(), *extra_cols)
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """Yield the first column of `batches` as lists of roughly 1 MB each."""
    for batch in batches:
        for chunk_slice in _iter_chunk_slices(batch[0]):
            yield batch[0][chunk_slice].to_pylist()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by `keys` so that no group spans two batches. The caller must limit group size."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        last_group_start = int(group_starts(table, keys).max(initial=0))
        if last_group_start:
            yield table[:last_group_start]
        pending = table[last_group_start:]
    if pending:
        yield pending


def group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal values in the numeric columns `keys`."""
    is_group_start = np.arange(len(table)) == 0
    for key in keys:
        values = table[key].to_numpy()
        is_group_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_group_start)


def groups(table: pa.Table, keys: Sequence[str]) -> Iterator[pa.Table]:
    for start, end in pairwise([*group_starts(table, keys), len(table)]):
        yield table[start:end]


def _iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _CHUNK_BYTES
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(texts)]
    ):
        yield slice(start, end)
