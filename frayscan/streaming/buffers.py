"""Stateful streaming jobs that buffer rows in Spark's state store until they are ready to emit."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from frayscan.session import cached, default_settings
from frayscan.sources import storage
from frayscan.sources.endpoints import Files
from frayscan.streaming.runs import BatchHandler, Run

TablePair = tuple[pa.Table, pa.Table]

_PACK_SCHEMA = "pack binary"

# Spark limits a stateful function's Arrow batches by row count only, so both the batches and the packs (serialized
# groups of rows) in them must be small.
_PACK_BYTES = 32 << 10
_SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "256"}

# Rows are routed in larger chunks, because each chunk shuffles a few rows for every key it contains.
_CHUNK_ROWS = 10_000
_CHUNK_BYTES = 16 << 20


class Buffer:
    """Buffering policy. By default, a key's rows are held until the key has been idle for `quiet_ms`.

    Rows that need no grouping stay unkeyed ("loose"), as do all rows when `keys` is empty. Unkeyed rows are stored in
    small packs as they were read, so they are distributed evenly across tasks and written to state only once.
    """

    def __init__(self, keys: Sequence[str], quiet_ms: int) -> None:
        self.keys, self.quiet_ms = keys, quiet_ms

    def route(self, rows: pa.Table) -> TablePair:
        """Split rows into (keyed, unkeyed) before the shuffle."""
        return (rows, rows[:0]) if self.keys else (rows[:0], rows)

    def settle(self, buffered: pa.Table, new_rows: pa.Table) -> TablePair:
        """Return (rows to emit, rows to keep buffered) when a key receives new rows."""
        return buffered[:0], pa.concat_tables([buffered, new_rows])

    def settle_loose(self, buffered: pa.Table, new_rows: pa.Table) -> TablePair:
        """Return (rows to emit, rows to keep buffered) for a chunk of unkeyed rows."""
        return buffered[:0], pa.concat_tables([buffered, new_rows])

    def flush(self, buffered: pa.Table) -> TablePair:
        """Return (rows to emit, rows to keep buffered) on state timeout or at the end of the input."""
        return buffered, buffered[:0]

    def patience_ms(self, buffered: pa.Table) -> int:
        return self.quiet_ms


@dataclass(frozen=True)
class BufferedJob:
    """Passes `stream` through `buffer` and calls `handle` with the rows emitted by each micro-batch.

    A batch writes state only for the keys it touches. On a live stream, processing-time timeouts flush the buffer.
    On a backlog, rows stay buffered until the end of the input, which only `run_to_end` signals.
    """

    stream: DataFrame
    buffer: Buffer
    run: Run
    handle: BatchHandler

    def start(self) -> StreamingQuery:
        def handle_if_nonempty(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                with default_settings(batch.sparkSession, _SMALL_ARROW_BATCH_SETTINGS):
                    n_emitted = batch.count()
                if n_emitted:
                    self.handle(batch, batch_id)

        return self.run.start(self._released(), handle_if_nonempty)

    def run_to_end(self) -> None:
        """Run until the query stops, then flush a backlog's remaining state unless `run.expects_more` is set."""
        query = self.start()
        query.awaitTermination()
        operators = query.lastProgress.stateOperators if query.lastProgress else []
        is_drained = operators and not any(
            operator.numRowsTotal for operator in operators
        )
        if not (self.run.is_live or self.run.expects_more or is_drained):
            spark = self.stream.sparkSession
            marker_id = len(storage.list_child_names(spark, self._ends.path)) + 1
            storage.write_bytes(
                spark, f"{self._ends.path}/{marker_id}", b"%d" % marker_id
            )
            self.start().awaitTermination()

    @property
    def _ends(self) -> Files:
        """End-of-input markers: one numbered file for each time the end of the input was signaled."""
        return Files(f"{self.run.checkpoint}/ends", "text")

    def _released(self) -> DataFrame:
        schema = self.stream.schema.toNullable()
        codec = _ArrowCodec(to_arrow_schema(schema))
        is_live = self.run.is_live
        packs = self.stream.mapInArrow(
            partial(_pack_batches, self.buffer, codec),
            f"key string, is_loose boolean, {_PACK_SCHEMA}",
        )
        timeout = (
            GroupStateTimeout.ProcessingTimeTimeout
            if is_live
            else GroupStateTimeout.EventTimeTimeout
        )
        grouped = (packs if is_live else self._with_ends(packs)).groupBy(
            "key", "is_loose"
        )
        update_fn = partial(_update_state, self.buffer, codec, is_live)
        return grouped.applyInPandasWithState(
            update_fn, _PACK_SCHEMA, _PACK_SCHEMA, "append", timeout
        ).mapInArrow(codec.unpack, schema)

    def _with_ends(self, packs: DataFrame) -> DataFrame:
        """Advance the watermark with end-of-input markers. Data rows have no event time, so none are dropped as late."""
        storage.make_folder(packs.sparkSession, self._ends.path)
        markers = self._ends.read_stream(packs.sparkSession, "value string")
        ticks = markers.select(
            F.timestamp_seconds(F.col("value").cast("long")).alias("tick")
        )
        combined = packs.unionByName(ticks, allowMissingColumns=True).withWatermark(
            "tick", "0 seconds"
        )
        return combined.where(F.isnull("tick"))


def get_change_mask(rows: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Return a mask that is true for the first row and for rows that differ from the previous one in any of `columns`."""
    is_changed = np.arange(len(rows)) == 0
    for column in columns:
        codes = pc.dictionary_encode(
            rows[column].combine_chunks(), null_encoding="encode"
        ).indices.to_numpy()
        is_changed[1:] |= codes[1:] != codes[:-1]
    return is_changed


def sort_rows(rows: pa.Table, columns: Sequence[str]) -> pa.Table:
    return rows.sort_by([(column, "ascending") for column in columns])


def with_values(rows: pa.Table, **columns: np.ndarray) -> pa.Table:
    for name, values in columns.items():
        field = rows.schema.field(name)
        rows = rows.set_column(
            rows.schema.get_field_index(name), field, pa.array(values, field.type)
        )
    return rows


@dataclass(frozen=True)
class _ArrowCodec:
    """Serializes rows to Arrow bytes for the shuffle and the state store, so state overhead is per key, not per row."""

    schema: pa.Schema

    def dump(self, rows: pa.Table) -> bytes:
        return pa.concat_batches(rows.to_batches()).serialize().to_pybytes()

    def dump_in_parts(self, rows: pa.Table) -> list[bytes]:
        if not rows:
            return []
        rows_per_pack = max(len(rows) * _PACK_BYTES // max(rows.nbytes, 1), 1)
        return [
            self.dump(rows[start : start + rows_per_pack])
            for start in range(0, len(rows), rows_per_pack)
        ]

    def load(self, packs: Iterable[bytes]) -> pa.Table:
        batches = [
            pa.ipc.read_record_batch(pa.py_buffer(pack), self.schema) for pack in packs
        ]
        return pa.Table.from_batches(batches) if batches else self.schema.empty_table()

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from filter(
                len,
                self.load(batch["pack"].drop_null().to_pylist())
                .combine_chunks()
                .to_batches(),
            )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        pending.append(batch)
        n_rows = n_rows + len(batch)
        n_bytes = n_bytes + batch.nbytes
        if n_rows >= _CHUNK_ROWS or n_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(pending).combine_chunks()
            pending, n_rows, n_bytes = [], 0, 0
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def _pack_batches(
    buffer: Buffer, codec: _ArrowCodec, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        keyed, unkeyed = buffer.route(chunk.cast(codec.schema))
        packs = []
        if keyed:
            keyed = sort_rows(keyed, buffer.keys)
            start_indices = np.flatnonzero(get_change_mask(keyed, buffer.keys))
            keys = keyed.select(buffer.keys).take(start_indices).to_pylist()
            for key, (start, end) in zip(keys, pairwise([*start_indices, len(keyed)])):
                for pack in codec.dump_in_parts(keyed[start:end]):
                    packs.append(
                        {"key": ascii([*key.values()]), "is_loose": False, "pack": pack}
                    )
        for pack in codec.dump_in_parts(unkeyed):
            packs.append(
                {
                    "key": hashlib.md5(pack, usedforsecurity=False).hexdigest(),
                    "is_loose": True,
                    "pack": pack,
                }
            )
        if packs:
            yield pa.RecordBatch.from_pylist(packs)


def _update_state(
    buffer: Buffer,
    codec: _ArrowCodec,
    is_live: bool,
    key: tuple,
    packs: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    buffered, (_, is_unkeyed) = codec.load(state.getOption or ()), key
    if state.hasTimedOut:
        emitted, buffered = buffer.flush(buffered)
        buffered = buffered if is_live else buffered[:0]
    else:
        new_rows = codec.load(pack for pdf in packs for pack in pdf["pack"])
        emitted, buffered = (buffer.settle_loose if is_unkeyed else buffer.settle)(
            buffered, new_rows
        )

    if not buffered:
        state.remove()
    elif is_live:
        state.update((codec.dump(buffered),))
        state.setTimeoutDuration(max(buffer.patience_ms(buffered), 1))
    else:
        state.update((codec.dump(buffered),))
        state.setTimeoutTimestamp(state.getCurrentWatermarkMs() + 1)
    # The worker returns state updates only along with output rows, so yield a null row when there is nothing to emit.
    yield pd.DataFrame({"pack": codec.dump_in_parts(emitted) or [None]})
