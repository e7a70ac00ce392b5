"""Streaming test helpers that deliver input one file at a time and inject failures before a batch commits."""

import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from frayscan.sources.endpoints import Files
from frayscan.sources.schemas import SCHEMAS_BY_TABLE
from frayscan.streaming.runs import Run


class FakeTopic:
    """A directory-backed fake of the source topic for one of a dataset's tables."""

    def __init__(self, spark, data, table_name, out):
        self._spark = spark
        self._name = table_name
        self._table = data.table(table_name)
        self._folder = Path(out.path) / f"{table_name}-feed"
        self._folder.mkdir()
        self.source = Files(str(self._folder))

    def stream(self):
        return self.source.read_stream(self._spark, SCHEMAS_BY_TABLE[self._name])

    def send(self, rows):
        """Atomically write an Arrow table, or a list of tuples in the table's column order, as one file."""
        if isinstance(rows, list):
            rows = pa.Table.from_pylist(
                [dict(zip(self._table.schema.names, row)) for row in rows],
                self._table.schema,
            )
        filename = f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(rows, self._folder / f".{filename}")
        (self._folder / f".{filename}").replace(self._folder / filename)

    def in_parts(self, *sort_columns, cuts=(0.3, 0.7)):
        """Send the whole table in chunks, sorted by `sort_columns`, yielding each chunk's index after sending it."""
        table = (
            self._table.sort_by([(column, "ascending") for column in sort_columns])
            if sort_columns
            else self._table
        )
        bounds = [0, *(int(fraction * len(table)) for fraction in cuts), len(table)]
        for chunk_idx, (start, end) in enumerate(zip(bounds, bounds[1:])):
            self.send(table.slice(start, end - start))
            yield chunk_idx


class CrashingStreamRunner(Run):
    """Fails after processing a micro-batch but before Spark commits it, forcing a replay on restart."""

    def start(self, stream, batch_handler, mode="append"):
        def handle_and_crash(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise RuntimeError("crash staged by the test")

        return super().start(stream, handle_and_crash, mode)


def run_with_restarts(chunks, start_query, out):
    """Restart a job from its checkpoint for each input chunk, injecting one failure on the second chunk."""
    checkpoint = (out / "checkpoint").path
    for chunk_idx, _ in enumerate(chunks):
        if chunk_idx == 1:
            with pytest.raises(
                StreamingQueryException, match="crash staged by the test"
            ):
                start_query(CrashingStreamRunner(checkpoint)).awaitTermination()
        start_query(Run(checkpoint)).awaitTermination()
    return Run(checkpoint)


def run_buffered_with_restarts(chunks, make_job, out):
    """Apply `run_with_restarts` to a job that buffers rows, then flush it twice to exercise idempotency."""
    runner = run_with_restarts(chunks, lambda runner: make_job(runner).start(), out)
    for _ in range(2):
        make_job(runner).run_to_end()


def make_live_runner(out, quiet_ms=3_600_000):
    return Run(
        (out / "checkpoint").path,
        "200 milliseconds",
        lateness_ms=5_000,
        quiet_ms=quiet_ms,
    )


def wait_until(condition, *queries):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline and not any(
            query.awaitTermination(0.1) for query in queries
        )
        time.sleep(0.1)
