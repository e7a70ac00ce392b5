"""Check that archive compaction and expiry preserve all records that must be retained, even when interrupted."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from frayscan.jobs.upkeep import compact_archive, expire_archive
from frayscan.operators.frames import RECORD_COLUMNS
from frayscan.plans import frames, frames_sql, highlights_sql
from frayscan.sources import schemas
from frayscan.streaming.tables import Compacting
from tests.support.rows import assert_same_rows, collect_rows


def list_parquet_files(archive):
    return sorted(Path(archive.path).rglob("*.parquet"))


def count_stored_rows(archive):
    return sum(pq.read_metadata(file).num_rows for file in list_parquet_files(archive))


def records(spark, archive):
    return archive.read(spark, schemas.FRAME_RECORDS_SCHEMA).select(*RECORD_COLUMNS)


def test_compaction_merges_files_and_preserves_daily_totals(spark, data):
    rows = collect_rows(frames.compact_frame_archive(spark, data.dir))
    file_counts = [
        (row.pop("n_files_before"), row.pop("n_files_after")) for row in rows
    ]
    assert all(after == 1 for _, after in file_counts) and (
        not rows or max(file_counts)[0] > 1
    )
    assert_same_rows(rows, data.sql(frames_sql.DAILY_TOTALS))


def test_expiry_query_matches_sql(spark, data):
    assert_same_rows(
        frames.expire_frame_archive(spark, data.dir),
        data.sql(highlights_sql.RECORDS_AFTER_EXPIRY),
    )


def test_compacting_sink_merges_batches_and_is_idempotent_on_replay(spark, out):
    sink = Compacting.at(out.path, interval=3, grace_seconds=0)
    for batch_id in (0, 1, 1, 2, 2):
        sink.write_batch(spark.range(2), batch_id)
    stored_df = sink.archive.read_written(spark, "id bigint, batch_id bigint")
    assert sorted(stored_df.collect()) == [
        (n, batch_id) for n in range(2) for batch_id in range(3)
    ]
    assert len(list_parquet_files(sink.archive)) == 1
