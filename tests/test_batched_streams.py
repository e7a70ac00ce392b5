"""Order-dependent streaming queries return the same rows when their input spans several micro-batches."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from frayscan.plans import (
    alerts,
    alerts_sql,
    detection,
    frames,
    frames_sql,
    highlights,
    highlights_sql,
    sequences,
)
from frayscan.plans.sequences_sql import INTERVAL_WINDOWS, ON_TIME_WINDOWS, WINDOWS
from frayscan.plans.tables import make_available_now_run
from frayscan.streaming.runs import Run
from frayscan.streaming.sequences import build_interval_sequence_job
from tests.support.expected import is_sound, scored_windows
from tests.support.feeds import FakeTopic
from tests.support.rows import assert_same_rows, select_fields, collect_rows

N_PARTS = 4


@pytest.fixture(scope="module")
def in_parts(sample, awkward_tables, tmp_path_factory):
    """Split each topic into files: sample data in arrival order, edge-case data shuffled with two equal mtimes."""

    def split_into_files(data, mtimes):
        data_dir = tmp_path_factory.mktemp("parts")
        for name in ("model_weights", "feature_clips"):
            pq.write_table(data.table(name), data_dir / f"{name}.parquet")
        for name in ("frame_records", "alert_records", "frame_features"):
            (data_dir / f"{name}.parquet").mkdir()
            table = data.table(name)
            for part_idx, row_indices in enumerate(
                np.array_split(np.arange(len(table)), N_PARTS)
            ):
                pq.write_table(
                    table.take(row_indices),
                    file := data_dir / f"{name}.parquet" / f"{part_idx}.parquet",
                )
                os.utime(file, (mtimes[part_idx], mtimes[part_idx]))
        return data, str(data_dir)

    return {
        "sample": split_into_files(sample, [1, 2, 3, 4]),
        "awkward": split_into_files(awkward_tables, [3, 1, 3, 2]),
    }


@pytest.fixture
def batches(monkeypatch):
    """Force one micro-batch per file and return a function giving the highest non-empty batch count of any query."""
    monkeypatch.setattr("frayscan.sources.endpoints._BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr("frayscan.sources.backlogs._FEWEST_REPLAY_BATCHES", N_PARTS)
    queries, original_start = [], Run.start_writer
    monkeypatch.setattr(
        Run,
        "start_writer",
        lambda *args: queries.append(original_start(*args)) or queries[-1],
    )
    return lambda: max(
        sum(progress.numInputRows > 0 for progress in query.recentProgress)
        for query in queries
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (frames.late_frames_stream, frames_sql.LATE_FRAMES),
        (sequences.sliding_sequences_stream, ON_TIME_WINDOWS),
        (sequences.per_batch_sequences_stream, INTERVAL_WINDOWS),
        (alerts.merge_incidents_stream, alerts_sql.CLOSED_INCIDENTS),
        (highlights.highlight_frames_stream, highlights_sql.FOOTAGE_MATCHES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_reference_sql(spark, in_parts, batches, query, statement):
    data, data_dir = in_parts["awkward"]
    assert_same_rows(query(spark, data_dir), data.sql(statement))
    assert batches() >= N_PARTS


def test_deduplicates_rows_read_by_different_tasks(spark, awkward_tables, out):
    features_topic = FakeTopic(spark, awkward_tables, "frame_features", out)
    for _ in features_topic.in_parts():
        build_interval_sequence_job(
            features_topic.stream(), out / "windows", make_available_now_run(out)
        ).start().awaitTermination()
    build_interval_sequence_job(
        features_topic.stream(), out / "windows", make_available_now_run(out)
    ).run_to_end()
    assert_same_rows(
        spark.read.parquet((out / "windows").path).drop("batch_id"),
        awkward_tables.sql(INTERVAL_WINDOWS),
    )


def test_detector_matches_reference_across_batches(spark, in_parts, batches):
    data, data_dir = in_parts["awkward"]
    actual_df = detection.detect_fights_stream(spark, data_dir).select(
        "msg_partition", "msg_offset", "confidence"
    )
    fights = [window for window in scored_windows(data) if window["p"] >= 0.6]
    assert_same_rows(
        actual_df,
        [
            select_fields(w, "msg_partition", "msg_offset") | {"confidence": w["p"]}
            for w in fights
        ],
        abs=1e-5,
    )
    assert batches() >= N_PARTS


def test_end_to_end_result_is_independent_of_batching(spark, awkward_tables, request):
    baseline_rows = collect_rows(
        highlights.recordings_to_highlights(spark, awkward_tables.dir)
    )
    batches = request.getfixturevalue("batches")
    assert_same_rows(
        highlights.recordings_to_highlights(spark, awkward_tables.dir),
        baseline_rows,
        abs=1e-6,
    )
    assert batches() >= N_PARTS
