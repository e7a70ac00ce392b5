"""Memory use per task, per Python worker and on the driver stays bounded as the table grows."""

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frayscan.functions import videos as raw
from frayscan.functions.images import hog_descriptor
from frayscan.jobs.frames import store_per_frame
from frayscan.jobs.upkeep import compact_archive
from frayscan.models.classifiers import AttentionNetwork
from frayscan.operators import videos
from frayscan.operators.frames import FRAME_ORDER
from frayscan.operators.scoring import PROJECTION, Scorer, split_usable_and_rejected
from frayscan.operators.windows import split_into_segments_and_boundaries
from frayscan.plans.frames import dedupe_frames_stream, late_frames_stream
from frayscan.plans.tables import make_available_now_run
from frayscan.session import configure_session
from frayscan.sources import schemas
from frayscan.sources.archives import Archive
from frayscan.sources.backlogs import (
    HORIZON,
    TIME,
    UNKNOWN,
    Backlog,
    create_replay_source,
    with_watermarks,
)
from frayscan.streaming.buffers import Buffer, BufferedJob
from frayscan.streaming.runs import Run
from tests.support import plain
from tests.support.awkward import T0, make_image, make_video
from tests.support.rows import at

MB = 1 << 20


@pytest.fixture
def own_session(spark):
    """Simulate a caller-supplied session with Spark's default batch sizes."""
    session = spark.newSession()
    for key in (
        "spark.sql.parquet.columnarReaderBatchSize",
        "spark.sql.execution.arrow.maxBytesPerBatch",
    ):
        session.conf.unset(key)
    return session


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("frayscan.operators.sizes.TASK_BYTES", 100_000)


@pytest.fixture
def batch_sizes(monkeypatch):
    """Return a function that lists the input row count of each non-empty micro-batch."""
    queries, original_start = [], Run.start_writer
    monkeypatch.setattr(
        Run,
        "start_writer",
        lambda *args: queries.append(original_start(*args)) or queries[-1],
    )
    return lambda: [
        batch.numInputRows
        for query in queries
        for batch in query.recentProgress
        if batch.numInputRows
    ]


def make_frame_records(spark, images):
    """Build frame records for one camera at 10 fps. Frame IDs repeat every 50 frames."""
    rows = [
        (b"a", image, [("frame_id", b"%d" % (i % 50))], at(T0 + 100 * i), 0, i)
        for i, image in enumerate(images)
    ]
    return (
        spark.createDataFrame(rows, schemas.FRAME_RECORDS_SCHEMA)
        .coalesce(1)
        .checkpoint()
    )


def test_configure_session_lowers_reader_batch_size_unless_already_set(own_session):
    key = "spark.sql.parquet.columnarReaderBatchSize"
    assert configure_session(own_session).conf.get(key) == "256"
    own_session.conf.set(key, "9")
    assert configure_session(own_session).conf.get(key) == "9"


@pytest.mark.parametrize(
    "sampler",
    [
        pytest.param(videos.random_start_sampler(), id="random start"),
        pytest.param(raw.all_indexes, id="all frames"),
        pytest.param(videos.centre_sampler(), id="centre"),
    ],
)
def test_frame_extraction_uses_bounded_arrow_batches(own_session, sampler):
    def batch_length(batch: pa.Array) -> pa.Array:
        return pa.array([len(batch)] * len(batch))

    content = make_video([make_image(np.random.default_rng(0), 160, 200)] * 10)
    files_df = (
        configure_session(own_session)
        .range(20, numPartitions=1)
        .select(F.lit(content).alias("content"))
    )
    frames_col = raw.extract_frames(
        F.col("content"), sampler(raw.frame_count(F.col("content")))
    )
    lengths = (
        files_df.withColumn("path", F.lit("a.avi"))
        .select(F.arrow_udf(batch_length, "bigint")(frames_col))
        .collect()
    )
    assert len(lengths) == 20 and max(lengths)[0] * len(content) < 6 * MB


def test_forward_filled_frames_use_bounded_arrow_batches(own_session):
    def batch_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([batch.nbytes] * len(batch))

    # The unreadable frames are synthetic test data.
    content = make_video(
        [make_image(np.random.default_rng(0), 400, 400), *[b"broken"] * 39]
    )
    files_df = (
        configure_session(own_session)
        .range(1)
        .select(F.lit("a.avi").alias("path"), F.lit(content).alias("content"))
    )
    filled_df = videos.forward_fill_unreadable(
        videos.explode_frames(files_df), "picture"
    )
    rows = filled_df.select(
        "source_idx", F.arrow_udf(batch_bytes, "bigint")("picture")
    ).collect()
    assert [source_idx for source_idx, _ in rows] == [0] * 40 and max(
        n_bytes for _, n_bytes in rows
    ) < 6 * MB


def test_deferring_projection_of_small_images_preserves_scores(spark):
    rng = np.random.default_rng(0)
    model = AttentionNetwork.untrained(1764)
    images = [
        make_image(rng, *((48, 64) if i % 3 == 0 else (12, 16))) for i in range(24)
    ]
    scorer = Scorer(spark, model)
    frames_df, _ = split_usable_and_rejected(
        scorer.project_records(make_frame_records(spark, images)).checkpoint()
    )
    assert [
        row.msg_offset for row in frames_df.filter(F.isnotnull(PROJECTION)).collect()
    ] == list(range(0, 24, 3))
    scores = (
        scorer.score_windows(frames_df, FRAME_ORDER)
        .select("msg_offset", scorer.p_fight)
        .collect()
    )
    clips = plain.windows([plain.descriptor(content) for content in images])
    expected = {
        last_offset: plain.served_p(np.array(clip), model.tensors)
        for last_offset, clip in enumerate(clips, 15)
    }
    assert dict(scores) == pytest.approx(expected, abs=1e-5)


def test_replay_is_split_by_row_size_not_file_size(spark, out, tmp_path, small_tasks):
    (out / "table").create(make_frame_records(spark, [bytes(10_000)] * 100))
    create_replay_source(
        spark,
        out / "table",
        schemas.FRAME_RECORDS_SCHEMA,
        ["msg_offset"],
        out / "replay",
    )
    files = sorted((tmp_path / "replay").glob("*.parquet"), key=os.path.getmtime)
    offsets = [pq.read_table(file)["msg_offset"].to_pylist() for file in files]
    assert sum(offsets, []) == list(range(100)) and max(map(len, offsets)) <= 10


def test_late_frames_are_detected_across_small_replay_files(spark, out, small_tasks):
    delay_ms = F.when(F.col("msg_offset") % 10 == 9, 6_000).otherwise(0)
    sent_at = F.timestamp_millis(F.unix_millis("msg_timestamp") - delay_ms)
    (out / "frame_records.parquet").create(
        make_frame_records(spark, [bytes(10_000)] * 100).withColumn(
            "msg_timestamp", sent_at
        )
    )
    late_rows = (
        late_frames_stream(spark, out.path).select("msg_offset", "behind_ms").collect()
    )
    assert sorted(late_rows) == [(offset, 5_900) for offset in range(9, 100, 10)]


def test_longer_replay_increases_batch_count_not_batch_size(spark, out, small_tasks):
    n_cores = spark.sparkContext.defaultParallelism
    (out / "table").create(make_frame_records(spark, [bytes(100_000)] * 7 * n_cores))
    source = create_replay_source(
        spark,
        out / "table",
        schemas.FRAME_RECORDS_SCHEMA,
        ["msg_offset"],
        out / "replay",
    )
    assert int(source.options["maxFilesPerTrigger"]) == 2 * n_cores
    assert (
        len(source.read(spark, schemas.FRAME_RECORDS_SCHEMA).inputFiles())
        == 7 * n_cores
    )


def test_buffered_rows_are_stored_in_small_chunks_and_recovered_after_restart(
    spark, out
):
    input_df = (out / "table").create(
        spark.range(2_000, numPartitions=1).withColumn("text", F.lpad("id", 1_000, "x"))
    )
    stream = (out / "table").read_stream(spark, input_df.schema)
    runner = make_available_now_run(out)
    job = BufferedJob(stream, Buffer((), 1), runner, (out / "released").write_batch)
    job.start().awaitTermination()
    state_df = spark.read.format("statestore").load(runner.checkpoint)
    assert state_df.agg(F.max(F.length("value.groupState.pack"))).first()[0] < 100_000
    job.run_to_end()
    assert sorted(
        (out / "released").read_written(spark, input_df.schema).collect()
    ) == sorted(input_df.collect())


def test_deduplicates_frames_across_small_batches(spark, out, monkeypatch, batch_sizes):
    monkeypatch.setattr("frayscan.sources.endpoints._SHUFFLED_BYTES_PER_CORE", 1)
    (out / "frame_records.parquet").create(
        make_frame_records(spark, [bytes(10)] * 100).repartitionByRange(3, "msg_offset")
    )
    assert sorted(
        int(row.frame_id) for row in dedupe_frames_stream(spark, out.path).collect()
    ) == list(range(50))
    assert len(batch_sizes()) == 3


def test_compaction_sorts_a_single_file_in_parallel(
    spark, out, tmp_path, monkeypatch, small_tasks
):
    def spy_repartition(df, n_partitions, *sort_cols):
        partition_counts.append(n_partitions)
        return original_repartition(df, n_partitions, *sort_cols)

    records_df = make_frame_records(spark, [bytes(10_000)] * 100).withColumn(
        "frame_date", F.lit("2025-03-10")
    )
    archive = Archive(out.path)
    partition_counts = []
    original_repartition = type(records_df).repartitionByRange
    for batch_id in range(2):
        archive.write_batch(
            records_df.filter(F.col("msg_offset") % 2 == batch_id), batch_id
        )
    monkeypatch.setattr(type(records_df), "repartitionByRange", spy_repartition)
    compact_archive(spark, archive)
    [file] = tmp_path.rglob("*.parquet")
    assert (
        pq.read_table(file)["msg_offset"].to_pylist() == list(range(100))
        and min(partition_counts) >= 10
    )


def test_skewed_camera_with_overlapping_files_is_not_buffered_in_one_task(spark, out):
    camera_col = F.when(F.col("id") < 10, "quiet").otherwise("busy").alias("camera_id")
    input_df = (out / "table").create(
        spark.range(60_000).select(camera_col, F.col("id").alias(TIME)).repartition(4)
    )
    stream = with_watermarks(
        Backlog.of(spark, out / "table", input_df.schema), lambda df: df
    )
    make_available_now_run(out).start(
        stream, (out / "marked").write_batch
    ).awaitTermination()
    counts_df = (
        spark.read.parquet((out / "marked").path)
        .groupBy("camera_id", F.col(HORIZON) == UNKNOWN)
        .count()
    )
    assert sorted(counts_df.collect()) == [("busy", True, 59_990), ("quiet", False, 10)]


def test_wide_rows_get_more_segments_than_shuffle_partitions(spark, small_tasks):
    frames_df = spark.range(1_000).selectExpr(
        "id", "array_repeat(float(id), 512) AS projection"
    )
    segments_df, _ = split_into_segments_and_boundaries(frames_df, ["id"], 16)
    bounds = sorted(
        segments_df.groupBy(F.spark_partition_id())
        .agg(F.min("id"), F.max("id"))
        .collect()
    )
    assert all(last + 1 == first for (_, _, last), (_, first, _) in pairwise(bounds))
    assert max(last + 1 - first for _, first, last in bounds) * 4 * 512 < 110_000


def test_descriptors_are_stored_in_full_with_zstd_compression(spark, out, tmp_path):
    content = make_image(np.random.default_rng(0))
    [row] = store_per_frame(
        make_frame_records(spark, [content]), out / "table", descriptor=hog_descriptor
    ).collect()
    assert row.descriptor == pytest.approx(plain.descriptor(content), abs=1e-5)
    [file] = tmp_path.rglob("*.parquet")
    assert {
        column["compression"]
        for column in pq.read_metadata(file).row_group(0).to_dict()["columns"]
    } == {"ZSTD"}
