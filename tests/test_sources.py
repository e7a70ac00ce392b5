"""Tests for sources, sinks and tables maintained by streaming queries."""

from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from frayscan.functions.images import channel_sums
from frayscan.functions.pictures import python_decoder
from frayscan.jobs.backfill import backfill_predictions
from frayscan.jobs.frames import store_per_frame, store_stills
from frayscan.jobs.publisher import publish_recordings
from frayscan.jobs.system import recordings_to_highlights
from frayscan.operators.frames import decode_frames, parse_frames
from frayscan.plans.tables import TableCatalog
from frayscan.session import run_concurrently
from frayscan.sources import schemas
from frayscan.sources.endpoints import (
    Database,
    Files,
    Topic,
    from_kafka,
    empty_dataframe,
    to_kafka,
)
from frayscan.streaming.runs import Run
from frayscan.streaming.tables import SnapshotTable, UpsertTable
from tests.support import jpeg
from tests.support.expected import published_frames
from tests.support.rows import assert_same_rows, select_fields, collect_rows


def test_create_fails_if_table_exists(spark, out):
    (out / "table").create(spark.range(3))
    with pytest.raises(AnalysisException, match="already exists"):
        (out / "table").create(spark.range(1))


def test_concurrent_partitioned_writes_are_isolated(spark, out):
    df = spark.range(100).withColumn("part", F.col("id") % 3)
    tables = [out / str(n) for n in range(4)]
    writes = [partial(table.create, df, ["part"]) for table in tables[:2]]
    run_concurrently(
        spark,
        *writes,
        *(partial(table.replace_partitions, df, "part") for table in tables[2:]),
    )
    assert [table.read(spark, "id bigint").count() for table in tables] == [100] * 4
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "4"


def test_write_batch_skips_committed_and_overwrites_partial_batches(
    spark, out, tmp_path
):
    out.write_batch(spark.range(2), 0)
    out.write_batch(spark.range(5), 0)
    assert out.read_written(spark, "id bigint").count() == 2
    (tmp_path / "batch_id=1").mkdir()
    (tmp_path / "batch_id=1" / "part-0.parquet").write_bytes(
        b"half a file, made up for the test"
    )
    out.write_batch(spark.range(3), 1)
    assert out.read_written(spark, "id bigint").count() == 5


def test_snapshot_table_deletes_only_its_own_old_versions(spark, out, tmp_path):
    SnapshotTable(out).save(spark.range(1), 0)
    snapshots = SnapshotTable(out)
    for batch_id in range(1, 6):
        snapshots.save(spark.range(batch_id + 1), batch_id)
    (tmp_path / "batch_id=6").mkdir()
    assert sorted(batch_dir.name[-1] for batch_dir in tmp_path.iterdir()) == list(
        "03456"
    )
    assert [
        snapshots.read(spark, "id bigint", before_batch_id).count()
        for before_batch_id in (None, 5, 0)
    ] == [6, 5, 0]


def test_upsert_rewrites_only_affected_partitions(spark, out, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = UpsertTable(
        out / "table", SnapshotTable(out / "staged"), sum_by_id, parity=F.col("id") % 2
    )
    table.write_batch(spark.range(4).withColumn("n", F.lit(1)), 0)
    odd_partition_files = set((tmp_path / "table" / "parity=1").iterdir())
    for _ in range(2):
        table.write_batch(spark.range(2, 5, 2).withColumn("n", F.lit(10)), 1)
    stored_df = (out / "table").read_written(spark, "id bigint, n bigint")
    assert dict(stored_df.collect()) == {0: 1, 1: 1, 2: 11, 3: 1, 4: 10}
    assert set((tmp_path / "table" / "parity=1").iterdir()) == odd_partition_files


def test_streams_json_from_path_with_special_characters(spark, tmp_path):
    source = Files(str(tmp_path / "a b,c"), format="json")
    source.write_batch(spark.range(3), 0)
    sink = Files(str(tmp_path / "copy"))
    runner = Run(str(tmp_path / "checkpoint"))
    runner.start(
        source.read_stream(spark, "id bigint"), sink.write_batch
    ).awaitTermination()
    assert sink.read_written(spark, "id bigint").count() == 3


@pytest.mark.parametrize("name", ["frame_records", "alert_records"])
def test_messages_map_to_and_from_kafka_schema(spark, awkward_tables, name):
    messages_df = TableCatalog(spark, awkward_tables.dir).read(name)
    kafka_df = messages_df.toDF(
        *(column.removeprefix("msg_") for column in messages_df.columns)
    ).withColumns(
        {
            "key": F.col("key").cast("binary"),
            "value": F.col("value").cast("binary"),
            "topic": F.lit("any"),
        }
    )
    assert_same_rows(from_kafka(kafka_df, schemas.SCHEMAS_BY_TABLE[name]), messages_df)
    assert to_kafka(messages_df).columns == [
        c for c in ("key", "value", "headers") if c in kafka_df.columns
    ]


def test_database_sink_forwards_options_and_appends(spark, out):
    sink = Database("parquet", {"path": (out / "table").path})
    for batch_id in range(2):
        sink.write_batch(spark.range(3), batch_id)
    assert (out / "table").read_written(spark, "id bigint").count() == 6


def test_repr_omits_connection_options():
    options = {"password": "made-up"}  # Dummy credential for this test.
    assert "made-up" not in repr(
        [Database("jdbc", options), Topic("broker:9092", "alerts", options)]
    )


def test_republishing_appends_only_new_frames_sorted_and_compressed(
    spark, awkward_tables, out, tmp_path
):
    recordings_df = TableCatalog(spark, awkward_tables.dir).read("recordings")
    for batch_df in (
        recordings_df.filter("recording_id < 9"),
        recordings_df,
        recordings_df,
    ):
        publish_recordings(batch_df, out)
    messages_df = parse_frames(out.read_written(spark, schemas.FRAME_RECORDS_SCHEMA))
    counts_df = messages_df.agg(
        F.count("*"),
        F.count_distinct("frame_id"),
        F.count_distinct("msg_partition", "msg_offset"),
    )
    assert set(counts_df.first()) == {len(published_frames(awkward_tables))}
    for file in map(pq.ParquetFile, tmp_path.glob("*.parquet")):
        sort_keys = [
            (row["msg_key"], row["msg_timestamp"], row["msg_offset"])
            for row in file.read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)
        assert (
            not sort_keys or file.metadata.row_group(0).column(1).compression == "ZSTD"
        )


def test_high_volume_camera_is_published_in_order_across_batches(spark, awkward_tables):
    batches = []

    class SpyTopic(Topic):
        def read_written(self, spark, schema):
            return empty_dataframe(spark, schema)

        def append(self, df):
            batches.append(
                collect_rows(
                    df.select(
                        "msg_key", "msg_timestamp", F.spark_partition_id().alias("task")
                    )
                )
            )

    publish_recordings(
        TableCatalog(spark, awkward_tables.dir).read("recordings"),
        SpyTopic("broker:9092", "frames"),
    )
    assert (
        sum(map(len, batches)) == len(published_frames(awkward_tables))
        and len(batches) > 2
    )
    assert all(
        len({(m["msg_key"], m["task"]) for m in batch})
        == len({m["msg_key"] for m in batch})
        for batch in batches
    )
    sent = [
        (message["msg_key"], message["msg_timestamp"])
        for batch in batches
        for message in batch
    ]
    assert sorted(sent, key=lambda message: message[0]) == sorted(sent)


def test_pipeline_rerun_processes_only_new_recordings(spark, awkward_tables, out):
    tables = TableCatalog(spark, awkward_tables.dir)
    recordings_df = tables.read("recordings")
    scorer = tables.scorer("hog_linear")
    first_run_count = recordings_to_highlights(
        recordings_df.filter("camera_id = 'hot'"), scorer, out / "twice"
    ).count()
    documents = [
        collect_rows(
            recordings_to_highlights(recordings_df, scorer, out / name).drop(
                "msg_partition", "msg_offset"
            )
        )
        for name in ("twice", "once")
    ]
    assert 0 < first_run_count < len(documents[0])
    assert_same_rows(*documents, abs=1e-6)


def test_backfill_overwrites_only_affected_date_partitions(spark, awkward_tables, out):
    tables = TableCatalog(spark, awkward_tables.dir)
    archive_df = tables.read("frame_records")
    scorer = tables.scorer("hog_linear")

    def backfill_and_count_by_date(records_df):
        stored_df = backfill_predictions(
            records_df, scorer, out / "predictions", out / "rejected"
        )
        return {
            str(day): count
            for day, count in stored_df.groupBy("event_date").count().collect()
        }

    full_counts = backfill_and_count_by_date(archive_df)
    assert len(full_counts) == 2
    assert (
        backfill_and_count_by_date(
            archive_df.filter("msg_timestamp < TIMESTAMP '2025-03-11 00:00:00Z'")
        )
        == full_counts
    )


def test_unreadable_records_are_quarantined_unchanged(spark, awkward_tables, out):
    store_per_frame(
        TableCatalog(spark, awkward_tables.dir).read("frame_records"),
        out / "sums",
        sums=channel_sums,
    )
    quarantine_df = spark.read.parquet((out / "sums" / "readable=false").path).select(
        "record.*"
    )
    expected = [
        select_fields(record, *quarantine_df.columns)
        for record in awkward_tables.records
        if record["image"] is None
    ]
    assert_same_rows(quarantine_df, expected)


def test_decoded_stills_match_reference_decoder(spark, sample, out, tmp_path):
    # The corrupt files and the arbitrary bytes that happen to form a valid bitmap are synthetic test data.
    stills = {
        f"ü +{row['file_name']}": row["content"]
        for row in sample.rows("jpeg_files")[::8]
    }
    stills |= {
        "empty.jpg": b"",
        "garbage.jpg": b"no picture",
        "cut.jpg": max(stills.values(), key=len)[:30],
    }
    stills["bitmap.jpg"] = b"\0\0\x08\x01\xaa"
    for name in ("_DSC0001.jpg", ".b.jpg", "_a=b.jpg", "12:30.jpg", "_" + "ü" * 120):
        stills[name] = max(stills.values(), key=len)
    stills["_bitmap.jpg"] = stills["bitmap.jpg"]
    (tmp_path / "stills").mkdir()
    for name, content in stills.items():
        (tmp_path / "stills" / name).write_bytes(content)
    stored_df = store_stills(spark, (out / "stills").path, out / "images")
    sums_by_file = dict(
        stored_df.select("file_name", channel_sums(F.col("image"))).collect()
    )
    assert sums_by_file.keys() == stills.keys() and stored_df.count() == len(stills)
    for name, content in stills.items():
        if (image := jpeg.decode(content)) is None:
            assert sums_by_file[name] is None
        else:
            expected_means = np.broadcast_to(image.mean(axis=(0, 1)), 3)[::-1]
            assert np.divide(sums_by_file[name], image[:, :, 0].size) == pytest.approx(
                expected_means, abs=1
            )


def test_custom_decoder_runs_once_per_image(spark, capsys):
    def decode_grayscale_row(content):
        return None if content == b"bad" else np.frombuffer(content, np.uint8)[None]

    rows = [
        (b"a", content, None, None, 0, offset)
        for offset, content in enumerate([b"\1\2", b"bad", None])
    ]
    decoded_df = decode_frames(
        spark.createDataFrame(rows, schemas.FRAME_RECORDS_SCHEMA),
        python_decoder(decode_grayscale_row),
    )
    assert [(row["image"], row["error"]) for row in collect_rows(decoded_df)] == [
        ({"height": 1, "width": 2, "n_channels": 1, "pixels": b"\1\2"}, None),
        (None, "unreadable"),
        (None, "missing"),
    ]
    decoded_df.filter("readable").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
