"""Check that streaming results match an uninterrupted run across micro-batches, stops, crashes and restarts."""

import json
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from frayscan.plans import (
    alerts_sql,
    dashboard_sql,
    evaluation,
    highlights_sql,
    sequences_sql,
)
from frayscan.plans.tables import TableCatalog
from frayscan.streaming import alerts, dashboard, highlights, matching, metrics
from frayscan.streaming.sequences import build_sequence_job
from frayscan.streaming.tables import SnapshotTable
from tests.support.feeds import FakeTopic, run_buffered_with_restarts, run_with_restarts
from tests.support.rows import assert_same_rows, collect_rows


@pytest.fixture
def tables(spark, awkward_tables):
    return TableCatalog(spark, awkward_tables.dir)


@pytest.fixture
def feed(spark, awkward_tables, out):
    return lambda table_name: FakeTopic(spark, awkward_tables, table_name, out)


@pytest.fixture
def written(spark, out):
    return lambda table_name: spark.read.parquet((out / table_name).path).drop(
        "batch_id"
    )


@pytest.fixture
def sql(awkward_tables):
    return awkward_tables.sql


def test_alert_consumer_survives_restarts(spark, tables, feed, out, written, sql):
    alert_topic = feed("alert_records")
    sinks = highlights.HighlightSinks(
        out / "documents", out / "clip_frames", out / "failed"
    )
    run_with_restarts(
        alert_topic.in_parts(cuts=[0.5]),
        lambda runner: highlights.start_highlights(
            alert_topic.stream(), tables.source("frame_records"), sinks, runner
        ),
        out,
    )
    assert_same_rows(
        written("documents").withColumnRenamed("timestamp", "ts_ms"),
        sql(highlights_sql.HIGHLIGHT_DOCUMENTS),
    )
    dead_letters_df = written("failed").select(
        "msg_partition", "msg_offset", F.col("msg_value").alias("payload"), "error"
    )
    assert_same_rows(dead_letters_df, sql(alerts_sql.DEAD_LETTERS))
    clip_frames_sql = f"""
        SELECT DISTINCT clip_path, pos, frame_ms, frame_partition, frame_offset
        FROM ({highlights_sql.CLIP_FRAMES}) JOIN ({highlights_sql.HIGHLIGHT_DOCUMENTS})
             ON (alert_partition, alert_offset) = (msg_partition, msg_offset)
    """
    assert_same_rows(written("clip_frames").distinct(), sql(clip_frames_sql))
    progress_df = highlights.get_consumer_progress(
        spark, out / "documents", out / "failed"
    )
    assert_same_rows(
        progress_df.selectExpr(
            "msg_partition", "n_documents + n_dead_letters AS n", "next_offset"
        ),
        sql(
            "SELECT msg_partition, count(*) AS n, max(msg_offset) + 1 AS next_offset FROM alert_records GROUP BY 1"
        ),
    )


def test_feature_windows_survive_restarts(feed, out, written, sql):
    feature_topic = feed("frame_features")
    batches = feature_topic.in_parts(
        "seq_no", cuts=(0.1, 0.4)
    )  # The first batch boundary splits one frame's duplicates.
    runner = run_with_restarts(
        batches,
        lambda runner: build_sequence_job(
            feature_topic.stream(), out / "windows", runner
        ).start(),
        out,
    )
    expected = sql(sequences_sql.ON_TIME_WINDOWS)
    assert 0 < written("windows").count() < len(expected)
    for _ in range(2):
        build_sequence_job(feature_topic.stream(), out / "windows", runner).run_to_end()
    assert_same_rows(written("windows"), expected)


def test_incident_merging_survives_restarts(feed, out, written, sql):
    alert_topic = feed("alert_records")
    job_factory = partial(alerts.incident_job, alert_topic.stream(), out / "closed")
    run_buffered_with_restarts(alert_topic.in_parts(), job_factory, out)
    assert_same_rows(written("closed"), sql(alerts_sql.MERGED_INCIDENTS))


def test_event_table_survives_restarts_and_redelivery(
    awkward_tables, tables, feed, out, written, sql
):
    alert_topic = feed("alert_records")
    table = alerts.EventTable(out / "events", out / "keyless")
    table.create_from(tables.read("stored_events"))
    runner = run_with_restarts(
        alert_topic.in_parts(cuts=[0.5]),
        lambda runner: table.start_merging(alert_topic.stream(), runner),
        out,
    )
    assert written("keyless").count() == 3
    alert_topic.send(awkward_tables.table("alert_records").slice(0, 300))
    table.start_merging(alert_topic.stream(), runner).awaitTermination()
    assert_same_rows(
        written("events").drop("message", "period_ms"), sql(alerts_sql.MERGED_EVENTS)
    )


def test_event_table_logs_changes_between_compactions(
    spark, tables, feed, out, sql, tmp_path
):
    alert_topic = feed("alert_records")
    table = alerts.EventTable(out / "events", out / "keyless")
    files_at_start = []
    table.create_from(tables.read("stored_events"))

    def start_query(runner):
        files_at_start.append(set(tmp_path.glob("events/period_ms=*/*.parquet")))
        return table.start_merging(alert_topic.stream(), runner, fold_every=2)

    start_query(
        run_with_restarts(alert_topic.in_parts(), start_query, out)
    ).awaitTermination()
    assert (
        files_at_start[0] == files_at_start[1] != files_at_start[3] == files_at_start[4]
    )
    assert_same_rows(table.read(spark), sql(alerts_sql.MERGED_EVENTS))


def test_dashboard_tables_survive_restarts(spark, feed, out, sql):
    frame_topic = feed("frame_records")
    alert_topic = feed("alert_records")
    monitor = dashboard.Monitor(out)
    batches = zip(frame_topic.in_parts(cuts=[0.5]), alert_topic.in_parts(cuts=[0.5]))
    run_with_restarts(
        batches,
        lambda runner: monitor.start(
            frame_topic.stream(), alert_topic.stream(), runner
        ),
        out,
    )
    assert_same_rows(monitor.cameras(spark), sql(dashboard_sql.CAMERA_STATUS))
    assert_same_rows(monitor.counters(spark), sql(dashboard_sql.TOTALS))
    assert_same_rows(
        monitor.recent_alerts(spark).drop("confidence"), sql(dashboard_sql.ALERT_LOG)
    )


def test_camera_activity_survives_restarts(spark, feed, out, sql):
    frame_topic = feed("frame_records")
    alert_topic = feed("alert_records")
    run_with_restarts(
        zip(frame_topic.in_parts(cuts=[0.5]), alert_topic.in_parts(cuts=[0.5])),
        lambda runner: dashboard.start_activity(
            frame_topic.stream(), alert_topic.stream(), out / "counts", runner
        ),
        out,
    )
    assert_same_rows(
        dashboard.read_activity(spark, out / "counts"),
        sql(dashboard_sql.CAMERA_ACTIVITY),
    )


def test_footage_matching_survives_restarts(feed, out, written, sql):
    frame_topic = feed("frame_records")
    alert_topic = feed("alert_records")
    job_factory = partial(
        matching.matching_job,
        alert_topic.stream(),
        frame_topic.stream(),
        out / "matches",
    )
    run_buffered_with_restarts(
        zip(frame_topic.in_parts(), alert_topic.in_parts()), job_factory, out
    )
    assert_same_rows(written("matches"), sql(highlights_sql.FOOTAGE_MATCHES))


def assert_auc_within_error_bound(auc_df, data):
    """Check each epoch's AUC estimate, allowing only pairs with scores within 0.001 of each other to be misranked."""
    epochs = data.sql("""
        SELECT run_name, epoch_no, list(y_true) AS labels, list(least(greatest(scores[2], 0), 1)) AS chances
        FROM (SELECT DISTINCT * FROM clip_scores)
        WHERE y_true IN (0, 1) AND len(scores) = 2 AND isfinite(scores[1]) AND isfinite(scores[2])
        GROUP BY ALL
    """)
    estimates = {
        (row["run_name"], row["epoch_no"]): row for row in collect_rows(auc_df)
    }
    assert len(estimates) == len(epochs)
    for epoch in epochs:
        estimate = estimates[epoch["run_name"], epoch["epoch_no"]]
        probabilities = np.array(epoch["chances"])
        is_fight = np.array(epoch["labels"]) == 1
        margins = np.subtract.outer(probabilities[is_fight], probabilities[~is_fight])
        assert (estimate["n_positive"], estimate["n_negative"]) == margins.shape
        if margins.size:
            assert (
                np.mean(margins > 0.001) - 1e-12
                <= estimate["auc"]
                <= np.mean(margins >= -0.001) + 1e-12
            )
        else:
            assert estimate["auc"] is None


def test_roc_auc_within_error_bound_after_restarts(spark, awkward_tables, feed, out):
    score_topic = feed("clip_scores")
    auc_table = SnapshotTable(out / "areas")
    run_with_restarts(
        score_topic.in_parts(),
        lambda runner: metrics.start_roc_auc(score_topic.stream(), auc_table, runner),
        out,
    )
    assert_auc_within_error_bound(
        auc_table.read(spark, metrics.ROC_AUC_SCHEMA), awkward_tables
    )


def test_roc_auc_within_error_bound_in_single_run(spark, data):
    assert_auc_within_error_bound(
        evaluation.roc_auc_approx_stream(spark, data.dir), data
    )
