"""On a live stream, jobs buffer out-of-order rows, drop late rows and evict expired state."""

import time

import pytest
from frayscan.streaming import alerts, dashboard, highlights, matching, metrics
from frayscan.streaming.sequences import build_interval_sequence_job, build_sequence_job
from frayscan.streaming.tables import SnapshotTable
from tests.support.awkward import T0, make_alert
from tests.support.feeds import FakeTopic, make_live_runner, wait_until
from tests.support.rows import assert_same_rows, at, collect_rows

SAMPLE_IMAGE = b"P5\n1 1\n255\n\x07"
YEAR_9000_MS = 221_845_392_000_000


@pytest.fixture
def feed(spark, sample, out):
    yield lambda table_name: FakeTopic(spark, sample, table_name, out)
    for query in spark.streams.active:
        query.stop()


def make_frame_record(offset, ms, camera="a", image=SAMPLE_IMAGE, frame_id=None):
    return camera.encode(), image, [("frame_id", frame_id)], at(T0 + ms), 0, offset


def make_alert_message(offset, ms, sent_ms=None, camera="a"):
    return (
        camera,
        make_alert(camera, T0 + ms),
        at(T0 + (ms if sent_ms is None else sent_ms)),
        0,
        offset,
    )


def make_feature_row(seq_no, ms, camera="a"):
    return seq_no, camera, at(T0 + ms), [float(seq_no)] * 16


def send_and_await_batch(query, topic, rows):
    """Send rows and wait for the micro-batch that processes them, since timers keep the query from going idle."""

    def get_last_non_empty_batch_id():
        return max(
            (
                progress.batchId
                for progress in query.recentProgress
                if progress.numInputRows
            ),
            default=-1,
        )

    previous_batch_id = get_last_non_empty_batch_id()
    topic.send(rows)
    wait_until(lambda: get_last_non_empty_batch_id() > previous_batch_id, query)


def column(spark, sink, name):
    return sorted(
        row[name] for row in collect_rows(sink.read_written(spark, f"{name} bigint"))
    )


def count_state_rows(query):
    return query.lastProgress.stateOperators[0].numRowsTotal


def test_idle_camera_is_flushed_after_timeout(spark, feed, out):
    features_topic = feed("frame_features")
    query = build_sequence_job(
        features_topic.stream(), out / "windows", make_live_runner(out, quiet_ms=500)
    ).start()
    features_topic.send([make_feature_row(n, 100 * n) for n in range(17)])
    wait_until(lambda: column(spark, out / "windows", "seq_no") == [15, 16], query)


def test_interval_spanning_micro_batches_is_windowed_as_a_whole(spark, feed, out):
    features_topic = feed("frame_features")
    query = build_interval_sequence_job(
        features_topic.stream(), out / "windows", make_live_runner(out)
    ).start()
    send_and_await_batch(
        query, features_topic, [make_feature_row(n, 100 * n) for n in range(10)]
    )
    send_and_await_batch(
        query,
        features_topic,
        [make_feature_row(n, 100 * n) for n in (*range(9, 35), 200)],
    )
    assert column(spark, out / "windows", "seq_no") == [15, 16, 17, 18, 19]


def test_incident_is_emitted_once_camera_watermark_passes_it(spark, feed, out):
    alerts_topic = feed("alert_records")
    query = alerts.incident_job(
        alerts_topic.stream(), out / "closed", make_live_runner(out)
    ).start()
    send_and_await_batch(
        query,
        alerts_topic,
        [
            make_alert_message(0, 0),
            make_alert_message(1, 7_000),
            make_alert_message(2, YEAR_9000_MS, sent_ms=7_000),
        ],
    )
    send_and_await_batch(
        query, alerts_topic, [make_alert_message(3, 3_500, sent_ms=8_000)]
    )
    assert column(spark, out / "closed", "n_alerts") == []
    send_and_await_batch(query, alerts_topic, [make_alert_message(4, 17_000)])
    assert column(spark, out / "closed", "n_alerts") == [3]


def test_incident_closes_on_timeout_without_further_alerts(spark, feed, out):
    alerts_topic = feed("alert_records")
    query = alerts.incident_job(
        alerts_topic.stream(),
        out / "closed",
        make_live_runner(out, quiet_ms=100),
        gap_ms=500,
    ).start()
    for messages, expected_counts in (
        ([make_alert_message(0, 0), make_alert_message(1, 500)], [2]),
        ([make_alert_message(2, 60_000)], [1, 2]),
    ):
        alerts_topic.send(messages)
        wait_until(
            lambda: column(spark, out / "closed", "n_alerts") == expected_counts, query
        )


def test_matching_joins_frames_before_and_after_alert_then_evicts_state(
    spark, feed, out
):
    frames_topic = feed("frame_records")
    alerts_topic = feed("alert_records")
    frames_topic.send([make_frame_record(n, 1_000 * n) for n in range(4)])
    alerts_topic.send(
        [
            make_alert_message(0, 3_000),
            make_alert_message(1, YEAR_9000_MS, sent_ms=3_000),
        ]
    )
    query = matching.matching_job(
        alerts_topic.stream(),
        frames_topic.stream(),
        out / "matches",
        make_live_runner(out, 8_000),
    ).start()
    wait_until(lambda: query.lastProgress, query)
    send_and_await_batch(
        query, frames_topic, [make_frame_record(n, 1_000 * n) for n in (4, 5, 60)]
    )
    wait_until(lambda: count_state_rows(query) == 0, query)
    [match] = collect_rows(
        (out / "matches").read_written(spark, matching.MATCHES_SCHEMA)
    )
    assert (match["n_frames"], match["first_frame_ms"], match["last_frame_ms"]) == (
        4,
        T0 + 1_000,
        T0 + 4_000,
    )


def test_highlight_includes_frames_that_arrive_after_the_alert(spark, feed, out):
    archive = feed("frame_records")
    alerts_topic = feed("alert_records")
    archive.send([make_frame_record(n, 100 * n) for n in range(21)])
    sinks = highlights.HighlightSinks(
        out / "documents", out / "clip_frames", out / "failed"
    )
    query = highlights.start_highlights(
        alerts_topic.stream(),
        archive.source,
        sinks,
        make_live_runner(out, quiet_ms=5_000),
    )
    send_and_await_batch(query, alerts_topic, [make_alert_message(0, 2_000)])
    archive.send([make_frame_record(n, 100 * n) for n in range(21, 45)])
    wait_until(lambda: column(spark, out / "documents", "n_frames"), query)
    assert column(spark, out / "documents", "n_frames") == [40]


def test_activity_evicts_old_windows_and_tolerates_future_dated_alerts(
    spark, feed, out
):
    frames_topic = feed("frame_records")
    alerts_topic = feed("alert_records")
    query = dashboard.start_activity(
        frames_topic.stream(),
        alerts_topic.stream(),
        out / "counts",
        make_live_runner(out),
        out / "ahead",
    )
    send_and_await_batch(
        query,
        alerts_topic,
        [make_alert_message(0, 0), make_alert_message(1, YEAR_9000_MS, sent_ms=0)],
    )
    send_and_await_batch(
        query,
        frames_topic,
        [
            make_frame_record(0, 100),
            make_frame_record(1, 200),
            make_frame_record(2, 60_000),
        ],
    )
    query.processAllAvailable()
    assert column(spark, out / "ahead", "n_alerts") == [1]
    counts_df = dashboard.read_activity(spark, out / "counts").orderBy("window_ms")
    assert [(row["n_frames"], row["n_alerts"]) for row in collect_rows(counts_df)] == [
        (2, 1),
        (1, 0),
    ]
    assert count_state_rows(query) == 1


def test_roc_auc_is_retained_after_deduplication_state_expires(spark, feed, out):
    scores_topic = feed("clip_scores")
    auc_table = SnapshotTable(out / "areas")
    positive_row = (1, "run", 1, 1, [0.2, 0.8])
    negative_row = (2, "run", 1, 0, [0.7, 0.3])
    scores_topic.send([positive_row, negative_row])
    scores_topic.send([positive_row])
    query = metrics.start_roc_auc(
        scores_topic.stream(),
        auc_table,
        make_live_runner(out),
        remember_for="1 millisecond",
    )

    def count_evicted_rows():
        return sum(
            state.numRowsRemoved
            for progress in query.recentProgress
            for state in progress.stateOperators
        )

    query.processAllAvailable()
    scores_topic.send([(3, "run", 1, 0, [0.1, 0.9])])
    wait_until(lambda: count_evicted_rows() >= 2, query)
    expected = {
        "run_name": "run",
        "epoch_no": 1,
        "n_positive": 1,
        "n_negative": 2,
        "auc": 0.5,
    }
    assert_same_rows(auc_table.read(spark, metrics.ROC_AUC_SCHEMA), [expected])
