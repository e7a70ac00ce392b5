"""Tests for physical plan properties that affect performance at scale."""

import pytest

from frayscan.jobs.publisher import get_unpublished_frames
from frayscan.operators.clips import encode_motion
from frayscan.operators.highlights import FootageIndex
from frayscan.plans import (
    alerts,
    dashboard,
    detection,
    evaluation,
    frames,
    highlights,
    sequences,
    videos,
)
from frayscan.plans.tables import TableCatalog


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def get_physical_plan(query):
        (
            query(spark, str(data_root / "sf0.001")) if callable(query) else query
        ).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        alerts.merge_incidents,
        alerts.reconcile_alert_sinks,
        dashboard.kpi_counts,
        dashboard.alerts_by_threshold,
        dashboard.camera_feed_health,
        evaluation.roc_points,
        evaluation.classification_report,
        highlights.highlight_frames,
        highlights.highlight_cut_list,
        sequences.sliding_sequences,
        sequences.pool_clips_mean,
    ],
)
def test_relational_queries_avoid_python_udfs_and_use_equi_joins(plan_of, query):
    plan = plan_of(query)
    assert not any(
        node in plan for node in ("Python", "InArrow", "NestedLoop", "Cartesian")
    )


@pytest.mark.parametrize(
    ("query", "python_steps"),
    [
        (frames.normalize_frames, 1),
        (videos.sample_strided_frames, 1),
        (sequences.motion_gate, 1),
        (sequences.pool_clips_attention, 1),
        (detection.score_videos_attention, 2),
        (detection.score_videos_motion, 2),
    ],
)
def test_chained_udfs_are_fused_and_images_are_not_shuffled(
    plan_of, query, python_steps
):
    plan = plan_of(query)
    assert plan.count("ArrowEvalPython") == python_steps
    assert "Exchange" not in plan


def test_motion_gate_and_pooling_udfs_are_fused(spark, sample, plan_of):
    tables = TableCatalog(spark, sample.dir)
    encoded_df = encode_motion(
        tables.read("feature_clips"), tables.tensors("gate"), tables.tensors("pool")
    )
    assert plan_of(encoded_df).count("ArrowEvalPython") == 1


def test_json_is_parsed_once_despite_downstream_filters(plan_of):
    assert plan_of(alerts.merge_incidents).count("from_json") == 1


@pytest.mark.parametrize(
    ("query", "column"),
    [(videos.index_labels, "content"), (dashboard.distinct_frames_approx, "msg_value")],
)
def test_unused_image_columns_are_pruned(plan_of, query, column):
    assert column not in plan_of(query)


def test_highlight_frames_pushes_down_alert_time_range(plan_of, monkeypatch):
    def explain_and_build_index(footage_df):
        footage_df.explain("formatted")
        return FootageIndex(footage_df)

    monkeypatch.setattr(highlights, "FootageIndex", explain_and_build_index)
    assert "GreaterThanOrEqual(msg_timestamp" in plan_of(highlights.highlight_frames)


def test_publisher_finds_unpublished_frames_without_shuffling_images(
    spark, sample, plan_of
):
    published_df = spark.range(3).selectExpr("concat(id, ':0') AS frame_id")
    plan = plan_of(
        get_unpublished_frames(
            TableCatalog(spark, sample.dir).read("recordings"), published_df
        )
    )
    assert "hashpartitioning" not in plan and plan.index(
        "ArrowEvalPython"
    ) < plan.index("BroadcastHashJoin")
