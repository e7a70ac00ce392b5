"""Tests that exactly the Fight alerts meeting the confidence threshold are published, and that their JSON round-trips."""

import json

import pyarrow as pa
import pyarrow.parquet as pq

from frayscan.operators.alerts import ALERT_FIELDS, parse_alerts
from frayscan.plans import alerts, alerts_sql
from tests.support.rows import assert_same_rows, at, collect_rows


def test_publishing_requires_exact_fight_label_and_min_confidence(
    spark, sample, tmp_path
):
    base_alert = {
        "camera_id": 'a "b" ü',
        "event_time": 1_500,
        "label": "Fight",
        "confidence": 0.6,
    }
    overrides = [{}, {"camera_id": None}, {"label": "fight"}, {"label": "Fight "}]
    overrides += [{"confidence": "NaN"}, {"confidence": 0.59}]
    rows = [
        {
            "msg_value": json.dumps(base_alert | override),
            "msg_timestamp": at(0),
            "msg_partition": 0,
            "msg_offset": offset,
        }
        for offset, override in enumerate(overrides)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, sample.table("alert_records").schema),
        tmp_path / "alert_records.parquet",
    )
    published_rows = collect_rows(
        alerts.publish_alert_messages(spark, str(tmp_path)).orderBy("msg_offset")
    )
    expected_payload = {
        "event_time": "1970-01-01T00:00:01.500Z",
        "label": "Fight",
        "confidence": 0.6,
    }
    assert [
        (row["alert_key"], row["event_time_text"], json.loads(row["alert_value"]))
        for row in published_rows
    ] == [
        (
            base_alert["camera_id"],
            expected_payload["event_time"],
            base_alert | expected_payload,
        ),
        (None, expected_payload["event_time"], expected_payload),
    ]


def test_published_messages_round_trip(spark, data):
    published_df = alerts.publish_alert_messages(spark, data.dir).withColumnRenamed(
        "alert_value", "msg_value"
    )
    expected = data.sql(f"""
        SELECT msg_partition, msg_offset, camera_id AS alert_key, coalesce(camera_id, '') AS camera_id,
               ts_ms, label, confidence
        FROM ({alerts_sql.PARSED_ALERTS}) WHERE label = 'Fight' AND confidence >= 0.6 AND NOT isnan(confidence)
    """)
    parsed_df = parse_alerts(published_df).select(
        "msg_partition", "msg_offset", "alert_key", *ALERT_FIELDS
    )
    assert_same_rows(parsed_df, expected)
