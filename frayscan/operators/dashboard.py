"""Dashboard metrics, computed from decoded frames and from alerts that meet the viewer's threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frayscan.defaults import RECENT_ALERTS, STATUS_HOLD_MS
from frayscan.functions.scores import format_two_decimals
from frayscan.functions.times import floor_to
from frayscan.operators.alerts import filter_confident_alerts
from frayscan.operators.frames import RECORD_ID

# Status bar labels.
STATUS_FIGHT = "FIGHT"
STATUS_NORMAL = "Normal"

ALERT_LOG_COLUMNS = (*RECORD_ID, "camera_id", "ts_ms", "confidence")


def union_camera_events(
    frames: DataFrame, alerts: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union frames and alerts into one batch or streaming DataFrame.

    `readable` is null for alerts; `confidence` and `extra_cols` are null for frames.
    """
    common_cols = (*RECORD_ID, "camera_id", "ts_ms")
    return frames.select(*common_cols, "readable").unionByName(
        alerts.select(*common_cols, "confidence", *extra_cols), allowMissingColumns=True
    )


def counters() -> list[Column]:
    """Return the count aggregates for the output of `union_camera_events`."""
    return [
        F.count_if("readable").alias("n_frames"),
        F.count_if(~F.col("readable")).alias("n_unreadable"),
        F.count("confidence").alias("n_alerts"),
    ]


def recent_alerts(alerts: DataFrame, limit: int = RECENT_ALERTS) -> DataFrame:
    """Return the alert log: the latest `limit` alerts, numbered from 1. Each task emits only its local top N."""
    newest_first = [F.desc(column) for column in ("ts_ms", *RECORD_ID)]
    latest_alerts = alerts.select(*ALERT_LOG_COLUMNS).orderBy(newest_first).limit(limit)
    row_no = F.row_number().over(Window.orderBy(newest_first))
    return latest_alerts.select(
        row_no.alias("row_no"),
        *ALERT_LOG_COLUMNS,
        format_two_decimals(F.col("confidence")).alias("conf_text"),
    )


def update_camera_status(
    previous_status: DataFrame,
    events: DataFrame,
    alert_log: DataFrame,
    hold_ms: int = STATUS_HOLD_MS,
) -> DataFrame:
    """Update each camera's counters and status from `previous_status`, new `events` and the current `alert_log`.

    A camera shows FIGHT while its last alert is less than `hold_ms` older than the latest alert across all cameras.
    """
    is_alert = F.col("confidence").isNotNull()
    increments = events.select(
        "camera_id",
        F.col("readable").cast("bigint").alias("n_frames"),
        is_alert.cast("bigint").alias("n_alerts"),
        F.when(is_alert, F.struct("ts_ms", "confidence")).alias("last_alert"),
    )
    combined = increments.unionByName(
        previous_status.select(increments.columns)
    ).unionByName(alert_log.select("camera_id", "row_no"), allowMissingColumns=True)
    totals = combined.groupBy("camera_id").agg(
        F.coalesce(F.sum("n_frames"), F.lit(0)).alias("n_frames"),
        F.sum("n_alerts").alias("n_alerts"),
        F.count("row_no").alias("n_recent"),
        F.max("last_alert").alias("last_alert"),
    )
    is_fighting = (
        F.col("last_alert.ts_ms") > alert_log.agg(F.max("ts_ms")).scalar() - hold_ms
    )
    return totals.filter(F.col("n_frames") + F.col("n_alerts") > 0).withColumns(
        {
            "status": F.when(is_fighting, STATUS_FIGHT).otherwise(STATUS_NORMAL),
            "confidence": F.when(is_fighting, F.col("last_alert.confidence")),
        }
    )


def build_status_history(
    alerts: DataFrame, refresh_ms: int = STATUS_HOLD_MS
) -> DataFrame:
    """Return one row per refresh at which a camera shows FIGHT (with the displayed alert) or returns to Normal."""
    as_of = floor_to(F.col("ts_ms") + refresh_ms - 1, refresh_ms)
    alert = F.struct("ts_ms", "confidence")
    # Emit each alert at its own refresh and a null at the next one. Any alert in that next refresh overrides the null.
    status_events = alerts.filter(F.col("camera_id").isNotNull()).select(
        "camera_id",
        F.explode(F.create_map(as_of, alert, as_of + refresh_ms, F.lit(None))).alias(
            "as_of_ms", "alert"
        ),
    )
    latest_per_refresh = status_events.groupBy("camera_id", "as_of_ms").agg(
        F.max("alert").alias("alert")
    )
    return latest_per_refresh.select(
        "camera_id",
        "as_of_ms",
        F.when(F.col("alert").isNull(), STATUS_NORMAL)
        .otherwise(STATUS_FIGHT)
        .alias("status"),
        F.col("alert.ts_ms").alias("alert_ms"),
        "alert.confidence",
    )


def count_alerts_by_threshold(alerts: DataFrame) -> DataFrame:
    """Count the alerts and cameras that meet each whole-percent value of the threshold slider."""
    confidence = F.least("confidence", F.lit(1.0))
    rounded_pct = F.round(confidence * 100).cast("int")
    threshold_pct = (rounded_pct - (confidence < rounded_pct / 100).cast("int")).alias(
        "threshold_pct"
    )
    counts = (
        filter_confident_alerts(alerts, 0.0)
        .groupBy("camera_id", threshold_pct)
        .agg(F.count("*").alias("n_alerts"))
    )
    # Count each camera only at its highest threshold; the cumulative sum covers the lower ones.
    # The window is cheap because each camera has at most 101 rows after aggregation.
    is_highest = F.col("threshold_pct") == F.max("threshold_pct").over(
        Window.partitionBy("camera_id")
    )
    flagged_counts = counts.withColumn(
        "is_highest", is_highest & F.col("camera_id").isNotNull()
    )
    all_thresholds = alerts.sparkSession.range(101, numPartitions=1).select(
        F.col("id").cast("int").alias("threshold_pct"), F.lit(0).alias("n_alerts")
    )
    histogram = flagged_counts.unionByName(
        all_thresholds, allowMissingColumns=True
    ).groupBy("threshold_pct")
    totals = histogram.agg(
        F.sum("n_alerts").alias("n_alerts"), F.count_if("is_highest").alias("n_cameras")
    )
    cumulative_window = Window.orderBy(F.desc("threshold_pct"))
    return totals.withColumns(
        {
            name: F.sum(name).over(cumulative_window)
            for name in ("n_alerts", "n_cameras")
        }
    )
