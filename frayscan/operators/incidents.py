"""Sessionize alerts into incidents: per-camera sequences of alerts whose highlights overlap or are adjacent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frayscan.functions.times import HOUR_MS, floor_to
from frayscan.operators.highlights import ClipSpan

INCIDENT_GAP_MS = ClipSpan().length_ms
INCIDENT_SCHEMA = "camera_id string, first_ms bigint, last_ms bigint, n_alerts bigint, max_confidence double, peak_ms bigint"

_HOUR_COL = "_hour"


def alerts_to_incidents(alerts: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each alert with a non-null camera id to a single-alert incident."""
    return alerts.filter(F.col("camera_id").isNotNull()).select(
        "camera_id",
        F.col("ts_ms").alias("first_ms"),
        F.col("ts_ms").alias("last_ms"),
        F.lit(1).cast("bigint").alias("n_alerts"),
        F.col("confidence").alias("max_confidence"),
        F.col("ts_ms").alias("peak_ms"),
        *extra_cols,
    )


def merge_incidents(incidents: DataFrame, gap_ms: int = INCIDENT_GAP_MS) -> DataFrame:
    """Transitively merge each camera's incidents that are at most `gap_ms` apart.

    To limit skew, no step needs all of a camera's alerts in one task. Incidents that start in the same gap-sized
    bucket are aggregated before the shuffle, the results are sessionized within each hour, and only the one or two
    sessions at each hour's boundaries are merged across hours.
    """
    first_ms = F.col("first_ms")
    last_ms = F.col("last_ms")
    hour = F.col(_HOUR_COL)
    pre_aggregated = _aggregate_incidents(
        incidents, floor_to(first_ms, gap_ms + 1).alias("_start")
    )
    spanned_hours = F.sequence(
        floor_to(first_ms, HOUR_MS), floor_to(last_ms, HOUR_MS), F.lit(HOUR_MS)
    )
    # Replicate an incident to every hour it spans so it merges with alerts there, but count its own alerts only once.
    by_hour = pre_aggregated.withColumn(_HOUR_COL, F.explode(spanned_hours)).withColumn(
        "n_alerts", F.when(first_ms >= hour, F.col("n_alerts")).otherwise(0)
    )
    is_within_hour = (first_ms - gap_ms >= hour) & (last_ms + gap_ms < hour + HOUR_MS)
    hourly_sessions = _sessionize(by_hour, gap_ms).withColumn(
        _HOUR_COL, F.when(is_within_hour, hour)
    )
    return _sessionize(hourly_sessions, gap_ms).select(incidents.columns)


def _sessionize(incidents: DataFrame, gap_ms: int) -> DataFrame:
    window = Window.partitionBy("camera_id", _HOUR_COL).orderBy("first_ms")
    previous_end_ms = F.max("last_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = previous_end_ms.isNull() | (
        F.col("first_ms") > previous_end_ms + gap_ms
    )
    with_starts = incidents.withColumn(
        "_start", F.when(is_session_start, F.col("first_ms"))
    )
    return _aggregate_incidents(
        with_starts.withColumn("_start", F.max("_start").over(window)),
        _HOUR_COL,
        "_start",
    )


def _aggregate_incidents(incidents: DataFrame, *keys: Column | str) -> DataFrame:
    peak = F.max(F.struct("max_confidence", (-F.col("peak_ms")).alias("earliness")))
    return incidents.groupBy("camera_id", *keys).agg(
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum("n_alerts").alias("n_alerts"),
        peak["max_confidence"].alias("max_confidence"),
        (-peak["earliness"]).alias("peak_ms"),
    )
