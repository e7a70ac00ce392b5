"""Health metrics for cameras and downstream stages: frame rate, ordering, latency and duplicate delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frayscan.functions.times import utc_date
from frayscan.operators.frames import RECORD_ID, get_header
from frayscan.operators.ordering import with_preceding_aggregates
from frayscan.session import cached

STALL_THRESHOLD_MS = 1_000
DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Quantiles have a relative rank error of at most 1 / 2,000; distinct counts have a standard error of about 0.8%.
_QUANTILE_ACCURACY = 2_000
_SKETCH_BITS = 14


def compute_feed_health(
    frames: DataFrame, stall_ms: int = STALL_THRESHOLD_MS
) -> DataFrame:
    """Return per-camera counts of total, unreadable and out-of-order records, plus time gap statistics."""
    keyed_frames = frames.filter(F.col("camera_id").isNotNull())
    with cached(
        keyed_frames.select(
            "camera_id", *RECORD_ID, "msg_timestamp", "ts_ms", "readable"
        )
    ) as records:
        arrivals = with_preceding_aggregates(
            records,
            ["camera_id", "msg_partition"],
            ["msg_offset"],
            newest=(F.max, F.col("msg_timestamp")),
        )
        gaps = _count_gaps(records)
    delivery_stats = arrivals.groupBy("camera_id").agg(
        F.count("*").alias("n_records"),
        F.count_if(~F.col("readable")).alias("n_unreadable"),
        F.count_if(F.col("msg_timestamp") < F.col("newest")).alias("n_out_of_order"),
    )
    # Window partitions stay small: a camera's distinct gaps sum to at most its time span, so even a year of data
    # has only about 250,000 of them.
    camera_window = Window.partitionBy("camera_id")
    reaches_median = 2 * F.sum("n_gaps").over(camera_window.orderBy("gap_ms")) >= F.sum(
        "n_gaps"
    ).over(camera_window)
    gap_stats = (
        gaps.withColumn("past_half", reaches_median)
        .groupBy("camera_id")
        .agg(
            F.min(F.when(F.col("past_half"), F.col("gap_ms"))).alias("median_gap_ms"),
            F.max("gap_ms").alias("max_gap_ms"),
            F.sum(F.when(F.col("gap_ms") >= stall_ms, F.col("n_gaps"))).alias(
                "n_stalls"
            ),
        )
    )
    report = delivery_stats.join(gap_stats, "camera_id", "left").fillna(0, ["n_stalls"])
    return report.select(
        "camera_id",
        "n_records",
        "n_unreadable",
        "median_gap_ms",
        "max_gap_ms",
        "n_stalls",
        "n_out_of_order",
    )


def estimate_delay_quantiles(frames: DataFrame, alerts: DataFrame) -> DataFrame:
    """Estimate daily quantiles of the delay from event time to send time, separately for frames and alerts."""
    sent_ms = F.unix_millis("msg_timestamp")

    def compute_delays(df: DataFrame, stage: str, event_time_col: str) -> DataFrame:
        return df.filter(F.col(event_time_col).isNotNull()).select(
            F.lit(stage).alias("stage"),
            utc_date(sent_ms).alias("msg_date"),
            (sent_ms - F.col(event_time_col)).alias("delay"),
        )

    delays = compute_delays(frames, "frame", "capture_ms").unionByName(
        compute_delays(alerts.filter("ts_ms > 0"), "alert", "ts_ms")
    )
    estimates = F.percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = [
        estimates[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)
    ]
    summary = (
        delays.groupBy("stage", "msg_date")
        .agg(F.count("*").alias("n_delays"), *quantiles)
        .checkpoint()
    )
    return _restore_delay_precision(summary, delays)


def estimate_distinct_counts(records: DataFrame) -> DataFrame:
    """Count records and estimate distinct cameras and frame ids, per day and overall ('all'), in one scan."""
    sketch_inputs = {
        "n_cameras": F.col("msg_key"),
        "n_frame_ids": get_header("frame_id"),
    }
    # Prefix each value because the HLL sketch skips empty byte strings, which should count as a distinct value.
    sketches = [
        F.hll_sketch_agg(F.concat(F.lit(b"."), value), _SKETCH_BITS).alias(name)
        for name, value in sketch_inputs.items()
    ]
    day = utc_date(F.unix_millis("msg_timestamp")).cast("string").alias("period")
    daily = records.groupBy(day).agg(F.count("*").alias("n_records"), *sketches)
    overall = daily.agg(
        F.lit("all").alias("period"),
        F.coalesce(F.sum("n_records"), F.lit(0)).alias("n_records"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    # Union each sketch with itself for a deterministic result: an unmerged sketch's estimate depends on input order.
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union(name, name)) for name in sketch_inputs
    }
    return daily.unionByName(overall).withColumns(estimates)


def _count_gaps(records: DataFrame) -> DataFrame:
    """Build a per-camera histogram of time gaps. Records in the same millisecond are aggregated before the sort."""
    timestamp_counts = records.groupBy("camera_id", "ts_ms").count()
    lagged = with_preceding_aggregates(
        timestamp_counts, ["camera_id"], ["ts_ms"], previous=(F.max, F.col("ts_ms"))
    )
    stacked_gaps = lagged.selectExpr(
        "camera_id", "stack(2, ts_ms - previous, 1L, 0L, count - 1) AS (gap_ms, n_gaps)"
    )
    gaps = stacked_gaps.filter("gap_ms IS NOT NULL AND n_gaps > 0")
    return gaps.groupBy("camera_id", "gap_ms").agg(F.sum("n_gaps").alias("n_gaps"))


def _restore_delay_precision(summary: DataFrame, delays: DataFrame) -> DataFrame:
    """Replace quantile estimates with actual delay values if any may have lost precision.

    The quantile sketch stores doubles, which round the huge delays that a badly wrong clock produces.
    """
    if summary.filter(F.greatest(*map(F.abs, DELAY_QUANTILES)) >= 1 << 53).isEmpty():
        return summary
    delay_as_double = F.col("delay").cast("double")
    exact_delays = [
        F.min(
            F.when(delay_as_double == F.col(name).cast("double"), F.col("delay"))
        ).alias(name)
        for name in DELAY_QUANTILES
    ]
    return (
        delays.join(summary, ["stage", "msg_date"])
        .groupBy("stage", "msg_date", "n_delays")
        .agg(*exact_delays)
    )
