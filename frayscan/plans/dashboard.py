"""Dashboard and feed health monitoring queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frayscan.operators import dashboard, health
from frayscan.operators.alerts import filter_confident_alerts
from frayscan.operators.frames import decode_frames, parse_frames
from frayscan.plans.tables import TableCatalog, make_available_now_run, create_workspace
from frayscan.streaming.dashboard import Monitor, read_activity, start_activity


def monitor_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard tables from the frame and alert streams; return each camera's counters and status."""
    workspace = create_workspace(spark, "monitor")
    catalog = TableCatalog(spark, data_dir)
    monitor = Monitor(workspace)
    monitor.start(
        catalog.stream("frame_records"),
        catalog.alert_stream(),
        make_available_now_run(workspace),
    ).awaitTermination()
    return monitor.cameras(spark)


def kpi_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's two totals: readable frames and alerts that meet the threshold."""
    catalog = TableCatalog(spark, data_dir)
    camera_events = dashboard.union_camera_events(
        decode_frames(catalog.read("frame_records")),
        filter_confident_alerts(catalog.alerts()),
    )
    return camera_events.agg(*dashboard.counters()).select("n_frames", "n_alerts")


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent alerts that meet the threshold, as listed on the dashboard."""
    return dashboard.recent_alerts(
        filter_confident_alerts(TableCatalog(spark, data_dir).alerts())
    ).drop("confidence")


def camera_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each camera's FIGHT status at every five-second refresh, and its transitions back to Normal."""
    return dashboard.build_status_history(
        filter_confident_alerts(TableCatalog(spark, data_dir).alerts())
    )


def alerts_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the qualifying alerts and distinct cameras for each value of the viewer's threshold slider."""
    return dashboard.count_alerts_by_threshold(TableCatalog(spark, data_dir).alerts())


def camera_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readable frames, unreadable frames and qualifying alerts in both streams per camera and 5-second window."""
    workspace = create_workspace(spark, "activity")
    catalog = TableCatalog(spark, data_dir)
    frame_records = catalog.stream("frame_records")
    alert_messages = catalog.alert_stream()
    start_activity(
        frame_records,
        alert_messages,
        workspace / "counts",
        make_available_now_run(workspace),
    ).awaitTermination()
    return read_activity(spark, workspace / "counts")


def camera_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each camera maintains its frame rate and delivers readable frames in order."""
    return health.compute_feed_health(
        decode_frames(TableCatalog(spark, data_dir).read("frame_records"))
    )


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of publishing and detection latency."""
    catalog = TableCatalog(spark, data_dir)
    return health.estimate_delay_quantiles(
        parse_frames(catalog.read("frame_records")), catalog.alerts()
    )


def distinct_frames_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active camera and distinct frame counts, per day and overall. Resent frames are counted once."""
    return health.estimate_distinct_counts(
        TableCatalog(spark, data_dir).read("frame_records")
    )
