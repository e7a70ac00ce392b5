"""Queries on the alert topic and the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frayscan.functions.times import format_iso_time
from frayscan.operators import events, incidents
from frayscan.operators.alerts import (
    ALERT_FIELDS,
    MESSAGE_COLUMNS,
    filter_fight_alerts,
    to_alert_messages,
)
from frayscan.operators.frames import RECORD_ID
from frayscan.plans.tables import TableCatalog, make_available_now_run, create_workspace
from frayscan.sources import schemas
from frayscan.streaming.alerts import (
    EventTable,
    incident_job,
    start_notifications,
    start_validation,
)


def parse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each alert message into its camera, time, label and confidence, or a validation error."""
    return (
        TableCatalog(spark, data_dir)
        .alerts()
        .select(*RECORD_ID, *ALERT_FIELDS, "error")
    )


def dead_letter_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route invalid messages to a dead-letter sink with their original payload; return one row per invalid message."""
    workspace = create_workspace(spark, "dead-letters")
    messages = TableCatalog(spark, data_dir).alert_stream()
    start_validation(
        messages,
        workspace / "accepted",
        workspace / "failed",
        make_available_now_run(workspace),
    ).awaitTermination()
    dead_letters = (workspace / "failed").read_written(
        spark, f"{schemas.ALERT_RECORDS_SCHEMA}, error string"
    )
    return dead_letters.select(*RECORD_ID, F.col("msg_value").alias("payload"), "error")


def publish_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish high-confidence fight predictions as normalized JSON keyed by camera; return one row per message."""
    alerts = filter_fight_alerts(TableCatalog(spark, data_dir).alerts()).withColumn(
        "event_time_text", format_iso_time(F.col("ts_ms"))
    )
    messages = to_alert_messages(alerts).select(*MESSAGE_COLUMNS, "event_time_text")
    published = create_workspace(spark, "alert-topic").create(messages)
    return published.select(
        *RECORD_ID,
        F.col("msg_key").alias("alert_key"),
        "event_time_text",
        F.col("msg_value").alias("alert_value"),
    )


def append_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the fight alerts to a copy of the event table and return the whole table."""
    event_table = create_workspace(spark, "events")
    catalog = TableCatalog(spark, data_dir)
    event_table.create(catalog.read("stored_events"))
    event_table.append(events.to_event_rows(filter_fight_alerts(catalog.alerts())))
    return event_table.read(spark, schemas.STORED_EVENTS_SCHEMA)


def upsert_event_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the alert stream into a copy of the event table; return one row per camera and time, with its origin."""
    workspace = create_workspace(spark, "event-upserts")
    catalog = TableCatalog(spark, data_dir)
    event_table = EventTable(workspace / "events", workspace / "keyless")
    event_table.create_from(catalog.read("stored_events"))
    event_table.start_merging(
        catalog.alert_stream(), make_available_now_run(workspace)
    ).awaitTermination()
    return event_table.read(spark)


def reconcile_alert_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the event table to find missing, duplicated or mismatched alerts."""
    catalog = TableCatalog(spark, data_dir)
    return events.reconcile(
        filter_fight_alerts(catalog.alerts()), catalog.read("stored_events")
    )


def alert_notices_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log entry and notification text for every alert that meets the viewer's threshold."""
    workspace = create_workspace(spark, "notices")
    start_notifications(
        TableCatalog(spark, data_dir).alert_stream(),
        workspace / "notices",
        make_available_now_run(workspace),
    ).awaitTermination()
    schema = "msg_partition int, msg_offset bigint, camera_id string, ts_ms bigint, conf_text string, notice string"
    return (workspace / "notices").read_written(spark, schema)


def merge_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each camera's fight alerts with overlapping or adjacent highlight intervals into one row per incident."""
    return incidents.merge_incidents(
        incidents.alerts_to_incidents(
            filter_fight_alerts(TableCatalog(spark, data_dir).alerts())
        )
    )


def merge_incidents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of `merge_incidents`, emitting each incident once, after it closes."""
    workspace = create_workspace(spark, "incidents")
    incident_job(
        TableCatalog(spark, data_dir).feed("alert_records", spread=True),
        workspace / "closed",
        make_available_now_run(workspace),
    ).run_to_end()
    return (
        (workspace / "closed")
        .read_written(spark, incidents.INCIDENT_SCHEMA)
        .drop("peak_ms")
    )
