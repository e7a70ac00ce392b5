"""Streaming jobs that validate alerts, emit notifications, upsert events and sessionize alerts into incidents."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frayscan.defaults import ALERT_THRESHOLD
from frayscan.functions.times import DAY_MS, floor_to
from frayscan.operators import events
from frayscan.operators.alerts import (
    accepted,
    dead_letters,
    filter_fight_alerts,
    parse_alerts,
    filter_confident_alerts,
    with_notifications,
)
from frayscan.operators.frames import RECORD_ID
from frayscan.operators.incidents import INCIDENT_GAP_MS, alerts_to_incidents
from frayscan.sources.backlogs import FILE, HORIZON, TIME, StreamInput, with_watermarks
from frayscan.sources.endpoints import Files, Sink
from frayscan.streaming.buffers import (
    Buffer,
    BufferedJob,
    TablePair,
    get_change_mask,
    sort_rows,
    with_values,
)
from frayscan.streaming.runs import Run, fan_out
from frayscan.streaming.tables import MergeOnReadTable, UpsertTable

# Five minutes of two-second micro-batches. Backlog batches are large enough to be merged individually.
_LIVE_BATCHES_PER_MERGE = 150


def start_validation(
    messages: DataFrame, valid_sink: Sink, dead_letter_sink: Sink, run: Run
) -> StreamingQuery:
    """Write parsed messages to `valid_sink`, and invalid ones, unchanged and with the error reason, to `dead_letter_sink`."""
    return run.start(
        parse_alerts(messages),
        fan_out((valid_sink, accepted), (dead_letter_sink, dead_letters)),
    )


def start_notifications(
    messages: DataFrame, sink: Sink, run: Run, threshold: float = ALERT_THRESHOLD
) -> StreamingQuery:
    """Write the log entry and notification text for every alert that passes the viewer's confidence threshold."""
    notifications = with_notifications(
        filter_confident_alerts(parse_alerts(messages), threshold)
    )
    return run.start(
        notifications.select(*RECORD_ID, "camera_id", "ts_ms", "conf_text", "notice"),
        sink.write_batch,
    )


class EventTable:
    """An event table with one row per camera and event time, even when alerts are replayed.

    The table is partitioned into periods of `period_ms`. Live batches only append to an internal change log, and the
    affected partitions are rewritten periodically; `read` merges in the log. Rows with a null camera or event time go
    to `null_key_sink`.
    """

    def __init__(
        self, table: Files, null_key_sink: Sink, period_ms: int = DAY_MS // 4
    ) -> None:
        self._table = table
        self._log = table / "_log" / "changes"
        self._keyless = null_key_sink
        self._period = floor_to(F.unix_millis("event_time"), period_ms)

    def create_from(self, existing_events: DataFrame) -> None:
        """Initialize the table from an existing event table that has no unique key."""
        versions = events.stored_versions(existing_events)
        merged = events.merge_versions(
            versions.where(events.has_event_key())
        ).withColumn("period_ms", self._period)
        self._table.create(
            merged.hint("rebalance", "period_ms"), partition_by=["period_ms"]
        )
        self._keyless.write_batch(versions.where(~events.has_event_key()), batch_id=-1)

    def read(self, spark: SparkSession) -> DataFrame:
        base, changes = (
            table.read_written(spark, events.VERSIONS)
            for table in (self._table, self._log)
        )
        return (
            base if changes.isEmpty() else events.merge_versions(base.union(changes))
        ).drop("message")

    def start_merging(
        self,
        messages: DataFrame,
        run: Run,
        threshold: float = ALERT_THRESHOLD,
        fold_every: int | None = None,
    ) -> StreamingQuery:
        upsert_table = UpsertTable(
            self._table,
            run.carried("staged"),
            events.merge_versions,
            period_ms=self._period,
        )
        table = MergeOnReadTable(
            upsert_table,
            self._log,
            fold_every or (_LIVE_BATCHES_PER_MERGE if run.is_live else 1),
        )
        handler = fan_out(
            (table, lambda batch: batch.where(events.has_event_key())),
            (self._keyless, lambda batch: batch.where(~events.has_event_key())),
        )
        return run.start(
            events.alert_versions(
                filter_fight_alerts(parse_alerts(messages), threshold)
            ),
            handler,
        )


def incident_job(
    messages: StreamInput,
    sink: Sink,
    run: Run,
    threshold: float = ALERT_THRESHOLD,
    gap_ms: int = INCIDENT_GAP_MS,
) -> BufferedJob:
    """Build a job that sessionizes alert messages into incidents and emits each incident once, after it closes.

    On a backlog, an incident closes when no unread alert can extend it. With `run.lateness_ms` set, it closes when its
    camera sends an alert more than the lateness plus the gap after the incident, or has been idle for that long. This
    uses broker timestamps because event times are unreliable. A late alert starts a new incident, whereas a session
    window would drop it.
    """

    def to_single_alert_incidents(df: DataFrame) -> DataFrame:
        alerts = alerts_to_incidents(
            filter_fight_alerts(parse_alerts(df), threshold), FILE, "msg_timestamp"
        )
        return alerts.withColumn(TIME, F.col("first_ms"))

    incidents = with_watermarks(messages, to_single_alert_incidents)
    if run.lateness_ms is not None:
        incidents = incidents.withColumn(
            HORIZON, F.unix_millis("msg_timestamp") - run.lateness_ms
        )
    return BufferedJob(
        incidents.drop(TIME, "msg_timestamp"),
        _IncidentBuffer(gap_ms, gap_ms + run.quiet_ms),
        run,
        lambda closed_incidents, batch_id: sink.write_batch(
            closed_incidents.drop(HORIZON), batch_id
        ),
    )


class _IncidentBuffer(Buffer):
    """Pre-aggregates alerts map-side, so a hot camera key receives a few partial incidents instead of every alert."""

    def __init__(self, gap_ms: int, quiet_ms: int) -> None:
        super().__init__(["camera_id"], quiet_ms)
        self._gap_ms = gap_ms

    def route(self, rows: pa.Table) -> TablePair:
        return self._merge(rows), rows[:0]

    def settle(self, buffered: pa.Table, new_rows: pa.Table) -> TablePair:
        incidents = self._merge(pa.concat_tables([buffered, new_rows]))
        is_closed = (
            incidents["last_ms"].to_numpy() + self._gap_ms
            < incidents[HORIZON].to_numpy().max()
        )
        return incidents.filter(is_closed), incidents.filter(~is_closed)

    def _merge(self, incidents: pa.Table) -> pa.Table:
        incidents = sort_rows(incidents, ["camera_id", "first_ms"])
        values = {
            name: incidents[name].to_numpy()
            for name in incidents.column_names
            if name != "camera_id"
        }
        is_start = get_change_mask(incidents, self.keys)
        running_end_ms = (
            pd.Series(values["last_ms"])
            .groupby(np.cumsum(is_start))
            .cummax()
            .to_numpy()
        )
        is_start[1:] |= values["first_ms"][1:] > running_end_ms[:-1] + self._gap_ms
        start_indices = np.flatnonzero(is_start)
        peak_indices = np.lexsort(
            (values["peak_ms"], -values["max_confidence"], np.cumsum(is_start))
        )[start_indices]
        reducers = {
            "first_ms": np.minimum,
            "last_ms": np.maximum,
            "n_alerts": np.add,
            HORIZON: np.maximum,
        }
        aggregates = {
            name: reducer.reduceat(values[name], start_indices)
            for name, reducer in reducers.items()
        }
        return with_values(incidents.take(peak_indices), **aggregates)
