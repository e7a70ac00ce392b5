"""Run the detector over an archive of frames as a batch job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frayscan.functions.pictures import Decoder
from frayscan.functions.times import DAY_MS, midnight_ms, utc_date
from frayscan.operators.archive import (
    prune_to_records,
    between,
    get_latest_usable_frames,
)
from frayscan.operators.frames import FRAME_ORDER, RECORD_ID
from frayscan.operators.scoring import Scorer, split_usable_and_rejected
from frayscan.session import cached, run_concurrently
from frayscan.sources.endpoints import Files

_PREDICTIONS_SCHEMA = (
    "camera_id string, event_time timestamp, event_date date, label string, confidence float, "
    "msg_partition int, msg_offset bigint"
)


def backfill_predictions(
    archive: DataFrame,
    scorer: Scorer,
    predictions_table: Files,
    rejected_table: Files,
    decoder: Decoder | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Write one prediction per window, partitioned by `event_date`, and return the table.

    A rerun overwrites the partitions it produces.

    `since` and `until` are the inclusive UTC date range to score. Windows still look back to earlier frames,
    so backfilling one day at a time produces the same table as a single run.
    """
    start_ms = midnight_ms(since) if since else None
    records = between(archive, start_ms, midnight_ms(until) + DAY_MS if until else None)
    event_ms = F.unix_millis("msg_timestamp")
    event_date = utc_date(event_ms).alias("event_date")

    def write_predictions(frames: DataFrame) -> None:
        if since:
            frames = frames.unionByName(
                _get_lookback_frames(between(archive, None, start_ms), scorer, decoder)
            )
        predictions = scorer.score_windows(frames, FRAME_ORDER).select(
            "camera_id",
            F.timestamp_millis(event_ms).alias("event_time"),
            event_date,
            scorer.label,
            scorer.confidence.cast("float").alias("confidence"),
            *RECORD_ID,
        )
        predictions_table.replace_partitions(predictions, "event_date")

    with cached(scorer.project_records(records, decoder), at_once=True) as projected:
        usable, rejected = split_usable_and_rejected(projected)
        run_concurrently(
            archive.sparkSession,
            lambda: write_predictions(usable),
            lambda: rejected_table.replace_partitions(
                rejected.select("*", event_date), "event_date"
            ),
        )
    return predictions_table.read_written(archive.sparkSession, _PREDICTIONS_SCHEMA)


def _get_lookback_frames(
    history: DataFrame, scorer: Scorer, decoder: Decoder | None
) -> DataFrame:
    """Return each camera's latest `scorer.length - 1` usable frames from `history`, projected.

    That is one frame short of a full window, so these frames produce no predictions of their own.
    """
    latest = get_latest_usable_frames(history, scorer.length - 1, decoder)
    candidates, _ = split_usable_and_rejected(
        scorer.project_records(prune_to_records(history, latest), decoder)
    )
    return candidates.join(latest, list(RECORD_ID), "left_semi").checkpoint()
