"""Entry points that wire each job to its sources, sinks and settings. Streaming jobs block until their query ends."""

from __future__ import annotations

from datetime import date
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from frayscan.defaults import (
    ALERT_THRESHOLD,
    FRAME_RATE,
    ALLOWED_LATENESS_MS,
    WINDOW_FRAMES,
)
from frayscan.functions.pictures import Decoder
from frayscan.functions.times import midnight_ms
from frayscan.jobs import datasets, exports, upkeep
from frayscan.jobs.backfill import backfill_predictions
from frayscan.jobs.publisher import publish_recordings
from frayscan.jobs.system import frames_to_highlights, recordings_to_highlights
from frayscan.models.store import load_model, load_onnx_model, load_tensors
from frayscan.operators.alerts import accepted, filter_fight_alerts, parse_alerts
from frayscan.operators.audits import confirm_alerts
from frayscan.operators.highlights import ClipSpan
from frayscan.operators.incidents import alerts_to_incidents, merge_incidents
from frayscan.operators.scoring import Scorer
from frayscan.sources import folders, schemas
from frayscan.sources.archives import Archive
from frayscan.sources.endpoints import Files, Sink, Source, Topic
from frayscan.streaming import alerts as alert_streams
from frayscan.streaming import frames as frame_streams
from frayscan.streaming.dashboard import Monitor, start_activity
from frayscan.streaming.detector import Detector, DetectorSinks
from frayscan.streaming.highlights import HighlightSinks, start_highlights
from frayscan.streaming.matching import matching_job
from frayscan.streaming.runs import Run
from frayscan.streaming.sequences import build_sequence_job
from frayscan.training import recipes

DESCRIPTOR_MODEL = "hog_linear"
EDGE_MODEL = "edge_linear"
ATTENTION_MODEL = "served"

_CLIP_RECIPES = {
    "pooled": recipes.train_pooled_classifier,
    "logistic": recipes.fit_logistic_scorer,
    "early-stopping": recipes.train_with_early_stopping,
}
_DESCRIPTOR_RECIPES = {
    "descriptor": recipes.train_descriptor_classifier,
    "attention": recipes.train_attention_network,
}
RECIPES = (*_CLIP_RECIPES, *_DESCRIPTOR_RECIPES, "pixel", "motion")


def publish(
    spark: SparkSession, recordings: Files, frames: Source, fps: float = FRAME_RATE
) -> None:
    """Publish recorded camera files as frame messages."""
    publish_recordings(recordings.read(spark, schemas.RECORDINGS_SCHEMA), frames, fps)


def detect(
    spark: SparkSession,
    frames: Source,
    alerts: Sink,
    weights: Files,
    run: Run,
    events: Sink | None = None,
    rejected: Sink | None = None,
    model: str = DESCRIPTOR_MODEL,
    window: int | None = None,
    threshold: float = ALERT_THRESHOLD,
    decoder: Decoder | None = None,
    time_source: str = "record",
    late_by: str = "camera",
    start: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Score every window of the frame stream and emit fight alerts."""
    sinks = DetectorSinks(alerts, events, rejected=rejected)
    records = run.feed(
        spark,
        _frame_source(frames, run, start, batch_limit),
        schemas.FRAME_RECORDS_SCHEMA,
        spread=True,
    )
    detector = Detector(
        _load_scorer(spark, weights, model, window), sinks, run, threshold
    )
    if late_by == "camera":
        detector.on_records(records, decoder, time_source).run_to_end()
    elif (late_by, time_source) == ("partition", "record"):
        detector.on_punctual_records(
            records, decoder, _watermark_delay_ms(run)
        ).run_to_end()
    else:
        raise ValueError(
            "frames are late by camera, or by partition when they are timed by their record"
        )


def watch(
    spark: SparkSession,
    frames: Source,
    weights: Files,
    out: Files,
    run: Run,
    span: ClipSpan,
    model: str = DESCRIPTOR_MODEL,
    threshold: float = ALERT_THRESHOLD,
    decoder: Decoder | None = None,
    time_source: str = "record",
) -> None:
    """Run the detector and alert consumer together, turning the frame stream into highlight documents."""
    source = _frame_source(frames, run)
    scorer = _load_scorer(spark, weights, model)
    frames_to_highlights(
        spark, source, scorer, out, run, time_source, threshold, span, decoder
    )


def detect_stills(
    spark: SparkSession,
    folder: str,
    catalog: Files,
    alerts: Sink,
    weights: Files,
    run: Run,
    outcomes: Sink | None = None,
    model: str = DESCRIPTOR_MODEL,
    threshold: float = ALERT_THRESHOLD,
) -> None:
    """Stream a folder of JPEG stills and their catalog, detect fights and track the outcome of every file."""
    detector = Detector(
        _load_scorer(spark, weights, model),
        DetectorSinks(alerts, outcomes=outcomes),
        run,
        threshold,
    )
    detector.follow_stills(
        folder, catalog.read_stream(spark, schemas.JPEG_FILES_SCHEMA)
    )


def detect_features(
    spark: SparkSession,
    features: Files,
    alerts: Sink,
    weights: Files,
    run: Run,
    model: str = EDGE_MODEL,
    threshold: float = ALERT_THRESHOLD,
) -> None:
    """Run the detector on feature vectors extracted by edge cameras."""
    detector = Detector(
        _load_scorer(spark, weights, model), DetectorSinks(alerts), run, threshold
    )
    detector.on_features(
        run.feed(spark, features, schemas.FRAME_FEATURES_SCHEMA)
    ).run_to_end()


def highlights(
    spark: SparkSession,
    alerts: Source,
    archive: Archive,
    documents: Sink,
    clip_frames: Sink,
    dead_letters: Sink,
    run: Run,
    span: ClipSpan,
    decoder: Decoder | None = None,
) -> None:
    """Write a highlight document for every alert, and route invalid messages to the dead-letter sink."""
    sinks = HighlightSinks(documents, clip_frames, dead_letters)
    start_highlights(
        _read_alert_stream(spark, alerts), archive, sinks, run, span, decoder
    ).awaitTermination()


def monitor(
    spark: SparkSession,
    frames: Source,
    alerts: Source,
    out: Files,
    run: Run,
    threshold: float = ALERT_THRESHOLD,
    decoder: Decoder | None = None,
) -> None:
    """Continuously update the dashboard's counters, camera status and alert log."""
    streams = _read_frame_stream(spark, frames, run), _read_alert_stream(spark, alerts)
    Monitor(out).start(*streams, run, threshold, decoder).awaitTermination()


def system(
    spark: SparkSession,
    recordings: Files,
    weights: Files,
    out: Files,
    span: ClipSpan,
    model: str = DESCRIPTOR_MODEL,
    fps: float = FRAME_RATE,
    threshold: float = ALERT_THRESHOLD,
) -> None:
    """Run the publisher, detector and alert consumer on recorded footage."""
    recordings_df = recordings.read(spark, schemas.RECORDINGS_SCHEMA)
    recordings_to_highlights(
        recordings_df, _load_scorer(spark, weights, model), out, fps, threshold, span
    )


def backfill(
    spark: SparkSession,
    archive: Archive,
    weights: Files,
    out: Files,
    model: str = DESCRIPTOR_MODEL,
    decoder: Decoder | None = None,
    since: date | None = None,
    until: date | None = None,
) -> None:
    """Backfill predictions, partitioned by date, for every window in the frame archive or in a date range of it."""
    records = archive.read(spark, schemas.FRAME_RECORDS_SCHEMA, spread=True)
    scorer = _load_scorer(spark, weights, model)
    backfill_predictions(
        records, scorer, out / "predictions", out / "rejected", decoder, since, until
    )


def confirm(
    spark: SparkSession,
    alerts: Source,
    archive: Archive,
    weights: Files,
    out: Files,
    span: ClipSpan,
    model: str = ATTENTION_MODEL,
    threshold: float = ALERT_THRESHOLD,
    decoder: Decoder | None = None,
) -> None:
    """Rescore the footage around each fight alert with a second model and write the results."""
    alerts_df = filter_fight_alerts(
        parse_alerts(alerts.read(spark, schemas.ALERT_RECORDS_SCHEMA)), threshold
    )
    records = archive.read(spark, schemas.FRAME_RECORDS_SCHEMA, spread=True)
    out.create(
        confirm_alerts(
            alerts_df,
            records,
            _load_scorer(spark, weights, model),
            span,
            threshold,
            decoder,
        )
    )


def import_videos(spark: SparkSession, folder: str, out: Files) -> None:
    """Convert a directory tree of AVI, MP4 or similar videos into the training input table. Requires PyAV."""
    datasets.import_videos(folders.read_videos(spark, folder), out)


def train(
    spark: SparkSession,
    recipe: str,
    data: Files,
    out: Files,
    weights: Files | None = None,
) -> None:
    """Train, evaluate and save a model. The pixel and motion recipes require pretrained weights."""
    if recipe in _CLIP_RECIPES:
        _CLIP_RECIPES[recipe](data.read(spark, schemas.FEATURE_CLIPS_SCHEMA), out)
    elif recipe in _DESCRIPTOR_RECIPES:
        _DESCRIPTOR_RECIPES[recipe](_read_videos(spark, data), out)
    elif recipe == "pixel" and weights:
        recipes.train_pixel_classifier(
            _read_videos(spark, data), load_tensors(spark, weights, "patch"), out
        )
    elif recipe == "motion" and weights:
        encoder = load_tensors(spark, weights, "patch")
        head = load_model(spark, weights, "motion")
        recipes.finetune_motion_network(_read_videos(spark, data), encoder, head, out)
    else:
        raise ValueError(
            f"the recipe must be one of {', '.join(RECIPES)}, and the last two need weights"
        )


def archive(spark: SparkSession, frames: Source, out: Files, run: Run) -> None:
    """Archive the frame stream from its earliest offset, partitioned by date and compacted incrementally."""
    records = frames.read_stream(spark, schemas.FRAME_RECORDS_SCHEMA)
    frame_streams.start_archive(records, Archive(out.path), run).awaitTermination()


def compact(
    spark: SparkSession, archive: Archive, file_bytes: int = upkeep.TARGET_FILE_BYTES
) -> None:
    """Compact the archive's small files, and print the obsolete folders that can then be deleted."""
    upkeep.compact_archive(spark, archive, file_bytes)
    print(*archive.obsolete_folders(spark), sep="\n")


def expire(
    spark: SparkSession,
    archive: Archive,
    alerts: Source,
    cutoff: date,
    span: ClipSpan,
    decoder: Decoder | None = None,
) -> None:
    """Expire old footage not used by any highlight, and print the obsolete archive folders that can then be deleted."""
    alerts_df = accepted(parse_alerts(alerts.read(spark, schemas.ALERT_RECORDS_SCHEMA)))
    upkeep.expire_archive(archive, alerts_df, midnight_ms(cutoff), span, decoder)
    print(*archive.obsolete_folders(spark), sep="\n")


def dedupe(
    spark: SparkSession, frames: Source, sink: Sink, rejected: Sink, run: Run
) -> None:
    """Deduplicate frames that a camera resent within the watermark delay."""
    records = _read_frame_stream(spark, frames.in_small_batches(spark), run)
    frame_streams.start_deduplication(records, sink, rejected, run).awaitTermination()


def split_late(
    spark: SparkSession, frames: Source, sink: Sink, rejected: Sink, run: Run
) -> None:
    """Route frames that lag their partition by more than the watermark delay to the rejected sink."""
    records = _read_frame_stream(spark, frames, run)
    frame_streams.start_lateness_split(
        records, sink, rejected, run, _watermark_delay_ms(run)
    ).awaitTermination()


def live_view(
    spark: SparkSession,
    frames: Source,
    out: Files,
    run: Run,
    decoder: Decoder | None = None,
) -> None:
    """Maintain a table with the latest frame from each camera."""
    frame_streams.start_live_view(
        _read_frame_stream(spark, frames, run), out, run, decoder=decoder
    ).awaitTermination()


def sequences(
    spark: SparkSession,
    features: Files,
    sink: Sink,
    run: Run,
    rejected: Sink | None = None,
    window: int = WINDOW_FRAMES,
) -> None:
    """Build each camera's sliding windows of feature vectors, in time order."""
    stream = features.read_stream(spark, schemas.FRAME_FEATURES_SCHEMA)
    build_sequence_job(
        stream, sink, run, window, _watermark_delay_ms(run), rejected
    ).run_to_end()


def validate(
    spark: SparkSession, alerts: Source, sink: Sink, dead_letters: Sink, run: Run
) -> None:
    """Validate alert messages and route invalid ones to the dead-letter sink."""
    alert_streams.start_validation(
        _read_alert_stream(spark, alerts), sink, dead_letters, run
    ).awaitTermination()


def notices(
    spark: SparkSession,
    alerts: Source,
    sink: Sink,
    run: Run,
    threshold: float = ALERT_THRESHOLD,
) -> None:
    """Write a notification message for every alert above the threshold."""
    alert_streams.start_notifications(
        _read_alert_stream(spark, alerts), sink, run, threshold
    ).awaitTermination()


def incidents(
    spark: SparkSession,
    alerts: Source,
    sink: Sink,
    run: Run,
    threshold: float = ALERT_THRESHOLD,
) -> None:
    """Emit each incident once, after its camera has stopped raising alerts."""
    alert_streams.incident_job(
        run.feed(spark, alerts, schemas.ALERT_RECORDS_SCHEMA), sink, run, threshold
    ).run_to_end()


def merge_events(
    spark: SparkSession,
    alerts: Source,
    out: Files,
    rejected: Sink,
    run: Run,
    threshold: float = ALERT_THRESHOLD,
) -> None:
    """Merge fight alerts into an event table keyed by camera and timestamp."""
    table = alert_streams.EventTable(out, rejected)
    table.start_merging(
        _read_alert_stream(spark, alerts), run, threshold
    ).awaitTermination()


def activity(
    spark: SparkSession,
    frames: Source,
    alerts: Source,
    sink: Sink,
    run: Run,
    rejected: Sink | None = None,
    threshold: float = ALERT_THRESHOLD,
    decoder: Decoder | None = None,
) -> None:
    """Count frames and alerts per camera in five-second windows. Live runs count alerts with bad timestamps as rejected."""
    streams = _read_frame_stream(spark, frames, run), _read_alert_stream(spark, alerts)
    start_activity(
        *streams, sink, run, rejected, threshold, decoder=decoder
    ).awaitTermination()


def match(
    spark: SparkSession,
    alerts: Source,
    frames: Source,
    sink: Sink,
    run: Run,
    span: ClipSpan,
    decoder: Decoder | None = None,
) -> None:
    """Join the alert stream with the frame stream. The watermark delay must cover the detector's latency."""
    streams = _read_alert_stream(spark, alerts), _read_frame_stream(spark, frames, run)
    matching_job(*streams, sink, run, span, decoder).run_to_end()


def export_videos(
    spark: SparkSession,
    alerts: Source,
    archive: Archive,
    out: Files,
    span: ClipSpan,
    decoder: Decoder | None = None,
    codec: str = "png",
) -> None:
    """Export the footage around each alert as an MP4 file."""
    alerts_df = accepted(parse_alerts(alerts.read(spark, schemas.ALERT_RECORDS_SCHEMA)))
    exports.export_highlight_videos(
        alerts_df,
        archive.read(spark, schemas.FRAME_RECORDS_SCHEMA),
        out.path,
        span,
        decoder,
        codec,
    )


def export_incidents(
    spark: SparkSession,
    alerts: Source,
    archive: Archive,
    out: Files,
    span: ClipSpan,
    decoder: Decoder | None = None,
) -> None:
    """Export the footage of each incident as a single file."""
    alerts_df = filter_fight_alerts(
        parse_alerts(alerts.read(spark, schemas.ALERT_RECORDS_SCHEMA))
    )
    incidents_df = merge_incidents(alerts_to_incidents(alerts_df), span.length_ms)
    exports.export_incident_footage(
        incidents_df,
        archive.read(spark, schemas.FRAME_RECORDS_SCHEMA),
        out.path,
        span,
        decoder,
    )


def query(
    spark: SparkSession, name: str, data_dir: str, out: Files | None = None
) -> None:
    """Run a predefined query on a directory of tables, and write the result or show its first rows."""
    module, _, function = name.rpartition(".")
    result_df = resolve_name(f"frayscan.plans.{module}:{function}")(spark, data_dir)
    if out:
        out.create(result_df)
    else:
        result_df.show(truncate=60)


COMMANDS = (
    *(
        publish,
        detect,
        detect_stills,
        detect_features,
        highlights,
        monitor,
        system,
        backfill,
        import_videos,
        train,
    ),
    *(
        watch,
        archive,
        compact,
        expire,
        dedupe,
        split_late,
        live_view,
        sequences,
        confirm,
    ),
    *(
        validate,
        notices,
        incidents,
        merge_events,
        activity,
        match,
        export_videos,
        export_incidents,
        query,
    ),
)


def _load_scorer(
    spark: SparkSession, weights: Files, model: str, window: int | None = None
) -> Scorer:
    if weights.path.endswith(".onnx"):
        return Scorer(spark, load_onnx_model(spark, weights.path))
    return Scorer(spark, load_model(spark, weights, model, window))


def _read_videos(spark: SparkSession, table: Files) -> DataFrame:
    return table.read(spark, schemas.VIDEO_FILES_SCHEMA, spread=True)


def _frame_source(
    frames: Source, run: Run, start: str | None = None, batch_limit: int | None = None
) -> Source:
    """Set the starting offsets (latest by default for live runs) and the per-trigger limit on Kafka messages or files."""
    if isinstance(frames, Topic):
        frames = frames.with_options(
            startingOffsets=start or ("latest" if run.is_live else "earliest")
        )
    limit_option = (
        "maxOffsetsPerTrigger" if isinstance(frames, Topic) else "maxFilesPerTrigger"
    )
    return (
        frames.with_options(**{limit_option: str(batch_limit)})
        if batch_limit
        else frames
    )


def _read_frame_stream(spark: SparkSession, frames: Source, run: Run) -> DataFrame:
    return _frame_source(frames, run).read_stream(spark, schemas.FRAME_RECORDS_SCHEMA)


def _read_alert_stream(spark: SparkSession, alerts: Source) -> DataFrame:
    return alerts.read_stream(spark, schemas.ALERT_RECORDS_SCHEMA)


def _watermark_delay_ms(run: Run) -> int:
    """Return the run's allowed lateness or the default, for jobs that must detect late rows even in a backlog run."""
    return ALLOWED_LATENESS_MS if run.lateness_ms is None else run.lateness_ms
