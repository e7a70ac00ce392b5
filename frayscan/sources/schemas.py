"""Explicit schemas for the input tables and topics. Schema inference is never used."""

_KAFKA_METADATA_FIELDS = "msg_timestamp timestamp, msg_partition int, msg_offset bigint"

FRAME_RECORDS_SCHEMA = f"msg_key binary, msg_value binary, msg_headers array<struct<key: string, value: binary>>, {_KAFKA_METADATA_FIELDS}"
ALERT_RECORDS_SCHEMA = f"msg_key string, msg_value string, {_KAFKA_METADATA_FIELDS}"
STORED_EVENTS_SCHEMA = "camera_id string, event_time timestamp, probability float"
RECORDINGS_SCHEMA = "recording_id bigint, camera_id string, started_at timestamp, fps double, content binary"
VIDEO_FILES_SCHEMA = "path string, modified_at timestamp, content binary"
JPEG_FILES_SCHEMA = (
    "file_name string, camera_id string, taken_at timestamp, content binary"
)
FRAME_FEATURES_SCHEMA = (
    "seq_no bigint, camera_id string, ts timestamp, features array<float>"
)
FEATURE_CLIPS_SCHEMA = "clip_id bigint, label_idx int, seq array<array<float>>"
CLIP_SCORES_SCHEMA = (
    "clip_id bigint, run_name string, epoch_no int, y_true int, scores array<float>"
)

# `classes` and `clip_frames` are optional. If they are absent, models use the default classes and clip length.
MODEL_WEIGHTS_SCHEMA = "tensor_name string, dims array<int>, weights array<float>, classes array<string>, clip_frames int"

SCHEMAS_BY_TABLE = {
    "frame_records": FRAME_RECORDS_SCHEMA,
    "alert_records": ALERT_RECORDS_SCHEMA,
    "stored_events": STORED_EVENTS_SCHEMA,
    "recordings": RECORDINGS_SCHEMA,
    "video_files": VIDEO_FILES_SCHEMA,
    "jpeg_files": JPEG_FILES_SCHEMA,
    "frame_features": FRAME_FEATURES_SCHEMA,
    "feature_clips": FEATURE_CLIPS_SCHEMA,
    "clip_scores": CLIP_SCORES_SCHEMA,
    "model_weights": MODEL_WEIGHTS_SCHEMA,
}
