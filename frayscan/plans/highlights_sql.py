"""DuckDB SQL equivalents of the highlight queries."""

from frayscan.plans.alerts_sql import ALERTS_CTE, INCIDENTS_CTE
from frayscan.plans.frames_sql import FRAMES_CTE

_CLIP_PATH_EXPR = """
'highlights/' || replace(replace(replace(url_encode(camera_id), '%20', '+'), '%2A', '*'), '~', '%7E')
              || '_' || ts_ms || '.mp4'"""

_ALERT_FRAME_PAIRS_CTE = f"""
{ALERTS_CTE}, {FRAMES_CTE}, pairs AS (
    SELECT a.msg_partition AS alert_partition, a.msg_offset AS alert_offset, a.camera_id, a.ts_ms,
           f.ts_ms AS frame_ms, f.msg_timestamp, f.msg_partition AS frame_partition, f.msg_offset AS frame_offset,
           octet_length(f.msg_value) AS n_bytes
    FROM accepted a JOIN frames f USING (camera_id)
    WHERE f.readable AND f.ts_ms - greatest(0, a.ts_ms - 2000) BETWEEN 0 AND 3999
)"""

HIGHLIGHT_DOCUMENTS = f"""
WITH {_ALERT_FRAME_PAIRS_CTE}, found AS (
    SELECT alert_partition AS msg_partition, alert_offset AS msg_offset, count(*) AS n FROM pairs GROUP BY ALL
)
SELECT msg_partition, msg_offset, camera_id, epoch_ms(ts_ms) AT TIME ZONE 'UTC' AS event_time, ts_ms, label,
       confidence, CASE WHEN n > 0 THEN {_CLIP_PATH_EXPR} END AS clip_path, coalesce(n, 0) AS n_frames
FROM accepted LEFT JOIN found USING (msg_partition, msg_offset)
"""

CLIP_FRAMES = f"""
WITH {_ALERT_FRAME_PAIRS_CTE}
SELECT alert_partition, alert_offset,
       CAST(row_number() OVER (PARTITION BY alert_partition, alert_offset
                               ORDER BY msg_timestamp, frame_partition, frame_offset) - 1 AS INT) AS pos,
       camera_id, frame_ms, frame_partition, frame_offset
FROM pairs
"""

FOOTAGE_MATCHES = f"""
WITH {_ALERT_FRAME_PAIRS_CTE}
SELECT alert_partition, alert_offset, camera_id, ts_ms, count(*) AS n_frames, CAST(sum(n_bytes) AS BIGINT) AS n_bytes,
       min(frame_ms) AS first_frame_ms, max(frame_ms) AS last_frame_ms
FROM pairs
GROUP BY ALL
"""

RECORDS_AFTER_EXPIRY = f"""
WITH {_ALERT_FRAME_PAIRS_CTE}
SELECT msg_partition, msg_offset, camera_id, ts_ms, md5(msg_value) AS value_md5,
       if(ts_ms < epoch_ms(TIMESTAMP '2025-03-12'), 'highlight', 'recent') AS kept_as
FROM frames
WHERE kept_as = 'recent' OR (msg_partition, msg_offset) IN (SELECT (frame_partition, frame_offset) FROM pairs)
"""

CUT_LIST = f"""
WITH {ALERTS_CTE}, files AS (
    SELECT recording_id, camera_id, CAST(floor(epoch_us(started_at) / 1000) AS BIGINT) AS started_ms,
           if(isfinite(fps) AND fps > 0, fps, 10) AS rate, CAST('0x' || hex(content[5:6]) AS INT) AS n
    FROM recordings
    WHERE octet_length(content) >= 6 AND content[1:4] = 'RAWV'
), cuts AS (
    SELECT *, greatest(0, ts_ms - started_ms - 2000) AS cut_ms
    FROM accepted JOIN files USING (camera_id)
    WHERE ts_ms >= started_ms AND ts_ms < started_ms + floor(n * 1000 / rate)
)
SELECT msg_partition, msg_offset, recording_id, printf('%d.%03d', cut_ms // 1000, cut_ms % 1000) AS start_text,
       4 AS duration_s,
       CAST(len(list_filter(range(n), lambda i: floor(i * 1000 / rate) - cut_ms BETWEEN 0 AND 3999)) AS INT)
           AS n_frames,
       {_CLIP_PATH_EXPR} AS clip_path
FROM cuts
"""

INCIDENT_FOOTAGE = f"""
WITH {ALERTS_CTE}, {INCIDENTS_CTE}, {FRAMES_CTE}
SELECT i.camera_id, first_ms, count(msg_value) AS n_frames,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS n_bytes,
       md5(unhex(string_agg(hex(msg_value), '' ORDER BY msg_timestamp, msg_partition, msg_offset))) AS footage_md5
FROM incidents i LEFT JOIN (SELECT * FROM frames WHERE readable) f
     ON f.camera_id = i.camera_id AND f.ts_ms >= first_ms - 2000 AND f.ts_ms < last_ms + 2000
GROUP BY i.camera_id, first_ms
"""
