"""DuckDB SQL reference implementations of the dashboard and feed health queries."""

from frayscan.plans.alerts_sql import ALERTS_CTE
from frayscan.plans.frames_sql import FRAMES_CTE

_ALERT_LOG_CTE = """
alert_log AS (
    SELECT CAST(row_number() OVER (ORDER BY ts_ms DESC, msg_partition DESC, msg_offset DESC) AS INT) AS row_no,
           msg_partition, msg_offset, camera_id, ts_ms, printf('%.2f', confidence) AS conf_text
    FROM shown
    QUALIFY row_no <= 50
)"""

ALERT_LOG = f"WITH {ALERTS_CTE}, {_ALERT_LOG_CTE} SELECT * FROM alert_log"

TOTALS = f"""
WITH {ALERTS_CTE}, {FRAMES_CTE}
SELECT (SELECT count(*) FROM frames WHERE readable) AS n_frames, (SELECT count(*) FROM shown) AS n_alerts
"""

CAMERA_STATUS = f"""
WITH {ALERTS_CTE}, {FRAMES_CTE}, {_ALERT_LOG_CTE}, seen AS (
    SELECT camera_id, 'frame' AS kind FROM frames WHERE readable
    UNION ALL BY NAME SELECT camera_id, 'logged' AS kind FROM alert_log
    UNION ALL BY NAME
    SELECT camera_id, 'alert' AS kind, ts_ms, confidence, ts_ms > max(ts_ms) OVER () - 5000 AS is_fresh FROM shown
)
SELECT camera_id, count(*) FILTER (kind = 'frame') AS n_frames, count(*) FILTER (kind = 'alert') AS n_alerts,
       count(*) FILTER (kind = 'logged') AS n_recent, if(bool_or(is_fresh), 'FIGHT', 'Normal') AS status,
       last(confidence ORDER BY ts_ms, confidence) FILTER (is_fresh) AS confidence
FROM seen
GROUP BY camera_id
"""

STATUS_HISTORY = f"""
WITH {ALERTS_CTE}, fighting AS (
    SELECT camera_id, CAST(ceil(ts_ms / 5000) AS BIGINT) * 5000 AS as_of_ms, 'FIGHT' AS status,
           max(ts_ms) AS alert_ms, last(confidence ORDER BY ts_ms, confidence) AS confidence
    FROM shown
    WHERE camera_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT * FROM fighting
UNION ALL BY NAME
SELECT *, 'Normal' AS status
FROM (SELECT camera_id, as_of_ms + 5000 AS as_of_ms FROM fighting EXCEPT SELECT camera_id, as_of_ms FROM fighting)
"""

ALERTS_BY_THRESHOLD = f"""
WITH {ALERTS_CTE}
SELECT CAST(pct AS INT) AS threshold_pct, count(confidence) AS n_alerts, count(DISTINCT camera_id) AS n_cameras
FROM range(101) AS slider(pct)
LEFT JOIN (SELECT * FROM accepted WHERE NOT isnan(confidence)) ON confidence >= CAST(pct AS DOUBLE) / 100
GROUP BY pct
"""

CAMERA_ACTIVITY = f"""
WITH {ALERTS_CTE}, {FRAMES_CTE}
SELECT camera_id, CAST(floor(ts_ms / 5000) AS BIGINT) * 5000 AS window_ms, count(*) FILTER (readable) AS n_frames,
       count(*) FILTER (NOT readable) AS n_unreadable, count(*) FILTER (readable IS NULL) AS n_alerts
FROM (SELECT camera_id, ts_ms, readable FROM frames UNION ALL SELECT camera_id, ts_ms, NULL FROM shown)
WHERE camera_id IS NOT NULL
GROUP BY 1, 2
"""

FEED_HEALTH = f"""
WITH {FRAMES_CTE}, steps AS (
    SELECT camera_id, readable, ts_ms - lag(ts_ms) OVER (PARTITION BY camera_id ORDER BY ts_ms) AS gap_ms,
           msg_timestamp < max(msg_timestamp) OVER (PARTITION BY camera_id, msg_partition ORDER BY msg_offset) AS behind
    FROM frames
    WHERE camera_id IS NOT NULL
)
SELECT camera_id, count(*) AS n_records, count(*) FILTER (NOT readable) AS n_unreadable,
       list(gap_ms ORDER BY gap_ms NULLS LAST)[(count(gap_ms) + 1) // 2] AS median_gap_ms, max(gap_ms) AS max_gap_ms,
       count(*) FILTER (gap_ms >= 1000) AS n_stalls, count(*) FILTER (behind) AS n_out_of_order
FROM steps
GROUP BY camera_id
"""
