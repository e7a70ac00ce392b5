"""DuckDB SQL equivalents of the window and clip queries."""

USABLE_FEATURES_CTE = """
usable AS (
    SELECT DISTINCT *, CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS ts_ms
    FROM frame_features
    WHERE camera_id IS NOT NULL AND len(list_filter(features, lambda x: isfinite(x))) = len(features)
)"""

UNIFORM_CLIPS_CTE = """
even_clips AS (
    SELECT *, len(seq[1]) AS width
    FROM feature_clips
    WHERE len(seq) > 0 AND len(seq) = len(list_filter(
        seq, lambda v: len(v) = len(seq[1]) AND len(list_filter(v, lambda x: isfinite(x))) = len(v)))
)"""

_WINDOW_COLUMNS = """
camera_id, seq_no, first_value(seq_no) OVER recent AS first_seq_no, ts_ms, list(features) OVER recent AS seq"""

WINDOWS = f"""
WITH {USABLE_FEATURES_CTE}
SELECT {_WINDOW_COLUMNS}
FROM usable
WINDOW recent AS (PARTITION BY camera_id ORDER BY ts, seq_no ROWS 15 PRECEDING)
QUALIFY len(seq) = 16
"""

ON_TIME_WINDOWS = f"""
WITH {USABLE_FEATURES_CTE}, on_time AS (
    SELECT * FROM usable
    QUALIFY max(epoch_us(ts)) OVER (PARTITION BY camera_id ORDER BY seq_no) - epoch_us(ts) <= 5000000
)
SELECT {_WINDOW_COLUMNS}
FROM on_time
WINDOW recent AS (PARTITION BY camera_id ORDER BY ts, seq_no ROWS 15 PRECEDING)
QUALIFY len(seq) = 16
"""

INTERVAL_WINDOWS = f"""
WITH {USABLE_FEATURES_CTE}
SELECT {_WINDOW_COLUMNS}, batch_ms
FROM (SELECT *, CAST(floor(ts_ms / 2000) AS BIGINT) * 2000 AS batch_ms FROM usable)
WINDOW recent AS (PARTITION BY camera_id, batch_ms ORDER BY ts, seq_no ROWS 15 PRECEDING)
QUALIFY len(seq) = 16
"""

CLIP_SHAPES = """
WITH checked AS (
    SELECT *, CASE WHEN seq IS NULL THEN 'null_sequence'
                   WHEN len(seq) <> 16 THEN 'wrong_length'
                   WHEN list_count(seq) <> 16 THEN 'null_vector'
                   WHEN list_unique(list_transform(seq, lambda v: len(v))) > 1 THEN 'uneven_width'
              END AS reason
    FROM feature_clips
)
SELECT clip_id, reason IS NULL AS is_valid, reason, CAST(if(reason IS NULL, len(seq[1]), NULL) AS INT) AS width
FROM checked
"""

SHIFTED_VECTORS = f"""
WITH {UNIFORM_CLIPS_CTE}
SELECT clip_id, CAST(pos AS INT) AS pos,
       list_transform(seq[pos + 1], lambda own, k: CASE WHEN k <= width // 4 THEN coalesce(seq[pos][k], 0)
                                                        WHEN k <= width // 4 * 2 THEN coalesce(seq[pos + 2][k], 0)
                                                        ELSE own END) AS features
FROM (SELECT *, unnest(range(len(seq))) AS pos FROM even_clips)
"""

MEAN_VECTORS = f"""
WITH {UNIFORM_CLIPS_CTE}
SELECT clip_id, label_idx, CAST(len(seq) AS INT) AS n_steps,
       list_transform(range(width), lambda k: list_avg(list_transform(seq, lambda v: v[k + 1]))) AS pooled
FROM even_clips
"""
