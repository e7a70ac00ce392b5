"""DuckDB SQL for the deterministic training set queries."""

CLIP_SUMMARY = """
WITH shapes AS (
    SELECT clip_id, len(seq) AS steps, list_transform(seq, lambda v: len(v)) AS widths,
           unnest([CASE label_idx WHEN 0 THEN 'NonFight' WHEN 1 THEN 'Fight' ELSE 'unlabelled' END, 'all'])
               AS class_name
    FROM feature_clips
)
SELECT class_name, count(clip_id) AS n_clips,
       count(*) FILTER (steps = 16 AND list_count(widths) = 16 AND list_unique(widths) = 1) AS n_valid,
       CAST(min(steps) AS INT) AS min_steps, CAST(max(steps) AS INT) AS max_steps,
       CAST(min(list_min(widths)) AS INT) AS min_width, CAST(max(list_max(widths)) AS INT) AS max_width
FROM (SELECT unnest(['NonFight', 'Fight', 'unlabelled', 'all']) AS class_name) LEFT JOIN shapes USING (class_name)
GROUP BY class_name
"""

TARGETS = """
SELECT clip_id, label_idx, CASE label_idx WHEN 0 THEN 'NonFight' WHEN 1 THEN 'Fight' END AS class_name,
       CAST(CASE label_idx WHEN 0 THEN [1, 0] WHEN 1 THEN [0, 1] END AS FLOAT[]) AS target
FROM feature_clips
"""
