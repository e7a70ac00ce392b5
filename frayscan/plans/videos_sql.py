"""DuckDB SQL for the video queries that depend only on file paths."""

LABELED_VIDEOS_CTE = """
segments AS (
    SELECT path, content, string_split(path, '/') AS parts, string_split(path, '.')[-1] AS extension FROM video_files
), labeled AS (
    SELECT path, parts[1] AS split, parts[2] AS class_name, extension, octet_length(content) AS n_bytes
    FROM segments
    WHERE len(parts) = 3 AND split IN ('train', 'val') AND class_name <> ''
          AND extension IN ('mp4', 'avi', 'mkv', 'flv', 'webm')
)"""

CLASS_INDEXES = f"""
WITH {LABELED_VIDEOS_CTE}, classes AS (
    SELECT DISTINCT parts[2] AS class_name, CAST(dense_rank() OVER (ORDER BY parts[2]) - 1 AS INT) AS sorted_idx
    FROM segments
    WHERE len(parts) >= 3 AND parts[1] = 'train' AND parts[2] <> ''
)
SELECT path, split, class_name, sorted_idx,
       CASE class_name WHEN 'NonFight' THEN 0 WHEN 'Fight' THEN 1 END AS listed_idx
FROM labeled LEFT JOIN classes USING (class_name)
"""
