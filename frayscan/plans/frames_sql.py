"""DuckDB SQL equivalents of the frame queries."""

# Casting a BLOB to VARCHAR escapes line feeds as \x0A, so the header regex matches that form.
FRAMES_CTE = r"""
frames AS (
    SELECT msg_partition, msg_offset, msg_timestamp, msg_value,
           decode(msg_key) AS camera_id,
           CAST(floor(epoch_us(msg_timestamp) / 1000) AS BIGINT) AS ts_ms,
           regexp_extract(CAST(msg_value[1:30] AS VARCHAR), '^P([56])\\x0A([1-9]\d*) ([1-9]\d*)\\x0A255\\x0A',
                          ['kind', 'width', 'height']) AS head,
           TRY_CAST(head['width'] AS INT) AS width,
           TRY_CAST(head['height'] AS INT) AS height,
           coalesce(octet_length(msg_value) = 9 + length(head['width'] || head['height'])
                    + CAST(width AS BIGINT) * height * if(head['kind'] = '5', 1, 3), false) AS readable,
           list_filter(msg_headers, lambda h: h.key = 'ts')[-1].value AS ts_header,
           decode(list_filter(msg_headers, lambda h: h.key = 'frame_id')[-1].value) AS frame_id
    FROM frame_records
)"""

ARCHIVED_FRAMES = rf"""
WITH {FRAMES_CTE}
SELECT msg_partition, msg_offset, camera_id, ts_ms, CAST(epoch_ms(ts_ms) AS DATE) AS frame_date,
       CAST(nullif(regexp_extract(CAST(ts_header AS VARCHAR), '^\d{{1,18}}$'), '') AS BIGINT) AS capture_ms,
       frame_id, octet_length(msg_value) AS n_bytes
FROM frames
"""

DAILY_TOTALS = f"""
WITH {FRAMES_CTE}
SELECT CAST(epoch_ms(ts_ms) AS DATE) AS frame_date, count(*) AS n_records, count(DISTINCT camera_id) AS n_cameras,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS n_bytes,
       CAST(coalesce(sum(CAST('0x' || md5(msg_value)[:6] AS BIGINT)), 0) AS BIGINT) AS value_checksum
FROM frames
GROUP BY ALL
"""

LATE_FRAMES = f"""
WITH {FRAMES_CTE}
SELECT msg_partition, msg_offset, camera_id, ts_ms,
       max(ts_ms) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - ts_ms AS behind_ms
FROM frames
QUALIFY behind_ms > 5000
"""

LATEST_FRAMES = f"""
WITH {FRAMES_CTE}
SELECT camera_id, ts_ms, msg_partition, msg_offset, height, width, md5(msg_value) AS picture_md5
FROM frames
WHERE readable AND camera_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY camera_id ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
"""
