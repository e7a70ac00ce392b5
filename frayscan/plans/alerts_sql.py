"""DuckDB SQL reference implementations of the alert and event table queries."""

ALERTS_CTE = r"""
objects AS (
    SELECT *, CASE WHEN TRY(json_type(msg_value)) = 'OBJECT' THEN msg_value END AS body FROM alert_records
), fields AS (
    SELECT *, body ->> 'event_time' AS time_text, body ->> 'confidence' AS confidence_text,
           regexp_extract(
               time_text,
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d+))?(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))$',
               ['clock', 'fraction', 'sign', 'hours', 'minutes']) AS iso,
           CASE WHEN json_type(body, 'event_time') IS NULL THEN 0
                WHEN json_type(body, 'event_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     OR regexp_full_match(time_text, '\d+') THEN trunc(TRY_CAST(time_text AS DOUBLE))
                ELSE epoch_ms(TRY_CAST(iso['clock'] AS TIMESTAMP)) + CAST(rpad(iso['fraction'], 3, '0') AS INT)
                     - if(iso['sign'] = '-', -60000, 60000)
                       * coalesce(TRY_CAST(iso['hours'] AS INT) * 60 + TRY_CAST(iso['minutes'] AS INT), 0)
           END AS any_ms,
           CASE WHEN json_type(body, 'confidence') IS NULL THEN 0
                WHEN regexp_full_match(confidence_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')
                     THEN TRY_CAST(confidence_text AS DOUBLE)
           END AS any_confidence,
           CASE WHEN body IS NULL THEN 'bad_json'
                WHEN any_ms IS NULL OR any_ms NOT BETWEEN 0 AND 253402300799999 THEN 'bad_time'
                WHEN any_confidence IS NULL THEN 'bad_confidence'
           END AS error
    FROM objects
), accepted AS (
    SELECT msg_partition, msg_offset, msg_timestamp,
           if(json_type(body, 'camera_id') IS NULL, '', body ->> 'camera_id') AS camera_id,
           CAST(any_ms AS BIGINT) AS ts_ms,
           if(json_type(body, 'label') IS NULL, '', body ->> 'label') AS label,
           any_confidence AS confidence
    FROM fields
    WHERE error IS NULL
), shown AS (
    SELECT * FROM accepted WHERE confidence >= CAST(0.6 AS DOUBLE) AND NOT isnan(confidence)
), fights AS (
    SELECT * FROM shown WHERE label = 'Fight'
)"""

INCIDENTS_CTE = """
starts AS (
    SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY camera_id ORDER BY ts_ms) > 4000, true) AS is_start
    FROM fights
    WHERE camera_id IS NOT NULL
), incidents AS (
    SELECT camera_id, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms, count(*) AS n_alerts,
           max(confidence) AS max_confidence, first(ts_ms ORDER BY confidence DESC, ts_ms) AS peak_ms
    FROM (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY camera_id ORDER BY ts_ms) AS number FROM starts)
    GROUP BY camera_id, number
)"""

PARSED_ALERTS = f"""
WITH {ALERTS_CTE}
SELECT msg_partition, msg_offset, camera_id, ts_ms, label, confidence, error
FROM fields LEFT JOIN accepted USING (msg_partition, msg_offset)
"""

DEAD_LETTERS = f"""
WITH {ALERTS_CTE}
SELECT msg_partition, msg_offset, msg_value AS payload, error FROM fields WHERE error IS NOT NULL
"""

APPENDED_EVENTS = f"""
WITH {ALERTS_CTE}
SELECT camera_id, event_time, probability FROM stored_events
UNION ALL
SELECT camera_id, epoch_ms(ts_ms) AT TIME ZONE 'UTC', CAST(confidence AS FLOAT) FROM fights
"""

MERGED_EVENTS = f"""
WITH {ALERTS_CTE}, newest AS (
    SELECT camera_id, epoch_ms(ts_ms) AT TIME ZONE 'UTC' AS event_time,
           last(confidence ORDER BY msg_timestamp, msg_partition, msg_offset) AS confidence
    FROM fights
    GROUP BY ALL
), highest AS (
    SELECT camera_id, event_time, max(probability) AS probability, true AS was_stored FROM stored_events GROUP BY 1, 2
)
SELECT camera_id, event_time, coalesce(CAST(confidence AS FLOAT), probability) AS probability,
       CASE WHEN confidence IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS origin
FROM newest FULL JOIN highest USING (camera_id, event_time)
WHERE camera_id IS NOT NULL AND event_time IS NOT NULL
"""

SINK_DIFFERENCES = f"""
WITH {ALERTS_CTE}, topic AS (
    SELECT camera_id, ts_ms, count(*) AS n, max(confidence) AS highest FROM fights GROUP BY ALL
), kept AS (
    SELECT camera_id, CAST(floor(epoch_us(event_time) / 1000) AS BIGINT) AS ts_ms,
           count(*) AS n, max(probability) AS highest
    FROM stored_events
    GROUP BY ALL
)
SELECT camera_id, ts_ms, coalesce(topic.n, 0) AS n_topic, coalesce(kept.n, 0) AS n_table,
       CASE WHEN kept.n IS NULL THEN 'topic_only'
            WHEN topic.n IS NULL THEN 'table_only'
            WHEN topic.n <> kept.n THEN 'count_differs'
            WHEN kept.highest IS NULL OR abs(topic.highest - kept.highest) > 1e-6 THEN 'value_differs'
            ELSE 'agree'
       END AS status
FROM topic FULL JOIN kept USING (camera_id, ts_ms)
WHERE camera_id IS NOT NULL AND ts_ms IS NOT NULL
"""

NOTIFICATIONS = f"""
WITH {ALERTS_CTE}
SELECT msg_partition, msg_offset, camera_id, ts_ms, printf('%.2f', confidence) AS conf_text,
       concat(chr(128680), '  Fight at ', camera_id, '  (', conf_text, ')') AS notice
FROM shown
"""

MERGED_INCIDENTS = f"WITH {ALERTS_CTE}, {INCIDENTS_CTE} SELECT * FROM incidents"

CLOSED_INCIDENTS = (
    f"WITH {ALERTS_CTE}, {INCIDENTS_CTE} SELECT * EXCLUDE (peak_ms) FROM incidents"
)
