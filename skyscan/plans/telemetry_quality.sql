-- telemetry_quality: the expected rows, stated in DuckDB SQL over the landed tables.
WITH raw AS (SELECT capture_id, count(*) AS n FROM telemetry GROUP BY capture_id),
dt AS (SELECT DISTINCT * FROM telemetry), gate AS (SELECT capture_id, min(seq) AS hb FROM telemetry WHERE msg_type = 'HEARTBEAT' GROUP BY capture_id),
x AS (SELECT dt.*, gate.hb, lag(ts_ms) OVER (PARTITION BY capture_id ORDER BY seq) AS prev_ts FROM dt LEFT JOIN gate USING (capture_id))
SELECT capture_id, raw.n AS rows, raw.n - count(*) AS repeated,
       count(*) FILTER (WHERE hb IS NULL OR seq <= hb) AS before_heartbeat,
       count(*) FILTER (WHERE msg_type = 'GLOBAL_POSITION_INT' AND NOT (lat IS NOT NULL AND lon IS NOT NULL AND relative_alt IS NOT NULL AND hdg IS NOT NULL AND vx IS NOT NULL AND vy IS NOT NULL)) AS malformed,
       count(*) FILTER (WHERE msg_type = 'GLOBAL_POSITION_INT' AND hdg = 65535) AS unknown_heading,
       count(*) FILTER (WHERE msg_type = 'GLOBAL_POSITION_INT' AND lat = 0 AND lon = 0) AS zero_position,
       count(*) FILTER (WHERE msg_type = 'BAD_DATA') AS bad_data,
       count(*) FILTER (WHERE ts_ms < prev_ts) AS clock_steps
FROM x JOIN raw USING (capture_id) GROUP BY capture_id, raw.n
