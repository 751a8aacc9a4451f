-- capture_time_bounds: the expected rows, stated in DuckDB SQL over the landed tables.
WITH p AS (SELECT capture_id, min(ts_sec) AS a, max(ts_sec) AS b FROM packets GROUP BY capture_id),
t AS (SELECT capture_id, min(ts_ms) AS c, max(ts_ms) AS d FROM telemetry GROUP BY capture_id)
SELECT coalesce(p.capture_id, t.capture_id) AS capture_id, a AS first_packet_ts, b AS last_packet_ts, c AS first_telemetry_ms,
       d AS last_telemetry_ms, a * 1000 - c AS lead_ms
FROM p FULL JOIN t ON p.capture_id = t.capture_id
