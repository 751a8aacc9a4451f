-- telemetry_message_mix: the expected rows, stated in DuckDB SQL over the landed tables.
SELECT capture_id, msg_type, count(DISTINCT seq) AS messages, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM telemetry GROUP BY capture_id, msg_type
