-- heartbeat_gaps: the expected rows, stated in DuckDB SQL over the landed tables.
WITH d AS (SELECT DISTINCT capture_id, seq, ts_ms FROM telemetry WHERE msg_type = 'HEARTBEAT'),
x AS (SELECT *, lag(seq) OVER w AS prev_seq, lag(ts_ms) OVER w AS prev_ts FROM d WINDOW w AS (PARTITION BY capture_id ORDER BY seq))
SELECT capture_id, seq, prev_seq, ts_ms - prev_ts AS gap_ms FROM x WHERE ts_ms - prev_ts > 3000
