-- after_first_heartbeat: the expected rows, stated in DuckDB SQL over the landed tables.
WITH dt AS (SELECT DISTINCT * FROM telemetry), gate AS (SELECT capture_id, min(seq) AS hb FROM telemetry WHERE msg_type = 'HEARTBEAT' GROUP BY capture_id)
SELECT capture_id, seq, ts_ms, msg_type, lat, lon, relative_alt, hdg, vx, vy FROM dt JOIN gate USING (capture_id) WHERE seq > hb
