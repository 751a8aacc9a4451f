-- decode_positions: the expected rows, stated in DuckDB SQL over the landed tables.
WITH dt AS (SELECT DISTINCT * FROM telemetry)
SELECT capture_id, seq, ts_ms, lat / 1e7 AS lat_deg, lon / 1e7 AS lon_deg, relative_alt / 1000.0e0 AS alt_m,
           CASE WHEN hdg = 65535 THEN 0.0e0 ELSE hdg / 100.0e0 END AS heading_deg,
           hdg <> 65535 AS heading_known,
           sqrt(CAST(vx AS BIGINT) * vx + CAST(vy AS BIGINT) * vy) / 100.0e0 AS speed_ms
FROM dt WHERE msg_type = 'GLOBAL_POSITION_INT' AND lat IS NOT NULL AND lon IS NOT NULL AND relative_alt IS NOT NULL AND hdg IS NOT NULL AND vx IS NOT NULL AND vy IS NOT NULL
