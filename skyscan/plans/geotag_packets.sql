-- geotag_packets: the expected rows, stated in DuckDB SQL over the landed tables.
WITH dt AS (SELECT DISTINCT * FROM telemetry),
gate AS (SELECT capture_id, min(seq) AS hb FROM telemetry WHERE msg_type = 'HEARTBEAT' GROUP BY capture_id),
fixes AS (
    SELECT capture_id, seq, ts_ms, lat / 1e7 AS lat_deg, lon / 1e7 AS lon_deg, relative_alt / 1000.0e0 AS alt_m,
           CASE WHEN hdg = 65535 THEN 0.0e0 ELSE hdg / 100.0e0 END AS heading_deg,
           hdg <> 65535 AS heading_known,
           sqrt(CAST(vx AS BIGINT) * vx + CAST(vy AS BIGINT) * vy) / 100.0e0 AS speed_ms
    FROM dt JOIN gate USING (capture_id)
    WHERE seq > hb AND msg_type = 'GLOBAL_POSITION_INT' AND lat IS NOT NULL AND lon IS NOT NULL AND relative_alt IS NOT NULL AND hdg IS NOT NULL AND vx IS NOT NULL AND vy IS NOT NULL
),
best AS (SELECT capture_id, ts_ms, max(seq) AS seq FROM fixes GROUP BY capture_id, ts_ms),
fx AS (SELECT f.* FROM fixes f JOIN best USING (capture_id, ts_ms, seq)),
p AS (SELECT DISTINCT capture_id, packet_id, ts_sec FROM packets)
SELECT p.capture_id, p.packet_id, p.ts_sec, f.seq AS fix_seq, f.ts_ms AS fix_ts_ms, f.lat_deg, f.lon_deg, f.alt_m, f.heading_deg
FROM p ASOF LEFT JOIN fx f ON p.capture_id = f.capture_id AND p.ts_sec * 1000 + 999 >= f.ts_ms
