-- smoothed_speed: the expected rows, stated in DuckDB SQL over the landed tables.
WITH RECURSIVE dt AS (SELECT DISTINCT * FROM telemetry),
gate AS (SELECT capture_id, min(seq) AS hb FROM telemetry WHERE msg_type = 'HEARTBEAT' GROUP BY capture_id),
fixes AS (
    SELECT capture_id, seq, ts_ms, lat / 1e7 AS lat_deg, lon / 1e7 AS lon_deg, relative_alt / 1000.0e0 AS alt_m,
           CASE WHEN hdg = 65535 THEN 0.0e0 ELSE hdg / 100.0e0 END AS heading_deg,
           hdg <> 65535 AS heading_known,
           sqrt(CAST(vx AS BIGINT) * vx + CAST(vy AS BIGINT) * vy) / 100.0e0 AS speed_ms
    FROM dt JOIN gate USING (capture_id)
    WHERE seq > hb AND msg_type = 'GLOBAL_POSITION_INT' AND lat IS NOT NULL AND lon IS NOT NULL AND relative_alt IS NOT NULL AND hdg IS NOT NULL AND vx IS NOT NULL AND vy IS NOT NULL
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY seq) AS i FROM fixes),
ema AS (
    SELECT capture_id, i, 0.25e0 * speed_ms + 0.75e0 * 0.0e0 AS e FROM numbered WHERE i = 1
    UNION ALL
    SELECT n.capture_id, n.i, 0.25e0 * n.speed_ms + 0.75e0 * ema.e
    FROM ema JOIN numbered n ON n.capture_id = ema.capture_id AND n.i = ema.i + 1
),
smoothed AS (
    SELECT n.capture_id, n.seq, n.ts_ms, n.lat_deg, n.lon_deg, n.alt_m, n.heading_deg, n.speed_ms,
           ema.e AS speed_ema, ema.e * 1.94384e0 AS knots
    FROM numbered n JOIN ema USING (capture_id, i)
)
SELECT * FROM smoothed
