-- flight_summary: the expected rows, stated in DuckDB SQL over the landed tables.
WITH dt AS (SELECT DISTINCT * FROM telemetry),
ff AS (
    SELECT capture_id, seq, ts_ms, lat / 1e7 AS lat_deg, lon / 1e7 AS lon_deg, relative_alt / 1000.0e0 AS alt_m,
           CASE WHEN hdg = 65535 THEN 0.0e0 ELSE hdg / 100.0e0 END AS heading_deg,
           hdg <> 65535 AS heading_known,
           sqrt(CAST(vx AS BIGINT) * vx + CAST(vy AS BIGINT) * vy) / 100.0e0 AS speed_ms
    FROM dt WHERE msg_type = 'GLOBAL_POSITION_INT' AND lat IS NOT NULL AND lon IS NOT NULL AND relative_alt IS NOT NULL AND hdg IS NOT NULL AND vx IS NOT NULL AND vy IS NOT NULL AND NOT (lat = 0 AND lon = 0)
),
x AS (SELECT *, lag(lat_deg) OVER w AS plat, lag(lon_deg) OVER w AS plon FROM ff WINDOW w AS (PARTITION BY capture_id ORDER BY seq)),
s AS (SELECT *, CASE WHEN plat IS NOT NULL THEN 2 * 6371008.8 * asin(sqrt(least(1,
        pow(sin(radians(lat_deg - plat) / 2), 2) + cos(radians(plat)) * cos(radians(lat_deg)) * pow(sin(radians(lon_deg - plon) / 2), 2)))) END AS step FROM x)
SELECT capture_id, count(*) AS fixes, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, max(alt_m) AS max_alt_m,
       max(speed_ms) AS max_speed_ms, coalesce(sum(step), 0) AS path_m
FROM s GROUP BY capture_id
