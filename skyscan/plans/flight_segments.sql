-- flight_segments: the expected rows, stated in DuckDB SQL over the landed tables.
WITH dt AS (SELECT DISTINCT * FROM telemetry),
ff AS (
    SELECT capture_id, seq, ts_ms, lat / 1e7 AS lat_deg, lon / 1e7 AS lon_deg, relative_alt / 1000.0e0 AS alt_m,
           CASE WHEN hdg = 65535 THEN 0.0e0 ELSE hdg / 100.0e0 END AS heading_deg,
           hdg <> 65535 AS heading_known,
           sqrt(CAST(vx AS BIGINT) * vx + CAST(vy AS BIGINT) * vy) / 100.0e0 AS speed_ms
    FROM dt WHERE msg_type = 'GLOBAL_POSITION_INT' AND lat IS NOT NULL AND lon IS NOT NULL AND relative_alt IS NOT NULL AND hdg IS NOT NULL AND vx IS NOT NULL AND vy IS NOT NULL AND NOT (lat = 0 AND lon = 0)
),
x AS (SELECT *, alt_m > 2.0 AS air, lag(alt_m > 2.0) OVER (PARTITION BY capture_id ORDER BY seq) AS pair FROM ff),
y AS (SELECT *, sum(CASE WHEN air AND NOT coalesce(pair, false) THEN 1 ELSE 0 END) OVER (PARTITION BY capture_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS segment FROM x)
SELECT capture_id, CAST(segment AS INTEGER) AS segment, arg_min(ts_ms, seq) AS start_ts_ms, arg_max(ts_ms, seq) AS end_ts_ms,
       count(*) AS fixes, max(alt_m) AS max_alt_m
FROM y WHERE air GROUP BY capture_id, segment
