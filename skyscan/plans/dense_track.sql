-- dense_track: the expected rows, stated in DuckDB SQL over the landed tables.
WITH valid AS (SELECT * FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL),
pps AS (
    SELECT capture_id, ts_sec,
           arg_max(lat, packet_id) FILTER (WHERE lat IS NOT NULL) * 60 AS lat,
           arg_max(lon, packet_id) FILTER (WHERE lon IS NOT NULL) * 60 AS lon,
           arg_max(alt, packet_id) FILTER (WHERE alt IS NOT NULL) AS alt,
           arg_max(heading, packet_id) FILTER (WHERE heading IS NOT NULL) AS heading
    FROM valid GROUP BY capture_id, ts_sec
),
track AS (
    SELECT capture_id, ts_sec,
           CAST(make_timestamp(ts_sec * 1000000) AS DATE) AS "Date",
           strftime(make_timestamp(ts_sec * 1000000), '%H:%M:%S') AS "Time",
           last_value(lat IGNORE NULLS) OVER w AS "Latitude",
           last_value(lon IGNORE NULLS) OVER w AS "Longitude",
           last_value(alt IGNORE NULLS) OVER w AS "Altitude",
           last_value(heading IGNORE NULLS) OVER w AS "Heading"
    FROM pps
    WINDOW w AS (PARTITION BY capture_id ORDER BY ts_sec ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
b AS (SELECT capture_id, min(ts_sec) AS lo, max(ts_sec) AS hi FROM track GROUP BY capture_id),
g AS (SELECT capture_id, unnest(range(lo, hi + 1)) AS ts_sec FROM b),
j AS (SELECT g.capture_id, g.ts_sec, t.ts_sec IS NOT NULL AS has_packets, t.ts_sec AS tsec FROM g LEFT JOIN track t USING (capture_id, ts_sec)),
k AS (SELECT *, max(tsec) OVER (PARTITION BY capture_id ORDER BY ts_sec ROWS UNBOUNDED PRECEDING) AS last_t FROM j)
SELECT k.capture_id, k.ts_sec, k.has_packets, t."Latitude", t."Longitude", t."Altitude", t."Heading"
FROM k JOIN track t ON t.capture_id = k.capture_id AND t.ts_sec = k.last_t
