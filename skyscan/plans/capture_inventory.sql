-- capture_inventory: the expected rows, stated in DuckDB SQL over the landed tables.
WITH files AS (
    SELECT regexp_extract(path, '([^/]*)\.kismet$', 1) AS capture_id, path, host, length
    FROM capture_files WHERE suffix(path, '.kismet') AND length > 0
),
pk AS (SELECT capture_id, count(DISTINCT packet_id) AS vp, min(ts_sec) AS first_ts, max(ts_sec) AS last_ts
       FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL GROUP BY capture_id),
dv AS (SELECT capture_id, count(DISTINCT device_id) AS dr FROM devices GROUP BY capture_id),
tm AS (SELECT capture_id, count(DISTINCT seq) AS tmsg FROM telemetry GROUP BY capture_id)
SELECT f.capture_id, path, host, length, coalesce(vp, 0) AS valid_packets, coalesce(dr, 0) AS device_records,
       coalesce(tmsg, 0) AS telemetry_messages, first_ts, last_ts
FROM files f LEFT JOIN pk USING (capture_id) LEFT JOIN dv USING (capture_id) LEFT JOIN tm USING (capture_id)
