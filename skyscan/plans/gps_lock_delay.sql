-- gps_lock_delay: the expected rows, stated in DuckDB SQL over the landed tables.
WITH valid AS (SELECT * FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL)
SELECT capture_id, min(ts_sec) AS first_ts, min(ts_sec) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS first_fix_ts,
       min(ts_sec) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) - min(ts_sec) AS delay_s
FROM valid GROUP BY capture_id
