-- packet_quality: the expected rows, stated in DuckDB SQL over the landed tables.
WITH raw AS (SELECT capture_id, count(*) AS n FROM packets GROUP BY capture_id),
d AS (SELECT DISTINCT * FROM packets),
x AS (SELECT *, max(ts_sec) OVER (PARTITION BY capture_id ORDER BY packet_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM d)
SELECT capture_id, raw.n AS rows, raw.n - count(*) AS repeated,
       count(*) FILTER (WHERE ts_sec IS NULL) AS no_time, count(*) FILTER (WHERE sourcemac IS NULL) AS no_source,
       count(*) FILTER (WHERE frequency IS NULL) AS no_frequency, count(*) FILTER (WHERE signal IS NULL) AS no_signal,
       count(*) FILTER (WHERE frequency IS NOT NULL AND (CASE WHEN frequency BETWEEN 2412000 AND 2472000 THEN CAST(floor((frequency - 2407000) / 5000) AS INTEGER)
            WHEN frequency BETWEEN 5180000 AND 5825000 THEN CAST(floor((frequency - 5000000) / 5000) AS INTEGER)
            WHEN frequency BETWEEN 5955000 AND 7115000 THEN CAST(floor((frequency - 5950000) / 5000) AS INTEGER) END) IS NULL) AS off_plan,
       count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS no_position,
       count(*) FILTER (WHERE ts_sec < mb) AS late
FROM x JOIN raw USING (capture_id) GROUP BY capture_id, raw.n
