-- capture_activity_minutes: the expected rows, stated in DuckDB SQL over the landed tables.
WITH valid AS (SELECT * FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL), vd AS (SELECT DISTINCT * FROM valid)
SELECT capture_id, ts_sec // 60 * 60 AS minute_start, count(*) AS packets, count(DISTINCT sourcemac) AS transmitters, max(signal) AS max_signal
FROM vd GROUP BY ALL
