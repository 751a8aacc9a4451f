-- cross_capture_transmitters: the expected rows, stated in DuckDB SQL over the landed tables.
WITH valid AS (SELECT * FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL), vd AS (SELECT DISTINCT * FROM valid)
SELECT sourcemac, count(DISTINCT capture_id) AS captures, count(*) AS packets, min(ts_sec) AS first_ts, max(ts_sec) AS last_ts
FROM vd GROUP BY sourcemac HAVING count(DISTINCT capture_id) >= 2
