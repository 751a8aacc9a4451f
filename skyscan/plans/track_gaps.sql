-- track_gaps: the expected rows, stated in DuckDB SQL over the landed tables.
WITH valid AS (SELECT * FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL),
s AS (SELECT DISTINCT capture_id, ts_sec FROM valid),
x AS (SELECT *, lag(ts_sec) OVER (PARTITION BY capture_id ORDER BY ts_sec) AS p FROM s)
SELECT capture_id, p + 1 AS gap_start, ts_sec - 1 AS gap_end, ts_sec - p - 1 AS seconds FROM x WHERE ts_sec - p > 1
