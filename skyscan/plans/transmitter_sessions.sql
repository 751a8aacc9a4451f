-- transmitter_sessions: the expected rows, stated in DuckDB SQL over the landed tables.
WITH valid AS (SELECT * FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL),
s AS (SELECT capture_id, sourcemac, ts_sec, count(DISTINCT packet_id) AS n FROM valid GROUP BY ALL),
x AS (SELECT *, lag(ts_sec) OVER (PARTITION BY capture_id, sourcemac ORDER BY ts_sec) AS p FROM s),
y AS (SELECT *, sum(CASE WHEN p IS NULL OR ts_sec - p > 10 THEN 1 ELSE 0 END) OVER (PARTITION BY capture_id, sourcemac ORDER BY ts_sec ROWS UNBOUNDED PRECEDING) AS session FROM x)
SELECT capture_id, sourcemac, CAST(session AS INTEGER) AS session, min(ts_sec) AS start_ts, max(ts_sec) AS end_ts, count(*) AS seconds, sum(n) AS packets
FROM y GROUP BY ALL
