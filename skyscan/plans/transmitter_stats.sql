-- transmitter_stats: the expected rows, stated in DuckDB SQL over the landed tables.
WITH valid AS (SELECT * FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL), vd AS (SELECT DISTINCT * FROM valid)
SELECT capture_id, sourcemac, count(*) AS packets, count(DISTINCT ts_sec) AS seconds_heard, count(DISTINCT frequency) AS frequencies,
       min(signal) AS min_signal, max(signal) AS max_signal, avg(signal) AS avg_signal, min(ts_sec) AS first_ts, max(ts_sec) AS last_ts
FROM vd GROUP BY ALL
