-- shared_second_sightings: the expected rows, stated in DuckDB SQL over the landed tables.
WITH valid AS (SELECT * FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL),
c AS (SELECT sourcemac, ts_sec, capture_id, max(signal) AS s FROM valid GROUP BY ALL)
SELECT sourcemac, ts_sec, count(*) AS captures, max(s) AS max_signal, min(s) AS min_signal FROM c GROUP BY ALL HAVING count(*) >= 2
