-- multi_frequency_transmitters: the expected rows, stated in DuckDB SQL over the landed tables.
WITH valid AS (SELECT * FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL), vd AS (SELECT DISTINCT * FROM valid)
SELECT capture_id, sourcemac, list_sort(list(DISTINCT frequency)) AS frequencies, count(*) AS packets
FROM vd WHERE frequency IS NOT NULL GROUP BY ALL HAVING count(DISTINCT frequency) >= 2
