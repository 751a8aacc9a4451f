-- heavy_transmitters_approx: the expected rows, stated in DuckDB SQL over the landed tables.
WITH valid AS (SELECT * FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL), vd AS (SELECT DISTINCT * FROM valid),
m AS (SELECT capture_id, sourcemac, count(*) AS n FROM vd GROUP BY ALL),
t AS (SELECT capture_id, sum(n) AS total FROM m GROUP BY capture_id)
SELECT capture_id, sourcemac, n / total AS share FROM m JOIN t USING (capture_id) WHERE n / total >= 0.01
