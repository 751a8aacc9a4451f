-- daily_rollup: the expected rows, stated in DuckDB SQL over the landed tables.
WITH valid AS (SELECT * FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL), vd AS (SELECT DISTINCT * FROM valid),
x AS (SELECT *, CAST(make_timestamp(ts_sec * 1000000) AS DATE) AS day, CASE WHEN frequency BETWEEN 2412000 AND 2472000 THEN '2.4'
            WHEN frequency BETWEEN 5180000 AND 5825000 THEN '5'
            WHEN frequency BETWEEN 5955000 AND 7115000 THEN '6' ELSE 'unmapped' END AS band FROM vd)
SELECT day, band, count(DISTINCT capture_id) AS captures, count(*) AS packets, count(DISTINCT sourcemac) AS transmitters
FROM x GROUP BY ROLLUP (day, band)
