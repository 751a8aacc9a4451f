-- channel_occupancy: the expected rows, stated in DuckDB SQL over the landed tables.
WITH valid AS (SELECT * FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL), vd AS (SELECT DISTINCT * FROM valid)
SELECT capture_id, CASE WHEN frequency BETWEEN 2412000 AND 2472000 THEN '2.4'
            WHEN frequency BETWEEN 5180000 AND 5825000 THEN '5'
            WHEN frequency BETWEEN 5955000 AND 7115000 THEN '6' ELSE 'unmapped' END AS band, CASE WHEN frequency BETWEEN 2412000 AND 2472000 THEN CAST(floor((frequency - 2407000) / 5000) AS INTEGER)
            WHEN frequency BETWEEN 5180000 AND 5825000 THEN CAST(floor((frequency - 5000000) / 5000) AS INTEGER)
            WHEN frequency BETWEEN 5955000 AND 7115000 THEN CAST(floor((frequency - 5950000) / 5000) AS INTEGER) END AS channel,
       count(DISTINCT sourcemac) AS transmitters, count(*) AS packets, count(DISTINCT ts_sec) AS seconds
FROM vd GROUP BY ALL
