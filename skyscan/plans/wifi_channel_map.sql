-- wifi_channel_map: the expected rows, stated in DuckDB SQL over the landed tables.
SELECT frequency, CASE WHEN frequency BETWEEN 2412000 AND 2472000 THEN CAST(floor((frequency - 2407000) / 5000) AS INTEGER)
            WHEN frequency BETWEEN 5180000 AND 5825000 THEN CAST(floor((frequency - 5000000) / 5000) AS INTEGER)
            WHEN frequency BETWEEN 5955000 AND 7115000 THEN CAST(floor((frequency - 5950000) / 5000) AS INTEGER) END AS channel,
       coalesce(CAST((CASE WHEN frequency BETWEEN 2412000 AND 2472000 THEN CAST(floor((frequency - 2407000) / 5000) AS INTEGER)
            WHEN frequency BETWEEN 5180000 AND 5825000 THEN CAST(floor((frequency - 5000000) / 5000) AS INTEGER)
            WHEN frequency BETWEEN 5955000 AND 7115000 THEN CAST(floor((frequency - 5950000) / 5000) AS INTEGER) END) AS VARCHAR), 'NaN') AS channel_text,
       count(DISTINCT (capture_id, packet_id)) AS packets
FROM packets WHERE frequency IS NOT NULL GROUP BY frequency
