-- capture_summary: the expected rows, stated in DuckDB SQL over the landed tables.
WITH valid AS (SELECT * FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL),
caps AS (SELECT capture_id FROM packets UNION SELECT capture_id FROM devices),
pk AS (SELECT capture_id, count(DISTINCT packet_id) AS vp, count(DISTINCT ts_sec) AS rows_,
              count(DISTINCT (sourcemac, frequency)) AS labels FROM valid GROUP BY capture_id),
dv AS (SELECT capture_id, count(DISTINCT devmac) AS nm FROM devices GROUP BY capture_id)
SELECT c.capture_id, coalesce(vp, 0) AS valid_packets, coalesce(nm, 0) AS name_mappings,
       coalesce(rows_, 0) AS output_rows, 6 + coalesce(labels, 0) AS output_columns
FROM caps c LEFT JOIN pk USING (capture_id) LEFT JOIN dv USING (capture_id)
