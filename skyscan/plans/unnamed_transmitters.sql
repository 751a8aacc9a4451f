-- unnamed_transmitters: the expected rows, stated in DuckDB SQL over the landed tables.
WITH valid AS (SELECT * FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL), vd AS (SELECT DISTINCT * FROM valid), rec AS (
    SELECT capture_id, device_id, devmac, try(decode(device)) AS txt
    FROM devices WHERE devmac IS NOT NULL
),
rec_name AS (
    SELECT capture_id, device_id, devmac,
           CASE WHEN txt IS NOT NULL
                 AND coalesce(try(json_valid('[' || txt || ']')), false)
                 AND try(json_array_length('[' || txt || ']')) = 1
                 AND try(json_type(txt)) = 'OBJECT'
                 AND try(json_type(txt, '$."kismet.device.base.name"')) = 'VARCHAR'
                 AND try(json_extract_string(txt, '$."kismet.device.base.name"')) <> ''
                THEN json_extract_string(txt, '$."kismet.device.base.name"') ELSE 'NaN' END AS name
    FROM rec
),
names AS (
    SELECT capture_id, devmac, arg_max(name, device_id) AS name FROM rec_name GROUP BY capture_id, devmac
),
s AS (SELECT capture_id, sourcemac, count(*) AS packets, max(signal) AS max_signal FROM vd GROUP BY ALL)
SELECT s.capture_id, s.sourcemac, n.name IS NOT NULL AS has_record, packets, max_signal
FROM s LEFT JOIN names n ON n.capture_id = s.capture_id AND n.devmac = s.sourcemac WHERE n.name IS NULL OR n.name = 'NaN'
