-- label_catalog: the expected rows, stated in DuckDB SQL over the landed tables.
WITH valid AS (SELECT * FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL),
rec AS (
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
firsts AS (
    SELECT capture_id, sourcemac, frequency, min(ts_sec) AS first_ts FROM valid GROUP BY ALL
),
cat AS (
    SELECT v.capture_id, coalesce(n.name, 'NaN') || ' [' || v.sourcemac || ']  @ CH' || coalesce(CAST((CASE WHEN v.frequency BETWEEN 2412000 AND 2472000 THEN CAST(floor((v.frequency - 2407000) / 5000) AS INTEGER)
            WHEN v.frequency BETWEEN 5180000 AND 5825000 THEN CAST(floor((v.frequency - 5000000) / 5000) AS INTEGER)
            WHEN v.frequency BETWEEN 5955000 AND 7115000 THEN CAST(floor((v.frequency - 5950000) / 5000) AS INTEGER) END) AS VARCHAR), 'NaN') || ' (' || CASE WHEN v.frequency IS NULL THEN 'nan' ELSE CAST(v.frequency / 1000 AS VARCHAR) END || 'MHz)' AS label, v.sourcemac, v.frequency, coalesce(n.name, 'NaN') AS name,
           CASE WHEN v.frequency BETWEEN 2412000 AND 2472000 THEN CAST(floor((v.frequency - 2407000) / 5000) AS INTEGER)
            WHEN v.frequency BETWEEN 5180000 AND 5825000 THEN CAST(floor((v.frequency - 5000000) / 5000) AS INTEGER)
            WHEN v.frequency BETWEEN 5955000 AND 7115000 THEN CAST(floor((v.frequency - 5950000) / 5000) AS INTEGER) END AS channel, v.first_ts
    FROM firsts v LEFT JOIN names n ON n.capture_id = v.capture_id AND n.devmac = v.sourcemac
)
SELECT *, CAST(row_number() OVER (PARTITION BY capture_id ORDER BY first_ts, label COLLATE "binary") AS INTEGER) AS rank FROM cat
