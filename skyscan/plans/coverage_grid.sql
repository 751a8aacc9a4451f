-- coverage_grid: the expected rows, stated in DuckDB SQL over the landed tables.
WITH valid AS (SELECT * FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL),
pps AS (
    SELECT capture_id, ts_sec,
           arg_max(lat, packet_id) FILTER (WHERE lat IS NOT NULL) * 60 AS lat,
           arg_max(lon, packet_id) FILTER (WHERE lon IS NOT NULL) * 60 AS lon,
           arg_max(alt, packet_id) FILTER (WHERE alt IS NOT NULL) AS alt,
           arg_max(heading, packet_id) FILTER (WHERE heading IS NOT NULL) AS heading
    FROM valid GROUP BY capture_id, ts_sec
),
track AS (
    SELECT capture_id, ts_sec,
           CAST(make_timestamp(ts_sec * 1000000) AS DATE) AS "Date",
           strftime(make_timestamp(ts_sec * 1000000), '%H:%M:%S') AS "Time",
           last_value(lat IGNORE NULLS) OVER w AS "Latitude",
           last_value(lon IGNORE NULLS) OVER w AS "Longitude",
           last_value(alt IGNORE NULLS) OVER w AS "Altitude",
           last_value(heading IGNORE NULLS) OVER w AS "Heading"
    FROM pps
    WINDOW w AS (PARTITION BY capture_id ORDER BY ts_sec ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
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
peak AS (
    SELECT v.capture_id, v.ts_sec, coalesce(n.name, 'NaN') || ' [' || v.sourcemac || ']  @ CH' || coalesce(CAST((CASE WHEN v.frequency BETWEEN 2412000 AND 2472000 THEN CAST(floor((v.frequency - 2407000) / 5000) AS INTEGER)
            WHEN v.frequency BETWEEN 5180000 AND 5825000 THEN CAST(floor((v.frequency - 5000000) / 5000) AS INTEGER)
            WHEN v.frequency BETWEEN 5955000 AND 7115000 THEN CAST(floor((v.frequency - 5950000) / 5000) AS INTEGER) END) AS VARCHAR), 'NaN') || ' (' || CASE WHEN v.frequency IS NULL THEN 'nan' ELSE CAST(v.frequency / 1000 AS VARCHAR) END || 'MHz)' AS label, v.sourcemac, max(v.signal) AS signal
    FROM valid v LEFT JOIN names n ON n.capture_id = v.capture_id AND n.devmac = v.sourcemac
    GROUP BY ALL
),
survey AS (
    SELECT t.capture_id, t.ts_sec, t."Date", t."Time", t."Latitude", t."Longitude", t."Altitude", t."Heading",
           p.label, p.sourcemac, p.signal
    FROM track t JOIN peak p USING (capture_id, ts_sec)
)
SELECT capture_id, CAST(floor("Latitude" / 0.0005e0) AS BIGINT) AS cell_lat, CAST(floor("Longitude" / 0.0005e0) AS BIGINT) AS cell_lon, sourcemac,
       max(signal) AS max_signal, count(DISTINCT ts_sec) AS seconds
FROM survey WHERE "Latitude" IS NOT NULL AND "Longitude" IS NOT NULL AND signal IS NOT NULL GROUP BY ALL
