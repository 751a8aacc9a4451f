-- airborne_signal_comparison: the expected rows, stated in DuckDB SQL over the landed tables.
WITH valid AS (SELECT * FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL),
dt AS (SELECT DISTINCT * FROM telemetry),
gate AS (SELECT capture_id, min(seq) AS hb FROM telemetry WHERE msg_type = 'HEARTBEAT' GROUP BY capture_id),
fixes AS (
    SELECT capture_id, seq, ts_ms, lat / 1e7 AS lat_deg, lon / 1e7 AS lon_deg, relative_alt / 1000.0e0 AS alt_m,
           CASE WHEN hdg = 65535 THEN 0.0e0 ELSE hdg / 100.0e0 END AS heading_deg,
           hdg <> 65535 AS heading_known,
           sqrt(CAST(vx AS BIGINT) * vx + CAST(vy AS BIGINT) * vy) / 100.0e0 AS speed_ms
    FROM dt JOIN gate USING (capture_id)
    WHERE seq > hb AND msg_type = 'GLOBAL_POSITION_INT' AND lat IS NOT NULL AND lon IS NOT NULL AND relative_alt IS NOT NULL AND hdg IS NOT NULL AND vx IS NOT NULL AND vy IS NOT NULL
),
best AS (
    SELECT capture_id, ts_ms, arg_max(seq, seq) AS seq FROM fixes GROUP BY capture_id, ts_ms
),
fx AS (SELECT f.* FROM fixes f JOIN best USING (capture_id, ts_ms, seq)),
secs AS (SELECT DISTINCT capture_id, ts_sec FROM valid),
tagged AS (
    SELECT s.capture_id, s.ts_sec, f.lat_deg AS lat, f.lon_deg AS lon, f.alt_m AS alt, f.heading_deg AS heading
    FROM secs s ASOF LEFT JOIN fx f ON s.capture_id = f.capture_id AND s.ts_sec * 1000 + 999 >= f.ts_ms
),
pps AS (SELECT * FROM tagged),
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
SELECT capture_id, sourcemac, max(signal) FILTER (WHERE "Altitude" > 2.0) AS air_max, max(signal) FILTER (WHERE "Altitude" <= 2.0) AS ground_max,
       count(DISTINCT ts_sec) FILTER (WHERE "Altitude" > 2.0) AS air_seconds, count(DISTINCT ts_sec) FILTER (WHERE "Altitude" <= 2.0) AS ground_seconds
FROM survey WHERE "Altitude" IS NOT NULL AND signal IS NOT NULL GROUP BY capture_id, sourcemac
