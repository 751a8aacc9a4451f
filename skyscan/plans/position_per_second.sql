-- position_per_second: the expected rows, stated in DuckDB SQL over the landed tables.
WITH valid AS (SELECT * FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL),
pps AS (
    SELECT capture_id, ts_sec,
           arg_max(lat, packet_id) FILTER (WHERE lat IS NOT NULL) * 60 AS lat,
           arg_max(lon, packet_id) FILTER (WHERE lon IS NOT NULL) * 60 AS lon,
           arg_max(alt, packet_id) FILTER (WHERE alt IS NOT NULL) AS alt,
           arg_max(heading, packet_id) FILTER (WHERE heading IS NOT NULL) AS heading
    FROM valid GROUP BY capture_id, ts_sec
)
SELECT capture_id, ts_sec, lat, lon, alt, heading FROM pps
