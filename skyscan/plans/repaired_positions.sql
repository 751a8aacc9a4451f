WITH good AS (
  SELECT capture_id, seq, lon / 1e7 AS lon_deg FROM telemetry
  WHERE msg_type = 'GLOBAL_POSITION_INT' AND lat IS NOT NULL AND lon IS NOT NULL AND relative_alt IS NOT NULL
    AND hdg IS NOT NULL AND vx IS NOT NULL AND vy IS NOT NULL AND NOT (lat = 0 AND lon = 0)),
reference AS (SELECT capture_id, arg_min(lon_deg, seq) AS ref FROM good GROUP BY capture_id),
stored AS (
  SELECT DISTINCT capture_id, packet_id, lat, lon, abs(lon) AS x, CASE WHEN lon < 0 THEN -1.0::DOUBLE ELSE 1.0::DOUBLE END AS s
  FROM packets)
SELECT capture_id, packet_id, lat * 60 AS lat_deg,
  CASE WHEN x < 1 THEN s * (60 * x) WHEN x >= 5.0::DOUBLE / 3 THEN s * (60 * x + 40)
       WHEN abs(s * (60 * x) - ref) <= abs(s * (60 * x + 40) - ref) THEN s * (60 * x)
       WHEN ref IS NOT NULL THEN s * (60 * x + 40) END AS lon_deg,
  CASE WHEN lon IS NULL THEN NULL WHEN x < 1 THEN 'plain' WHEN x >= 5.0::DOUBLE / 3 THEN 'shifted'
       WHEN ref IS NULL THEN 'ambiguous' ELSE 'resolved' END AS reading
FROM stored LEFT JOIN reference USING (capture_id)
