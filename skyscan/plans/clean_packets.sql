-- clean_packets: the expected rows, stated in DuckDB SQL over the landed tables.
SELECT capture_id, packet_id, ts_sec, sourcemac, frequency, signal, lat * 60 AS lat, lon * 60 AS lon, alt, heading
FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL
