-- packet_quarantine: the expected rows, stated in DuckDB SQL over the landed tables.
SELECT DISTINCT capture_id, packet_id,
       concat_ws(',', CASE WHEN ts_sec IS NULL THEN 'ts_sec' END, CASE WHEN sourcemac IS NULL THEN 'sourcemac' END) AS reason
FROM packets WHERE ts_sec IS NULL OR sourcemac IS NULL
