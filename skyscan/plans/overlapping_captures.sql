-- overlapping_captures: the expected rows, stated in DuckDB SQL over the landed tables.
WITH valid AS (SELECT * FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL),
sp AS (SELECT capture_id, min(ts_sec) AS lo, max(ts_sec) AS hi FROM valid GROUP BY capture_id),
m AS (SELECT DISTINCT capture_id, sourcemac FROM valid),
pr AS (SELECT a.capture_id AS capture_a, b.capture_id AS capture_b, least(a.hi, b.hi) - greatest(a.lo, b.lo) + 1 AS overlap_s
       FROM sp a JOIN sp b ON a.capture_id < b.capture_id AND a.lo <= b.hi AND b.lo <= a.hi)
SELECT capture_a, capture_b, overlap_s,
       (SELECT count(*) FROM m x JOIN m y ON x.sourcemac = y.sourcemac WHERE x.capture_id = capture_a AND y.capture_id = capture_b) AS shared_macs
FROM pr
