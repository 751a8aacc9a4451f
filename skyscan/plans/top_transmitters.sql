-- top_transmitters: the expected rows, stated in DuckDB SQL over the landed tables.
WITH valid AS (SELECT * FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL), vd AS (SELECT DISTINCT * FROM valid),
c AS (SELECT capture_id, sourcemac, count(*) AS packets FROM vd GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY packets DESC, sourcemac COLLATE "binary") AS rank FROM c)
SELECT capture_id, CAST(rank AS INTEGER) AS rank, sourcemac, packets FROM r WHERE rank <= 10
