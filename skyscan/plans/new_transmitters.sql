-- new_transmitters: the expected rows, stated in DuckDB SQL over the landed tables.
WITH valid AS (SELECT * FROM packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL),
st AS (SELECT capture_id, min(ts_sec) AS start FROM valid GROUP BY capture_id),
f AS (SELECT capture_id, sourcemac, min(ts_sec) AS first_ts FROM valid GROUP BY ALL),
o AS (SELECT f.*, st.start, row_number() OVER (PARTITION BY sourcemac ORDER BY st.start, f.capture_id COLLATE "binary") AS k FROM f JOIN st USING (capture_id))
SELECT capture_id, sourcemac, first_ts FROM o WHERE k = 1
