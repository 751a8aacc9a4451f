-- list_captures: the expected rows, stated in DuckDB SQL over the landed tables.
SELECT regexp_extract(path, '([^/]*)\.kismet$', 1) AS capture_id, path, host, length, modified_at
FROM capture_files WHERE suffix(path, '.kismet') AND length > 0
