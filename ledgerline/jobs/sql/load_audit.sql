WITH p AS (SELECT split_part(regexp_replace(path, '^[a-zA-Z0-9+.-]+://', ''), '/', 2) AS table_name,
                  ends_with(path, '.parquet') AS pq FROM landed_files)
SELECT table_name, count(*) AS files, count(*) FILTER (WHERE pq) AS parquet_files, count(*) FILTER (WHERE NOT pq) AS skipped_files
FROM p GROUP BY ROLLUP (table_name)
