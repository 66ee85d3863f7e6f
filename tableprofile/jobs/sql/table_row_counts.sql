-- Rows of each table, repeats included.
SELECT 'csv_files' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM csv_files
UNION ALL SELECT 'gradebook', CAST(count(*) AS BIGINT) FROM gradebook
UNION ALL SELECT 'readings', CAST(count(*) AS BIGINT) FROM readings
