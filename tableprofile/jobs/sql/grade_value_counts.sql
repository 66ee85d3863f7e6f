-- Count of each distinct grade, NULL first then by value, with its share of all rows.
WITH counts AS (SELECT grade, count(*) AS n FROM gradebook GROUP BY grade),
     total AS (SELECT count(*) AS rows FROM gradebook)
SELECT CAST(row_number() OVER (ORDER BY grade IS NULL DESC, grade) - 1 AS INTEGER) AS bucket_pos,
       coalesce(grade, '') AS label,
       grade IS NULL AS is_null,
       CAST(n AS BIGINT) AS n,
       CAST(((2000 * n + rows) // (2 * rows)) AS DOUBLE) / 10 AS pct
FROM counts, total
