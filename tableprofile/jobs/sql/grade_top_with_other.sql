-- The three most frequent non-blank grades, then Other for every remaining row.
WITH counts AS (
    SELECT grade AS v, count(*) AS n FROM gradebook
    WHERE grade IS NOT NULL AND trim(grade, ' ') <> '' GROUP BY grade),
ranked AS (SELECT v, n, row_number() OVER (ORDER BY n DESC, v) AS rk FROM counts),
top AS (SELECT * FROM ranked WHERE rk <= 3),
total AS (SELECT count(*) AS rows FROM gradebook),
buckets AS (
    SELECT CAST(rk - 1 AS INTEGER) AS bucket_pos, v AS label, false AS is_other, CAST(n AS BIGINT) AS n FROM top
    UNION ALL
    SELECT CAST((SELECT count(*) FROM top) AS INTEGER), 'Other', true,
           CAST((SELECT rows FROM total) - coalesce((SELECT sum(n) FROM top), 0) AS BIGINT))
SELECT bucket_pos, label, false AS is_null, is_other, n,
       CAST(((2000 * n + rows) // (2 * rows)) AS DOUBLE) / 10 AS pct
FROM buckets, total
