-- Per class code: the three most frequent non-blank grades and Other for the class's other rows.
WITH counts AS (
    SELECT class_code, grade AS v, count(*) AS n FROM gradebook
    WHERE grade IS NOT NULL AND trim(grade, ' ') <> '' GROUP BY class_code, grade),
ranked AS (SELECT *, row_number() OVER (PARTITION BY class_code ORDER BY n DESC, v) AS rk FROM counts),
top AS (SELECT * FROM ranked WHERE rk <= 3),
total AS (SELECT class_code, count(*) AS rows FROM gradebook GROUP BY class_code),
taken AS (SELECT class_code, count(*) AS k, sum(n) AS s FROM top GROUP BY class_code),
buckets AS (
    SELECT class_code, CAST(rk - 1 AS INTEGER) AS bucket_pos, v AS label, false AS is_other,
           CAST(n AS BIGINT) AS n FROM top
    UNION ALL
    SELECT t.class_code, CAST(coalesce(k, 0) AS INTEGER), 'Other', true,
           CAST(t.rows - coalesce(s, 0) AS BIGINT)
    FROM total t LEFT JOIN taken USING (class_code))
SELECT b.class_code, bucket_pos, label, is_other, n,
       CAST(((2000 * n + rows) // (2 * rows)) AS DOUBLE) / 10 AS pct
FROM buckets b JOIN total USING (class_code)
