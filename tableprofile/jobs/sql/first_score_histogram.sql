-- first_score in 11 equal-width bins over its finite values, labelled by lower edge.
WITH v AS (SELECT first_score + 0.0 AS x FROM gradebook WHERE first_score IS NOT NULL AND isfinite(first_score)),
b AS (SELECT floor(min(x) / 10) * 10 AS lo, ceil(max(x) / 10) * 10 AS hi, count(*) AS total FROM v),
w AS (SELECT lo, CASE WHEN hi = lo THEN 1.0 ELSE (hi - lo) / 10 END AS w, total FROM b),
bins AS (SELECT range AS bucket_pos FROM range(0, 11)),
counted AS (SELECT CAST(least(greatest(floor((x - lo) / w), 0), 10) AS INTEGER) AS bucket_pos, count(*) AS n
            FROM v, w GROUP BY 1)
SELECT CAST(bins.bucket_pos AS INTEGER) AS bucket_pos, printf('%.1f', lo + bins.bucket_pos * w) AS label,
       CAST(coalesce(n, 0) AS BIGINT) AS n,
       CAST(((2000 * coalesce(n, 0) + total) // (2 * total)) AS DOUBLE) / 10 AS pct
FROM bins CROSS JOIN w LEFT JOIN counted USING (bucket_pos)
