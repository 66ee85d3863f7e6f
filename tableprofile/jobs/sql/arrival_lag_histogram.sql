-- Seconds from reading to arrival, in 11 equal-width bins over the whole range.
WITH v AS (SELECT (epoch_us(arrived_at) - epoch_us(read_at)) / 1e6 AS x FROM readings WHERE read_at IS NOT NULL),
b AS (SELECT floor(min(x) / 10) * 10 AS lo, ceil(max(x) / 10) * 10 AS hi FROM v),
w AS (SELECT lo, CASE WHEN hi = lo THEN 1.0 ELSE (hi - lo) / 10 END AS w FROM b),
bins AS (SELECT range AS bucket_pos FROM range(0, 11)),
counted AS (SELECT CAST(least(greatest(floor((x - lo) / w), 0), 10) AS INTEGER) AS bucket_pos, count(*) AS n
            FROM v, w GROUP BY 1)
SELECT CAST(bins.bucket_pos AS INTEGER) AS bucket_pos, printf('%.1f', lo + bins.bucket_pos * w) AS label,
       CAST(coalesce(n, 0) AS BIGINT) AS n
FROM bins CROSS JOIN w LEFT JOIN counted USING (bucket_pos)
