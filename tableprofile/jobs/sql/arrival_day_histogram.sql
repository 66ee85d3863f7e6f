-- Readings per bin of the calendar day of arrived_at, bins a 24th of the day span.
WITH v AS (SELECT CAST(arrived_at AS DATE) AS d FROM readings WHERE arrived_at IS NOT NULL),
b AS (SELECT min(d) AS mn, max(d) AS mx FROM v),
w AS (SELECT mn, greatest(1, (mx - mn) // 24) AS w, mx - mn AS span FROM b),
bins AS (SELECT range AS bucket_pos FROM w, range(0, greatest(23, span // w) + 1)),
counted AS (SELECT CAST((d - mn) // w AS INTEGER) AS bucket_pos, count(*) AS n FROM v, w GROUP BY 1)
SELECT CAST(bins.bucket_pos AS INTEGER) AS bucket_pos,
       CAST(CAST(mn + CAST(bins.bucket_pos * w AS INTEGER) AS DATE) AS VARCHAR) AS label,
       CAST(coalesce(n, 0) AS BIGINT) AS n
FROM bins CROSS JOIN w LEFT JOIN counted USING (bucket_pos)
