-- Per site (NULL its own group): readings per read_on bin over the site's own date span.
WITH v AS (SELECT site, read_on AS d FROM readings WHERE read_on IS NOT NULL),
b AS (SELECT site, min(d) AS mn, max(d) AS mx FROM v GROUP BY site),
w AS (SELECT site, mn, greatest(1, (mx - mn) // 24) AS w, mx - mn AS span FROM b),
bins AS (SELECT site, range AS bucket_pos FROM w, range(0, greatest(23, span // w) + 1)),
counted AS (SELECT v.site, CAST((d - mn) // w AS INTEGER) AS bucket_pos, count(*) AS n
            FROM v JOIN w ON v.site IS NOT DISTINCT FROM w.site GROUP BY 1, 2)
SELECT bins.site, CAST(bins.bucket_pos AS INTEGER) AS bucket_pos,
       CAST(CAST(w.mn + CAST(bins.bucket_pos * w.w AS INTEGER) AS DATE) AS VARCHAR) AS label,
       CAST(coalesce(counted.n, 0) AS BIGINT) AS n
FROM bins JOIN w ON bins.site IS NOT DISTINCT FROM w.site
LEFT JOIN counted ON bins.site IS NOT DISTINCT FROM counted.site AND bins.bucket_pos = counted.bucket_pos
