-- Gradebook rows per term_start bin of a 24th of the date span, every bin listed.
WITH v AS (SELECT term_start AS d FROM gradebook WHERE term_start IS NOT NULL),
b AS (SELECT min(d) AS mn, max(d) AS mx FROM v),
w AS (SELECT mn, greatest(1, (mx - mn) // 24) AS w, mx - mn AS span FROM b),
bins AS (SELECT range AS bin_pos FROM w, range(0, greatest(23, span // w) + 1)),
counted AS (SELECT CAST((d - mn) // w AS INTEGER) AS bin_pos, count(*) AS n FROM v, w GROUP BY 1)
SELECT CAST(bins.bin_pos AS INTEGER) AS bin_pos,
       CAST(CAST(mn + CAST(bins.bin_pos * w AS INTEGER) AS DATE) AS VARCHAR) AS label,
       CAST(coalesce(n, 0) AS BIGINT) AS n
FROM bins CROSS JOIN w LEFT JOIN counted USING (bin_pos)
