-- hw_1_remark counted into all 11 bins of its finite range, empty bins with 0.
WITH v AS (SELECT hw_1_remark + 0.0 AS x FROM gradebook WHERE hw_1_remark IS NOT NULL AND isfinite(hw_1_remark)),
b AS (SELECT floor(min(x) / 10) * 10 AS lo, ceil(max(x) / 10) * 10 AS hi FROM v),
w AS (SELECT lo, CASE WHEN hi = lo THEN 1.0 ELSE (hi - lo) / 10 END AS w FROM b),
bins AS (SELECT range AS edge_pos FROM range(0, 11)),
counted AS (SELECT CAST(least(greatest(floor((x - lo) / w), 0), 10) AS INTEGER) AS edge_pos, count(*) AS n
            FROM v, w GROUP BY 1)
SELECT CAST(bins.edge_pos AS INTEGER) AS edge_pos, printf('%.1f', lo + bins.edge_pos * w) AS label,
       CAST(coalesce(n, 0) AS BIGINT) AS n
FROM bins CROSS JOIN w LEFT JOIN counted USING (edge_pos)
