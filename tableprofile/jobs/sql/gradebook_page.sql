-- Page 2 (from 0) of 100 gradebook rows in entry_id order, positions 201 to 300.
SELECT CAST(row_number() OVER (ORDER BY entry_id) + 200 AS BIGINT) AS row_pos, *
FROM (SELECT * FROM gradebook ORDER BY entry_id LIMIT 100 OFFSET 200)
