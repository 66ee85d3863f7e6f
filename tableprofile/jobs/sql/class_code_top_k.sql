-- The three most frequent non-blank class codes, ties by code.
WITH counts AS (
    SELECT class_code AS value, count(*) AS n FROM gradebook
    WHERE class_code IS NOT NULL AND trim(class_code, ' ') <> '' GROUP BY class_code)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank, value, CAST(n AS BIGINT) AS n
    FROM counts) WHERE rank <= 3
