-- Distinct values of every gradebook column, NULL counted as one value when present.
SELECT CAST(0 AS INTEGER) AS column_pos, 'entry_id' AS column_name, CAST(count(DISTINCT entry_id) + max(CASE WHEN entry_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM gradebook
UNION ALL SELECT CAST(1 AS INTEGER), 'student_name' AS column_name, CAST(count(DISTINCT student_name) + max(CASE WHEN student_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM gradebook
UNION ALL SELECT CAST(2 AS INTEGER), 'student_no' AS column_name, CAST(count(DISTINCT student_no) + max(CASE WHEN student_no IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM gradebook
UNION ALL SELECT CAST(3 AS INTEGER), 'class_code' AS column_name, CAST(count(DISTINCT class_code) + max(CASE WHEN class_code IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM gradebook
UNION ALL SELECT CAST(4 AS INTEGER), 'section' AS column_name, CAST(count(DISTINCT section) + max(CASE WHEN section IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM gradebook
UNION ALL SELECT CAST(5 AS INTEGER), 'first_score' AS column_name, CAST(count(DISTINCT first_score) + max(CASE WHEN first_score IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM gradebook
UNION ALL SELECT CAST(6 AS INTEGER), 'final_pct' AS column_name, CAST(count(DISTINCT final_pct) + max(CASE WHEN final_pct IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM gradebook
UNION ALL SELECT CAST(7 AS INTEGER), 'hw_1' AS column_name, CAST(count(DISTINCT hw_1) + max(CASE WHEN hw_1 IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM gradebook
UNION ALL SELECT CAST(8 AS INTEGER), 'hw_1_remark' AS column_name, CAST(count(DISTINCT hw_1_remark) + max(CASE WHEN hw_1_remark IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM gradebook
UNION ALL SELECT CAST(9 AS INTEGER), 'hw_2' AS column_name, CAST(count(DISTINCT hw_2) + max(CASE WHEN hw_2 IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM gradebook
UNION ALL SELECT CAST(10 AS INTEGER), 'attendance_pct' AS column_name, CAST(count(DISTINCT attendance_pct) + max(CASE WHEN attendance_pct IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM gradebook
UNION ALL SELECT CAST(11 AS INTEGER), 'attempt' AS column_name, CAST(count(DISTINCT attempt) + max(CASE WHEN attempt IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM gradebook
UNION ALL SELECT CAST(12 AS INTEGER), 'credits' AS column_name, CAST(count(DISTINCT credits) + max(CASE WHEN credits IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM gradebook
UNION ALL SELECT CAST(13 AS INTEGER), 'term_start' AS column_name, CAST(count(DISTINCT term_start) + max(CASE WHEN term_start IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM gradebook
UNION ALL SELECT CAST(14 AS INTEGER), 'submitted_at' AS column_name, CAST(count(DISTINCT submitted_at) + max(CASE WHEN submitted_at IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM gradebook
UNION ALL SELECT CAST(15 AS INTEGER), 'passed' AS column_name, CAST(count(DISTINCT passed) + max(CASE WHEN passed IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM gradebook
UNION ALL SELECT CAST(16 AS INTEGER), 'grade' AS column_name, CAST(count(DISTINCT grade) + max(CASE WHEN grade IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM gradebook
UNION ALL SELECT CAST(17 AS INTEGER), 'school' AS column_name, CAST(count(DISTINCT school) + max(CASE WHEN school IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM gradebook
UNION ALL SELECT CAST(18 AS INTEGER), 'retake' AS column_name, CAST(count(DISTINCT retake) + max(CASE WHEN retake IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM gradebook
UNION ALL SELECT CAST(19 AS INTEGER), 'comment' AS column_name, CAST(count(DISTINCT comment) + max(CASE WHEN comment IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM gradebook
UNION ALL SELECT CAST(20 AS INTEGER), 'tags' AS column_name, CAST(count(DISTINCT tags) + max(CASE WHEN tags IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM gradebook
UNION ALL SELECT CAST(21 AS INTEGER), 'meta' AS column_name, CAST(count(DISTINCT meta) + max(CASE WHEN meta IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM gradebook
