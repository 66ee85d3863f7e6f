-- Gradebook rows that occur more than once, equal in every column.
SELECT entry_id, CAST(count(*) AS BIGINT) AS copies
FROM gradebook
GROUP BY entry_id, student_name, student_no, class_code, section, first_score, final_pct, hw_1, hw_1_remark, hw_2, attendance_pct, attempt, credits, term_start, submitted_at, passed, grade, school, retake, comment, tags, meta
HAVING count(*) > 1
