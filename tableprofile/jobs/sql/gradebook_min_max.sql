-- Finite ranges of the numeric and date columns of gradebook and readings.
SELECT 'gradebook' AS table_name, 'first_score' AS column_name,
       min(CASE WHEN isfinite(first_score) THEN first_score + 0.0 END) AS min_num,
       max(CASE WHEN isfinite(first_score) THEN first_score + 0.0 END) AS max_num,
       CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date FROM gradebook
UNION ALL SELECT 'gradebook', 'final_pct', min(final_pct)::DOUBLE, max(final_pct)::DOUBLE, NULL, NULL FROM gradebook
UNION ALL SELECT 'gradebook', 'hw_1', min(CASE WHEN isfinite(hw_1) THEN hw_1 + 0.0 END),
                 max(CASE WHEN isfinite(hw_1) THEN hw_1 + 0.0 END), NULL, NULL FROM gradebook
UNION ALL SELECT 'gradebook', 'hw_1_remark', min(CASE WHEN isfinite(hw_1_remark) THEN hw_1_remark + 0.0 END),
                 max(CASE WHEN isfinite(hw_1_remark) THEN hw_1_remark + 0.0 END), NULL, NULL FROM gradebook
UNION ALL SELECT 'gradebook', 'hw_2', min(hw_2)::DOUBLE, max(hw_2)::DOUBLE, NULL, NULL FROM gradebook
UNION ALL SELECT 'gradebook', 'attendance_pct', min(CASE WHEN isfinite(attendance_pct) THEN attendance_pct + 0.0 END),
                 max(CASE WHEN isfinite(attendance_pct) THEN attendance_pct + 0.0 END), NULL, NULL FROM gradebook
UNION ALL SELECT 'gradebook', 'attempt', min(attempt)::DOUBLE, max(attempt)::DOUBLE, NULL, NULL FROM gradebook
UNION ALL SELECT 'gradebook', 'term_start', NULL, NULL, min(term_start), max(term_start) FROM gradebook
UNION ALL SELECT 'readings', 'read_on', NULL, NULL, min(read_on), max(read_on) FROM readings
UNION ALL SELECT 'readings', 'temp_c', min(CASE WHEN isfinite(temp_c) THEN temp_c + 0.0 END),
                 max(CASE WHEN isfinite(temp_c) THEN temp_c + 0.0 END), NULL, NULL FROM readings
UNION ALL SELECT 'readings', 'humidity', min(humidity)::DOUBLE, max(humidity)::DOUBLE, NULL, NULL FROM readings
