-- Gradebook rows whose grade is neither NULL nor blank after trimming spaces.
SELECT entry_id, grade FROM gradebook WHERE grade IS NOT NULL AND trim(grade, ' ') <> ''
