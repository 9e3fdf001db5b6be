-- The grade history after loading grades alone, each twice.
-- uses: checked_grades
SELECT * FROM wh_grade_history
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM wh_grade_history)
         + row_number() OVER (ORDER BY snapshot_at, course_id, user_id, grade),
       user_id, course_id, grade::DECIMAL(5, 2), snapshot_at
FROM (SELECT *, unnest([1, 2]) AS copy_no FROM checked_grades WHERE reason IS NULL)
