-- The complete course totals, numbered on from the grade history.
-- uses: source_grades
SELECT (SELECT coalesce(max(id), 0) FROM wh_grade_history)
         + row_number() OVER (ORDER BY snapshot_at, user_id, course_id, item_id, finalgrade) AS id,
       snapshot_at, user_id, course_id, item_id, finalgrade
FROM source_grades
WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND finalgrade IS NOT NULL
