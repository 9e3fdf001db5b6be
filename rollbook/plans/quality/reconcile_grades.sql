-- The differences between the current grades and the newest snapshot.
-- uses: source_grades, current_grades
WITH newest AS (
  SELECT user_id, course_id, max(grade)::DECIMAL(8, 2) AS source_grade
  FROM source_grades
  WHERE snapshot_at = (SELECT max(snapshot_at) FROM src_grades)
    AND user_id IS NOT NULL AND course_id IS NOT NULL AND grade IS NOT NULL
  GROUP BY ALL
)
SELECT user_id, course_id, source_grade, grade AS stored_grade,
       CASE WHEN grade IS NULL THEN 'source_only'
            WHEN source_grade IS NULL THEN 'warehouse_only' ELSE 'differs' END AS status
FROM newest FULL JOIN current_grades USING (user_id, course_id)
WHERE source_grade IS DISTINCT FROM grade
