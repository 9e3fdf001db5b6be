-- One grade per user and course after all snapshots.
-- uses: current_grades, checked_grades
SELECT user_id, course_id, grade::DECIMAL(5, 2) AS grade, coalesce(snapshot_at, graded_at) AS updated_at
FROM (FROM current_grades UNION ALL BY NAME FROM checked_grades WHERE reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY user_id, course_id ORDER BY snapshot_at DESC NULLS LAST, grade DESC) = 1
