-- The history rows that outlive deleting the enrolments of deleted users.
WITH removed AS (
  FROM wh_enrolment_history
  WHERE user_id IN (
    SELECT id FROM src_users WHERE deleted = 1 AND snapshot_at = (SELECT max(snapshot_at) FROM src_users)
  )
)
SELECT 'enrolment_history' AS table_name, id, user_id, course_id
FROM wh_enrolment_history
WHERE id NOT IN (SELECT id FROM removed)
UNION ALL
SELECT 'grade_history', id, user_id, course_id
FROM wh_grade_history
WHERE user_id NOT IN (SELECT user_id FROM removed) AND course_id NOT IN (SELECT course_id FROM removed)
