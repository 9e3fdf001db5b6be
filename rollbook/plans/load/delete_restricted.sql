-- The users and courses that are gone from the source, and whether history blocks deleting them.
WITH asked AS (
  SELECT 'user' AS entity, id, (SELECT count(*) FROM wh_enrolment_history WHERE user_id = u.id) AS history_rows
  FROM wh_users u
  WHERE EXISTS (FROM src_users) AND id NOT IN (
    SELECT id FROM src_users
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM src_users) AND deleted IS DISTINCT FROM 1
  )
  UNION ALL
  SELECT 'course', id, (SELECT count(*) FROM wh_enrolment_history WHERE course_id = c.id)
  FROM wh_courses c
  WHERE EXISTS (FROM src_courses)
    AND id NOT IN (SELECT id FROM src_courses WHERE snapshot_at = (SELECT max(snapshot_at) FROM src_courses))
)
SELECT *, if(history_rows > 0, 'blocked', 'deleted') AS outcome FROM asked
