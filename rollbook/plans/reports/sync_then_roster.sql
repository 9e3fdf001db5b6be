-- The students of the courses that match 'integracao' after the load.
-- uses: latin_accents, sync_users, sync_courses, enrolment_outcomes
WITH history AS (
  SELECT user_id, course_id, role_id, updated_at FROM wh_enrolment_history
  UNION ALL SELECT user_id, course_id, role_id, snapshot_at FROM enrolment_outcomes WHERE outcome = 'loaded'
), latest AS (
  FROM history QUALIFY updated_at = max(updated_at) OVER (PARTITION BY user_id, course_id)
)
SELECT user_id, course_id, firstname, lastname
FROM latest JOIN sync_users u ON u.id = user_id JOIN sync_courses c ON c.id = course_id
WHERE role_id = 5 AND (SELECT translate(lower(fullname), accented, plain) FROM latin_accents) LIKE '%integracao%'
