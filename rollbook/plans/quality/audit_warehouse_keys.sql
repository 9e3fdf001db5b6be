-- The values that break a foreign key.
WITH broken AS (
  SELECT 'enrolment_user' AS rule_name, user_id AS missing_id, updated_at
  FROM wh_enrolment_history WHERE user_id NOT IN (SELECT id FROM wh_users)
  UNION ALL SELECT 'enrolment_course', course_id, updated_at
  FROM wh_enrolment_history WHERE course_id NOT IN (SELECT id FROM wh_courses)
  UNION ALL SELECT 'enrolment_role', role_id, updated_at
  FROM wh_enrolment_history WHERE role_id NOT IN (1, 3, 5)
  UNION ALL SELECT 'grade_user', user_id, updated_at
  FROM wh_grade_history WHERE user_id NOT IN (SELECT user_id FROM wh_enrolment_history)
  UNION ALL SELECT 'grade_course', course_id, updated_at
  FROM wh_grade_history WHERE course_id NOT IN (SELECT course_id FROM wh_enrolment_history)
)
SELECT rule_name, missing_id, count(*) AS row_count, min(updated_at) AS first_seen, max(updated_at) AS last_seen
FROM broken
GROUP BY ALL
