-- The rosters as of 2025-03-09 03:00:00 UTC.
WITH latest AS (
  FROM wh_enrolment_history
  WHERE epoch_us(updated_at) <= epoch_us(TIMESTAMP '2025-03-09 03:00:00')
  QUALIFY updated_at = max(updated_at) OVER (PARTITION BY user_id, course_id)
)
SELECT course_id, user_id, fullname AS course_name, firstname || ' ' || lastname AS student_name,
       updated_at AS loaded_at, max(last_access) AS last_access
FROM latest JOIN wh_users u ON u.id = user_id JOIN wh_courses c ON c.id = course_id
WHERE role_id = 5
GROUP BY ALL
