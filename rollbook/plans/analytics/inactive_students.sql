-- The students of running courses who never came, or not for fourteen days.
-- uses: current_students
WITH visits AS (
  SELECT user_id, course_id, max(last_access) AS last_access,
         (SELECT make_timestamp(epoch_us(max(updated_at))) FROM wh_enrolment_history) AS now
  FROM wh_enrolment_history SEMI JOIN current_students USING (user_id, course_id)
  GROUP BY user_id, course_id
)
SELECT user_id, course_id, email, last_access,
       ((epoch_us(now) - epoch_us(last_access)) // 86400000000)::INTEGER AS idle_days
FROM visits JOIN wh_users u ON u.id = user_id JOIN wh_courses c ON c.id = course_id
WHERE visible = 1
  AND (startdate IS NULL OR startdate <= now)
  AND (enddate IS NULL OR enddate = TIMESTAMP '1970-01-01' OR enddate > now)
  AND (idle_days IS NULL OR idle_days >= 14)
