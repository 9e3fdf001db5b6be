-- The unbroken runs of load days of every user, course and role.
-- uses: dated_enrolments
WITH numbered AS (
  SELECT *, dense_rank() OVER (ORDER BY day)
            - dense_rank() OVER (PARTITION BY user_id, course_id, role_id ORDER BY day) AS days_missed
  FROM dated_enrolments
)
SELECT user_id, course_id, role_id, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day)::INTEGER AS load_days, max(day) = (SELECT max(day) FROM dated_enrolments) AS is_open
FROM numbered
GROUP BY user_id, course_id, role_id, days_missed
