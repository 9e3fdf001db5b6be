-- The days on which a user's roles in a course changed.
-- uses: dated_enrolments
WITH daily AS (
  SELECT user_id, course_id, day, array_to_string(list_sort(list(DISTINCT role_id)), ',') AS roles
  FROM dated_enrolments
  GROUP BY user_id, course_id, day
)
SELECT user_id, course_id, day AS change_day, lag(day) OVER by_day AS previous_day,
       lag(roles) OVER by_day AS old_roles, roles AS new_roles
FROM daily
WINDOW by_day AS (PARTITION BY user_id, course_id ORDER BY day)
QUALIFY old_roles <> new_roles
