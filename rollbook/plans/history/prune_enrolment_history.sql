-- The last seven days of the history, and the latest rows of every user and course.
-- uses: dated_enrolments
SELECT * EXCLUDE (day)
FROM dated_enrolments
QUALIFY day > max(day) OVER () - 7 OR updated_at = max(updated_at) OVER (PARTITION BY user_id, course_id)
