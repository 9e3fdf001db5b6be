-- The alerts once the whole history has arrived.
-- uses: dated_grades
WITH closing AS (
  SELECT user_id, course_id, day, last(grade ORDER BY updated_at, id) AS grade FROM dated_grades GROUP BY ALL
)
SELECT user_id, course_id, day AS alert_day, lag(day) OVER by_day AS previous_day,
       lag(grade) OVER by_day AS old_grade, grade AS new_grade
FROM closing
WINDOW by_day AS (PARTITION BY user_id, course_id ORDER BY day)
QUALIFY old_grade - new_grade >= 10
