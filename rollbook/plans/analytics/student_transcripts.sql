-- Every student's first, best and current grade per course.
SELECT *, avg(current_grade) OVER (PARTITION BY user_id) AS student_mean
FROM (
  SELECT user_id, course_id, firstname || ' ' || lastname AS student_name, fullname AS course_name,
         first(grade ORDER BY updated_at, h.id) AS first_grade, max(grade) AS best_grade,
         last(grade ORDER BY updated_at, h.id) AS current_grade
  FROM wh_grade_history h JOIN wh_users u ON u.id = user_id JOIN wh_courses c ON c.id = course_id
  GROUP BY ALL
)
