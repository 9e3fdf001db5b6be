-- Every course's grades in force on every load day.
-- uses: dated_grades
WITH in_force AS (
  SELECT course_id, load_day, grade, day
  FROM dated_grades JOIN (SELECT DISTINCT day AS load_day FROM dated_grades) ON day <= load_day
  QUALIFY row_number() OVER (PARTITION BY user_id, course_id, load_day ORDER BY updated_at DESC, id DESC) = 1
)
SELECT course_id, load_day, count(*) AS graded, count(*) FILTER (day < load_day) AS carried, avg(grade) AS mean_grade
FROM in_force
GROUP BY ALL
