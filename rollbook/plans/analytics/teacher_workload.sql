-- Every teacher's courses, seats and ungraded seats.
-- uses: latest_enrolments, current_students, current_grades
WITH taught AS (
  SELECT DISTINCT user_id, course_id FROM latest_enrolments WHERE role_id = 3
), seats AS (
  SELECT course_id, user_id AS student, grade FROM current_students LEFT JOIN current_grades USING (user_id, course_id)
)
SELECT user_id, firstname || ' ' || lastname AS teacher_name, count(DISTINCT course_id) AS courses,
       count(student) AS seats, count(student) - count(grade) AS ungraded_seats
FROM taught JOIN wh_users ON id = user_id LEFT JOIN seats USING (course_id)
GROUP BY ALL
