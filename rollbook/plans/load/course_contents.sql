-- What the histories hold for each course.
WITH enrolments AS (
  SELECT course_id, count(*) AS n, count(DISTINCT user_id) AS users FROM wh_enrolment_history GROUP BY course_id
), grades AS (
  SELECT course_id, count(*) AS n, sum(grade) AS total FROM wh_grade_history GROUP BY course_id
)
SELECT id AS course_id, fullname, timecreated, coalesce(e.n, 0) AS enrolment_rows,
       coalesce(e.users, 0) AS enrolled_users, coalesce(g.n, 0) AS grade_rows,
       coalesce(g.total, 0)::DECIMAL(20, 2) AS grade_sum
FROM wh_courses LEFT JOIN enrolments e ON e.course_id = id LEFT JOIN grades g ON g.course_id = id
