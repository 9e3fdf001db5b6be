-- The pairs of courses with at least three current students in common.
-- uses: current_students
WITH seats AS (SELECT user_id, course_id, count(*) OVER (PARTITION BY course_id) AS students FROM current_students)
SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS shared_students, a.students AS students_a,
       b.students AS students_b, count(*) / (a.students + b.students - count(*)) AS jaccard
FROM seats a JOIN seats b ON a.user_id = b.user_id AND a.course_id < b.course_id
GROUP BY a.course_id, b.course_id, a.students, b.students
HAVING count(*) >= 3
