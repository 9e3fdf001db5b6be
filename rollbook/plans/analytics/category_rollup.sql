-- Courses, seats, students and grades by category and visibility, with subtotals.
-- uses: current_students, current_grades
SELECT CASE grouping(category, visible) WHEN 0 THEN 'detail' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       category, visible, count(DISTINCT id) AS courses, count(user_id) AS seats,
       count(DISTINCT user_id) AS students, avg(grade) AS mean_grade
FROM wh_courses LEFT JOIN (FROM current_students LEFT JOIN current_grades USING (user_id, course_id)) ON course_id = id
GROUP BY ROLLUP (category, visible)
HAVING count(*) > 0
