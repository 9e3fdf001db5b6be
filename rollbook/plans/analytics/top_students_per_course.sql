-- The current students in the first three places of every course.
-- uses: current_students, current_grades
SELECT course_id, user_id, firstname || ' ' || lastname AS student_name, grade,
       rank() OVER (PARTITION BY course_id ORDER BY grade DESC)::INTEGER AS place
FROM current_students JOIN current_grades USING (user_id, course_id) JOIN wh_users ON id = user_id
QUALIFY place <= 3
