-- Every current student with current grade and last access.
-- uses: current_students, current_grades
SELECT course_id, user_id, fullname AS course_name, firstname || ' ' || lastname AS student_name,
       grade, graded_at, last_access
FROM current_students
LEFT JOIN current_grades USING (user_id, course_id)
JOIN wh_users u ON u.id = user_id
JOIN wh_courses c ON c.id = course_id
