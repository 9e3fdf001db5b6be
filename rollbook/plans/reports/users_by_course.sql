-- The students of the courses that match 'INTEGRACAO'.
-- uses: latest_enrolments, folded_courses
SELECT firstname, lastname, 'student' AS shortname
FROM latest_enrolments JOIN wh_users u ON u.id = user_id
WHERE role_id = 5 AND course_id IN (SELECT id FROM folded_courses WHERE folded LIKE '%integracao%')
