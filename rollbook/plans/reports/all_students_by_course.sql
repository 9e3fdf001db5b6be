-- The students of all courses.
-- uses: latest_enrolments
SELECT firstname, lastname
FROM latest_enrolments JOIN wh_users u ON u.id = user_id
WHERE role_id = 5 AND course_id IN (SELECT id FROM wh_courses)
