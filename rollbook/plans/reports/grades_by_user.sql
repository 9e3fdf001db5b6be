-- The grades of the users who match 'valdorao'.
-- uses: folded_users
SELECT fullname AS course_name, grade
FROM wh_grade_history JOIN wh_courses c ON c.id = course_id
WHERE user_id IN (SELECT id FROM folded_users WHERE folded LIKE '%valdorao%')
