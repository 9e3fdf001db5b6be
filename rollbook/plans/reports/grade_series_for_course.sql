-- The bars for the courses that match 'vida academica'.
-- uses: folded_users, folded_courses
SELECT name AS label, grade::DOUBLE AS value
FROM wh_grade_history JOIN folded_users u ON u.id = user_id
WHERE course_id IN (SELECT id FROM folded_courses WHERE folded LIKE '%vida academica%')
