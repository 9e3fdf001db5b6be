-- The bars for the users who match 'Zoélia Valdorão'.
-- uses: folded_users
SELECT fullname AS label, grade::DOUBLE AS value
FROM wh_grade_history JOIN wh_courses c ON c.id = course_id
WHERE user_id IN (SELECT id FROM folded_users WHERE folded LIKE '%zoelia valdorao%')
