-- The grades of the courses that match 'integração'.
-- uses: folded_courses
SELECT name AS course_name, grade
FROM wh_grade_history JOIN folded_courses c ON c.id = course_id
WHERE folded LIKE '%integracao%'
