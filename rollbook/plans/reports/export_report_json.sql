-- The exported grade records.
SELECT fullname AS course_name, grade::VARCHAR AS grade,
       json_object('course_name', fullname, 'grade', h.grade::VARCHAR)::VARCHAR AS record
FROM wh_grade_history h JOIN wh_courses c ON c.id = course_id
