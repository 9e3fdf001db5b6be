-- The grade stored last for each user and course.
SELECT user_id, course_id, grade, updated_at AS graded_at
FROM wh_grade_history
QUALIFY row_number() OVER (PARTITION BY user_id, course_id ORDER BY updated_at DESC, id DESC) = 1
