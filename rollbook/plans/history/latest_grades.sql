-- The latest grade rows of every user and course.
SELECT * FROM wh_grade_history QUALIFY updated_at = max(updated_at) OVER (PARTITION BY user_id, course_id)
