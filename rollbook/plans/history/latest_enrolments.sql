-- The latest rows of every user and course.
SELECT * FROM wh_enrolment_history QUALIFY updated_at = max(updated_at) OVER (PARTITION BY user_id, course_id)
