-- Every grade with the enrolment row that was on record when it was stored.
WITH last_of_stamp AS (
  FROM wh_enrolment_history QUALIFY id = max(id) OVER (PARTITION BY user_id, course_id, updated_at)
)
SELECT g.id AS grade_id, g.user_id, g.course_id, grade, g.updated_at, e.id AS enrolment_id, role_id, last_access
FROM wh_grade_history g
ASOF LEFT JOIN last_of_stamp e ON e.user_id = g.user_id AND e.course_id = g.course_id AND g.updated_at >= e.updated_at
