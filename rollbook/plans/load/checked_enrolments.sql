-- The source enrolments, checked against the users and courses that are stored before any load.
-- uses: source_enrolments
SELECT *, CASE
    WHEN user_id NOT IN (SELECT id FROM wh_users) THEN 'unknown_user'
    WHEN course_id NOT IN (SELECT id FROM wh_courses) THEN 'unknown_course'
  END AS reason
FROM source_enrolments
