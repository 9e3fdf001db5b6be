-- The source's course totals, checked against the enrolments that are stored before any load.
-- uses: source_grades
SELECT *, CASE
    WHEN user_id IS NULL OR course_id IS NULL OR grade IS NULL THEN 'missing'
    WHEN abs(grade) > 999.99 THEN 'out_of_range'
    WHEN user_id NOT IN (SELECT user_id FROM wh_enrolment_history) THEN 'unknown_user'
    WHEN course_id NOT IN (SELECT course_id FROM wh_enrolment_history) THEN 'unknown_course'
  END AS reason
FROM source_grades
