-- The users with grades in a course that they were never enrolled in.
SELECT user_id, course_id, count(*) AS grade_rows, last(grade ORDER BY updated_at, id) AS grade,
       user_id IN (SELECT user_id FROM wh_enrolment_history) AS user_known,
       course_id IN (SELECT course_id FROM wh_enrolment_history) AS course_known
FROM wh_grade_history ANTI JOIN wh_enrolment_history USING (user_id, course_id)
GROUP BY user_id, course_id
