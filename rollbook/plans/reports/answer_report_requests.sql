-- The status, row count and grade total of every request.
-- uses: request_matches, answer_autocomplete_requests, latest_enrolments
WITH answers AS (
  SELECT request_id, grade
  FROM request_matches m JOIN wh_grade_history ON user_id = m.id
  WHERE action_name = 'grades_by_user' AND course_id IN (SELECT id FROM wh_courses)
  UNION ALL
  SELECT request_id, grade
  FROM request_matches m JOIN wh_grade_history ON course_id = m.id
  WHERE action_name = 'all_grades_by_course'
  UNION ALL
  SELECT request_id, NULL
  FROM request_matches m JOIN latest_enrolments ON course_id = m.id
  WHERE action_name IN ('users_by_course', 'all_students_by_course')
    AND role_id = 5 AND user_id IN (SELECT id FROM wh_users)
  UNION ALL
  SELECT request_id, NULL FROM answer_autocomplete_requests
), requests AS (
  SELECT request_id, action_name, CASE
      WHEN action_name = 'autocomplete' THEN if(search_type IN ('user', 'course'), 'ok', 'unknown_type')
      WHEN action_name IN (
        'grades_by_user', 'users_by_course', 'all_courses', 'all_students_by_course', 'all_grades_by_course'
      ) THEN 'ok'
      ELSE 'unknown_action'
    END AS status
  FROM report_requests
)
SELECT request_id, status,
       CASE WHEN action_name = 'all_courses' THEN (SELECT count(*) FROM wh_courses)
            WHEN status = 'ok' THEN count(answers.request_id) END AS row_count,
       sum(grade)::DECIMAL(20, 2) AS grade_sum
FROM requests LEFT JOIN answers USING (request_id)
GROUP BY request_id, status, action_name
