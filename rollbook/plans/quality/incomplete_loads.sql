-- The pairs that each load day stored, and those that it missed.
-- uses: dated_enrolments, dated_grades
WITH present AS (
  SELECT 'enrolment_history' AS table_name, user_id, course_id, day FROM dated_enrolments
  UNION SELECT 'grade_history', user_id, course_id, day FROM dated_grades
), spans AS (
  SELECT table_name, user_id, course_id, min(day) AS first_day, max(day) AS last_day FROM present GROUP BY ALL
), days AS (
  SELECT table_name, day AS load_day, count(*) AS stored FROM present GROUP BY ALL
)
SELECT table_name, load_day, stored, count(*) - stored AS missed, 20 * (count(*) - stored) > count(*) AS is_incomplete
FROM days JOIN spans USING (table_name)
WHERE load_day BETWEEN first_day AND last_day
GROUP BY table_name, load_day, stored
