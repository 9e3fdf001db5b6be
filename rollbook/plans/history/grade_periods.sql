-- The periods in which a grade stayed the same.
WITH flagged AS (
  SELECT *, grade IS DISTINCT FROM lag(grade) OVER (PARTITION BY user_id, course_id ORDER BY updated_at, id) AS opens
  FROM wh_grade_history
), numbered AS (
  SELECT *, count_if(opens) OVER (PARTITION BY user_id, course_id ORDER BY updated_at, id)::INTEGER AS period_no
  FROM flagged
)
SELECT user_id, course_id, period_no, grade, min(updated_at) AS valid_from,
       lead(min(updated_at)) OVER (PARTITION BY user_id, course_id ORDER BY period_no) AS valid_to,
       count(*) AS stored_rows
FROM numbered
GROUP BY user_id, course_id, period_no, grade
