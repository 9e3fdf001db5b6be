-- The runs of stamps without a pause of more than an hour.
WITH pooled AS (
  SELECT updated_at, user_id FROM wh_enrolment_history UNION ALL SELECT updated_at, NULL FROM wh_grade_history
), pauses AS (
  SELECT updated_at, epoch_us(updated_at) - lag(epoch_us(updated_at)) OVER (ORDER BY updated_at) AS pause
  FROM pooled
  GROUP BY updated_at
), runs AS (
  SELECT updated_at, count_if(pause IS NULL OR pause > 3600000000) OVER (ORDER BY updated_at)::INTEGER AS run_no
  FROM pauses
)
SELECT run_no, min(updated_at) AS started_at, max(updated_at) AS ended_at, count(user_id) AS enrolment_rows,
       count(*) - count(user_id) AS grade_rows, count(DISTINCT user_id) AS enrolled_users
FROM pooled JOIN runs USING (updated_at)
GROUP BY run_no
