-- The study sessions once all access times have arrived.
-- uses: distinct_visits
WITH pauses AS (
  SELECT *, visited - lag(visited) OVER (PARTITION BY user_id ORDER BY visited) AS pause FROM distinct_visits
), numbered AS (
  SELECT *, count_if(pause IS NULL OR pause > 1800) OVER (PARTITION BY user_id ORDER BY visited) AS session_no
  FROM pauses
)
SELECT user_id, to_timestamp(min(visited)) AS started_at, to_timestamp(max(visited)) AS ended_at,
       count(*) AS visits, count(DISTINCT course_id) AS courses
FROM numbered
GROUP BY user_id, session_no
