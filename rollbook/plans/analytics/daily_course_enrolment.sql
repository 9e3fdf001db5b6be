-- Every course's students, arrivals and departures on every load day.
-- uses: dated_enrolments
WITH rosters AS (
  SELECT course_id, day, list(DISTINCT user_id) AS users FROM dated_enrolments WHERE role_id = 5 GROUP BY ALL
), expected AS (
  SELECT course_id, unnest((SELECT list(DISTINCT day) FROM dated_enrolments)) AS day
  FROM (SELECT DISTINCT course_id FROM rosters)
), compared AS (
  SELECT course_id, day, coalesce(users, []) AS today,
         coalesce(lag(users) OVER (PARTITION BY course_id ORDER BY day), []) AS previous
  FROM expected LEFT JOIN rosters USING (course_id, day)
)
SELECT course_id, day AS load_day, len(today) AS students,
       len(today) - len(list_intersect(today, previous)) AS joined,
       len(previous) - len(list_intersect(today, previous)) AS departed
FROM compared
