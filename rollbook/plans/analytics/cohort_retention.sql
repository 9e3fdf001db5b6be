-- uses: dated_enrolments
WITH days AS (SELECT DISTINCT day AS load_day FROM dated_enrolments),
seats AS (
  SELECT user_id, course_id, category, min(day) AS cohort_day, list(day) AS present_on
  FROM dated_enrolments JOIN wh_courses c ON c.id = course_id
  WHERE role_id = 5
  GROUP BY ALL
), followed AS (
  SELECT category, cohort_day, load_day, list_contains(present_on, load_day) AS present,
         bool_and(present) OVER (PARTITION BY user_id, course_id ORDER BY load_day) AS always
  FROM seats JOIN days ON load_day >= cohort_day
)
SELECT category, cohort_day, load_day, count(*) AS seats, count(*) FILTER (present) AS retained,
       count(*) FILTER (always) AS unbroken, avg(present::INTEGER) AS retention
FROM followed
GROUP BY ALL
