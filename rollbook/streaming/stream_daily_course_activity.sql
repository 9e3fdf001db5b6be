-- The daily activity once all access times have arrived.
-- uses: distinct_visits
SELECT course_id, make_timestamp(visited * 1000000)::DATE AS visit_day, count(*) AS visits,
       count(DISTINCT user_id) AS active_users
FROM distinct_visits
GROUP BY ALL
