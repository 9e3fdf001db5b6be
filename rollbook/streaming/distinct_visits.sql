-- The complete and plausible access times, each once.
SELECT DISTINCT userid AS user_id, courseid AS course_id, timeaccess AS visited
FROM src_last_access
WHERE userid IS NOT NULL AND courseid IS NOT NULL AND timeaccess BETWEEN 1 AND 2147483647
