-- The users whose latest rows for a course include a student row.
-- uses: latest_enrolments
SELECT user_id, course_id, updated_at, max(last_access) AS last_access
FROM latest_enrolments
WHERE role_id = 5
GROUP BY ALL
