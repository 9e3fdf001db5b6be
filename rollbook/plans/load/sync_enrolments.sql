-- The enrolment history after loading enrolments alone.
-- uses: checked_enrolments
SELECT * FROM wh_enrolment_history
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM wh_enrolment_history)
         + row_number() OVER (ORDER BY snapshot_at, course_id, user_id, role_id),
       user_id, course_id, role_id, last_access, snapshot_at
FROM checked_enrolments
WHERE reason IS NULL
