-- Each snapshot's enrolments, with the user's latest plausible visit to the course.
-- uses: source_assignments
SELECT a.snapshot_at, user_id, course_id, role_id, make_timestamp(max(timeaccess) * 1000000) AS last_access
FROM source_assignments a
LEFT JOIN src_last_access v
  ON v.snapshot_at = a.snapshot_at AND v.userid = user_id AND v.courseid = course_id
 AND timeaccess BETWEEN 0 AND 2147483647
GROUP BY a.snapshot_at, user_id, course_id, role_id
