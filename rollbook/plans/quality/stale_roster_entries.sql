-- The current students whom the source no longer has in their course.
-- uses: current_students
WITH students AS (
  SELECT *, (SELECT max(snapshot_at) FROM src_role_assignments) AS newest FROM current_students
), judged AS (
  SELECT user_id, course_id, CASE
      WHEN NOT EXISTS (FROM src_users WHERE snapshot_at = newest AND id = user_id) THEN 'user_gone'
      WHEN EXISTS (FROM src_users WHERE snapshot_at = newest AND id = user_id AND deleted = 1) THEN 'user_deleted'
      WHEN NOT EXISTS (
        FROM src_role_assignments a JOIN src_contexts x ON x.snapshot_at = a.snapshot_at AND x.id = contextid
        WHERE a.snapshot_at = newest AND userid = user_id AND instanceid = course_id AND roleid = 5
      ) THEN 'not_assigned'
    END AS reason, updated_at AS last_loaded
  FROM students
  WHERE newest IS NOT NULL
)
FROM judged WHERE reason IS NOT NULL
