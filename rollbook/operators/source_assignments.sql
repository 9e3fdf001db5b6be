-- The teacher and student assignments whose user and course are in their snapshot.
SELECT DISTINCT a.snapshot_at, a.userid AS user_id, x.instanceid AS course_id, a.roleid::INTEGER AS role_id,
       x.id AS context_id, x.contextlevel AS context_level
FROM src_role_assignments a
JOIN src_contexts x ON x.snapshot_at = a.snapshot_at AND x.id = a.contextid
SEMI JOIN src_courses c ON c.snapshot_at = a.snapshot_at AND c.id = x.instanceid
SEMI JOIN src_users u ON u.snapshot_at = a.snapshot_at AND u.id = a.userid
WHERE a.roleid IN (3, 5)
