-- The snapshots that any source table has rows in.
SELECT snapshot_at FROM src_users
UNION SELECT snapshot_at FROM src_courses
UNION SELECT snapshot_at FROM src_contexts
UNION SELECT snapshot_at FROM src_role_assignments
UNION SELECT snapshot_at FROM src_last_access
UNION SELECT snapshot_at FROM src_grade_items
UNION SELECT snapshot_at FROM src_grades
