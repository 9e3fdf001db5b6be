-- The ids that source rows point to but that their snapshot lacks.
WITH pointers (table_name, column_name, parent, snapshot_at, id) AS (
  SELECT 'src_role_assignments', 'userid', 'user', snapshot_at, userid FROM src_role_assignments
  UNION ALL SELECT 'src_role_assignments', 'contextid', 'context', snapshot_at, contextid FROM src_role_assignments
  UNION ALL SELECT 'src_last_access', 'userid', 'user', snapshot_at, userid FROM src_last_access
  UNION ALL SELECT 'src_last_access', 'courseid', 'course', snapshot_at, courseid FROM src_last_access
  UNION ALL SELECT 'src_grade_items', 'courseid', 'course', snapshot_at, courseid FROM src_grade_items
  UNION ALL SELECT 'src_grades', 'userid', 'user', snapshot_at, userid FROM src_grades
  UNION ALL SELECT 'src_grades', 'itemid', 'item', snapshot_at, itemid FROM src_grades
), present (parent, snapshot_at, id) AS (
  SELECT 'user', snapshot_at, id FROM src_users
  UNION ALL SELECT 'course', snapshot_at, id FROM src_courses
  UNION ALL SELECT 'context', snapshot_at, id FROM src_contexts
  UNION ALL SELECT 'item', snapshot_at, id FROM src_grade_items
)
SELECT table_name, column_name, snapshot_at, id AS missing_id, count(*) AS row_count
FROM pointers ANTI JOIN present USING (parent, snapshot_at, id)
WHERE id IS NOT NULL
GROUP BY ALL
