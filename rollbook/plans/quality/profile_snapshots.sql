-- The row counts of every source table in every snapshot.
-- uses: source_snapshots
WITH source_rows AS (
  SELECT 'src_users' AS table_name, snapshot_at, to_json(t) AS content, id IS NULL AS keyless FROM src_users t
  UNION ALL SELECT 'src_courses', snapshot_at, to_json(t), id IS NULL FROM src_courses t
  UNION ALL SELECT 'src_contexts', snapshot_at, to_json(t), id IS NULL OR instanceid IS NULL FROM src_contexts t
  UNION ALL SELECT 'src_role_assignments', snapshot_at, to_json(t),
                   userid IS NULL OR contextid IS NULL OR roleid IS NULL
            FROM src_role_assignments t
  UNION ALL SELECT 'src_last_access', snapshot_at, to_json(t), userid IS NULL OR courseid IS NULL FROM src_last_access t
  UNION ALL SELECT 'src_grade_items', snapshot_at, to_json(t), id IS NULL OR courseid IS NULL FROM src_grade_items t
  UNION ALL SELECT 'src_grades', snapshot_at, to_json(t), itemid IS NULL OR userid IS NULL FROM src_grades t
), expected AS (
  SELECT snapshot_at, unnest([
    'src_users', 'src_courses', 'src_contexts', 'src_role_assignments',
    'src_last_access', 'src_grade_items', 'src_grades'
  ]) AS table_name
  FROM source_snapshots
)
SELECT table_name, snapshot_at, count(content) AS row_count, count(content) - count(DISTINCT content) AS repeated_rows,
       count(*) FILTER (keyless) AS keyless_rows, if(count(content) = 0, 'empty', 'ok') AS status
FROM expected LEFT JOIN source_rows USING (table_name, snapshot_at)
GROUP BY table_name, snapshot_at
