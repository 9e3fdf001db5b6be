-- The users and courses that the warehouse would refuse.
-- uses: checked_users, checked_courses
SELECT entity, id, snapshot_at, fault[1] AS reason, fault[2] AS column_name
FROM (
  SELECT 'user' AS entity, id, snapshot_at, fault FROM checked_users
  UNION ALL SELECT 'course', id, snapshot_at, fault FROM checked_courses
)
WHERE fault IS NOT NULL
