-- The users with several access times for a course, or several grades for an item, in one snapshot.
SELECT 'src_last_access' AS table_name, snapshot_at, userid AS user_id, courseid AS subject_id,
       min(timeaccess)::VARCHAR AS lowest, max(timeaccess)::VARCHAR AS highest
FROM src_last_access
WHERE userid IS NOT NULL AND courseid IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT timeaccess) > 1
UNION ALL
SELECT 'src_grades', snapshot_at, userid, itemid, min(finalgrade)::VARCHAR, max(finalgrade)::VARCHAR
FROM src_grades
WHERE userid IS NOT NULL AND itemid IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT finalgrade) > 1
