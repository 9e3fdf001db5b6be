-- The grades of the users who match 'valdorao' after loading an empty warehouse.
-- uses: latin_accents, checked_users, checked_courses, source_enrolments, source_grades
WITH users AS (
  SELECT id AS user_id, min(snapshot_at) AS user_since, arg_max(firstname || ' ' || lastname, snapshot_at) AS name
  FROM checked_users WHERE fault IS NULL GROUP BY id
), courses AS (
  SELECT id AS course_id, min(snapshot_at) AS course_since, arg_max(fullname, snapshot_at) AS course_name
  FROM checked_courses WHERE fault IS NULL GROUP BY id
), enrolments AS (
  FROM source_enrolments JOIN users USING (user_id) JOIN courses USING (course_id)
  WHERE snapshot_at >= greatest(user_since, course_since)
)
SELECT user_id, course_name, grade::DECIMAL(5, 2) AS grade, unnest([snapshot_at, snapshot_at]) AS updated_at
FROM source_grades g JOIN users USING (user_id) JOIN courses USING (course_id)
WHERE abs(grade) <= 999.99
  AND snapshot_at IN (SELECT snapshot_at FROM source_enrolments)
  AND EXISTS (FROM enrolments e WHERE e.user_id = g.user_id AND e.snapshot_at <= g.snapshot_at)
  AND EXISTS (FROM enrolments e WHERE e.course_id = g.course_id AND e.snapshot_at <= g.snapshot_at)
  AND (SELECT translate(lower(name), accented, plain) FROM latin_accents) LIKE '%valdorao%'
