-- uses: checked_users, checked_courses
WITH feed AS (
  SELECT 'user' AS entity, id, snapshot_at, ['firstname', 'lastname', 'email', 'city'] AS names,
         [firstname, lastname, email, city] AS content
  FROM checked_users WHERE fault IS NULL
  UNION ALL
  SELECT 'course', id, snapshot_at, ['fullname', 'shortname', 'category', 'visible', 'startdate', 'enddate', 'summary'],
         [fullname, shortname, category::TEXT, visible::TEXT, startdate::TEXT, enddate::TEXT, summary]
  FROM checked_courses WHERE fault IS NULL
), winners AS (
  SELECT entity, id, max(snapshot_at) AS winner_at, arg_max(content, snapshot_at) AS winning FROM feed GROUP BY ALL
)
SELECT entity, id, snapshot_at, winner_at,
       array_to_string([name FOR name, place IN names IF content[place] IS DISTINCT FROM winning[place]], ',')
         AS differing_columns
FROM feed JOIN winners USING (entity, id)
WHERE content IS DISTINCT FROM winning
