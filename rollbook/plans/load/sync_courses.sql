-- The courses after all snapshots: for each, the last version that differs from the one before it.
-- uses: checked_courses
WITH versions AS (
  SELECT *, false AS incoming FROM wh_courses
  UNION ALL
  SELECT id, fullname, shortname, category::INTEGER, visible::TINYINT, make_timestamp(startdate * 1000000),
         make_timestamp(enddate * 1000000), summary, snapshot_at, true
  FROM checked_courses
  WHERE fault IS NULL
), changes AS (
  SELECT *, row(fullname, shortname, category, visible, startdate, enddate, summary) AS content
  FROM versions
  QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY incoming, timecreated)
)
SELECT * EXCLUDE (incoming, content)
FROM changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY incoming DESC, timecreated DESC) = 1
