-- What readers see when a load has stopped in the newest snapshot, has resumed and has been replayed.
-- uses: source_snapshots, checked_users, checked_courses, enrolment_outcomes, grade_outcomes
WITH course_versions AS (
  SELECT id, row(fullname, shortname, category::BIGINT, visible::INTEGER, epoch_us(startdate),
                 epoch_us(enddate), summary) AS content, timecreated AS stamp, NULL AS snapshot_at
  FROM wh_courses
  UNION ALL
  SELECT id, row(fullname, shortname, category, visible, startdate * 1000000, enddate * 1000000, summary),
         snapshot_at, snapshot_at
  FROM checked_courses
  WHERE fault IS NULL
), writes AS (
  SELECT 'courses' AS table_name, id, stamp, snapshot_at
  FROM course_versions
  QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY snapshot_at NULLS FIRST)
  UNION ALL SELECT 'users', id, NULL, NULL FROM wh_users
  UNION ALL SELECT 'users', id, NULL, snapshot_at FROM checked_users WHERE fault IS NULL
  UNION ALL SELECT 'enrolment_history', id, updated_at, NULL FROM wh_enrolment_history
  UNION ALL SELECT 'enrolment_history', NULL, snapshot_at, snapshot_at
            FROM enrolment_outcomes WHERE outcome = 'loaded'
  UNION ALL SELECT 'grade_history', id, updated_at, NULL FROM wh_grade_history
  UNION ALL SELECT 'grade_history', unnest([NULL, NULL]), snapshot_at, snapshot_at
            FROM grade_outcomes WHERE outcome = 'loaded'
), seen AS (
  FROM (SELECT *, unnest(['stopped', 'resumed', 'replayed']) AS moment FROM writes)
  WHERE moment <> 'stopped' OR snapshot_at IS NULL OR snapshot_at < (SELECT max(snapshot_at) FROM source_snapshots)
  QUALIFY id IS NULL OR row_number() OVER (PARTITION BY moment, table_name, id ORDER BY snapshot_at DESC NULLS LAST) = 1
), expected AS (
  SELECT moment, unnest(['users', 'courses', 'enrolment_history', 'grade_history']) AS table_name
  FROM unnest(['stopped', 'resumed', 'replayed']) AS moments(moment)
)
SELECT moment, table_name, count(seen.moment) AS row_count, count(seen.moment) AS distinct_ids,
       max(stamp) AS newest_stamp
FROM expected LEFT JOIN seen USING (moment, table_name)
GROUP BY moment, table_name
